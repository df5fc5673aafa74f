"""Premium adequacy: expected claims per insured segment by the method of marginal totals.

Thin segments have few claims, so their own loss ratio says little.  The method
gives every value of every segment column one factor; the expected loss ratio of
a segment is the product of its factors.  The factors are such that expected
and actual claims agree in total for every value.

That is a Poisson regression on the segment columns with premiums as exposure.
Spark adds up premiums, claims and expected claims for values and pairs of
values; only these sums, whose number does not depend on the size of the book,
reach the driver, where one small linear system per step moves the factors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.kpis import zero_fill
from policyframe.operators.portfolio import SEGMENT_COLUMNS

# Largest change of a factor's logarithm in one step, and the agreement of sums at which steps end.
LARGEST_STEP = 2.0
AGREEMENT = 1e-10
MOST_STEPS = 100


def segment_totals(summary: DataFrame) -> DataFrame:
    """Premium and claims of each segment over all months of the portfolio summary; only segments with premium above 0."""
    return (
        summary.groupBy(*SEGMENT_COLUMNS)
        .agg(F.sum("total_premium").alias("total_premium"), F.sum(zero_fill("total_claim")).alias("total_claim"))
        .where("total_premium > 0")
    )


def _values_of_rows(rows: DataFrame, known: list[tuple[int, str | None]]) -> Column:
    """For each segment column, the number of the row's value in ``known``."""
    numbers = []
    for at, column in enumerate(SEGMENT_COLUMNS):
        number = F.lit(None).cast("int")
        pairs = [F.lit(x) for n, (of, value) in enumerate(known) if of == at and value is not None for x in (value, n)]
        if pairs:
            number = F.create_map(*pairs)[F.col(column)]
        null = next((n for n, (of, value) in enumerate(known) if of == at and value is None), None)
        numbers.append(F.when(F.col(column).isNull(), F.lit(null).cast("int")).otherwise(number))
    return F.array(*numbers)


def _expected(logs: np.ndarray) -> Column:
    factors = F.array(*(F.lit(float(x)) for x in logs))
    total = sum((F.get(factors, F.get("values", F.lit(at))) for at in range(1, len(SEGMENT_COLUMNS))), F.get(factors, F.get("values", F.lit(0))))
    return F.col("total_premium") * F.exp(total)


def premium_adequacy(segments: DataFrame) -> DataFrame:
    """``segments`` (from ``segment_totals``, stored) with expected_claim and expected_loss_ratio.

    NULL is a value like any other.  A negative total claim counts as 0.  A
    value without claims has factor 0, and so have all its segments.
    """
    claim = F.greatest("total_claim", F.lit(0.0))
    value = F.inline(F.array(*(F.struct(F.lit(at).alias("of"), F.col(c).alias("value")) for at, c in enumerate(SEGMENT_COLUMNS))))
    sums = segments.select(claim.alias("claim"), value).groupBy("of", "value").agg(F.sum("claim").alias("claim")).collect()
    known = sorted(((row.of, row.value) for row in sums if row.claim > 0), key=lambda v: (v[0], v[1] is None, v[1] or ""))
    claims = {(row.of, row.value): row.claim for row in sums}
    target = np.array([claims[v] for v in known])
    numbered = segments.withColumn("values", _values_of_rows(segments, known))
    # A value without claims has no number.
    fitted = numbered.where(F.forall("values", lambda number: number.isNotNull()))

    logs = np.zeros(len(known))
    if known:
        ratio = fitted.agg(F.sum(claim) / F.sum("total_premium")).first()[0]
        logs += np.log(ratio) / len(SEGMENT_COLUMNS)
    for _ in range(MOST_STEPS if known else 0):
        pair = F.explode(F.flatten(F.transform("values", lambda a: F.transform("values", lambda b: F.struct(a.alias("a"), b.alias("b"))))))
        shared = np.zeros((len(known), len(known)))
        for row in fitted.select(_expected(logs).alias("expected"), pair.alias("pair")).groupBy("pair").agg(F.sum("expected").alias("sum")).collect():
            shared[row.pair.a, row.pair.b] = row.sum
        missing = target - shared.diagonal()
        if np.abs(missing / target).max() < AGREEMENT:
            break
        # Scaled to a unit diagonal, since values differ widely in size.
        scale = 1 / np.sqrt(shared.diagonal())
        step = scale * np.linalg.lstsq(shared * np.outer(scale, scale), missing * scale, rcond=1e-12)[0]
        logs = logs + step * min(1, LARGEST_STEP / np.abs(step).max())
    expected = F.coalesce(_expected(logs), F.lit(0.0)) if known else F.lit(0.0)
    return numbered.withColumn("expected_claim", expected).select(
        *segments.columns, "expected_claim", (F.col("expected_claim") / F.col("total_premium")).alias("expected_loss_ratio")
    )
