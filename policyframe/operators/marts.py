"""Marts and dimensions: monthly KPIs, coverage and status tables, product and coverage dimensions.

``portfolio_summary`` is the flagship: monthly loss ratio, claim frequency,
severity and per-policy premium and claim by product and insured segment,
over the active book.  It is *driven by premiums*: a policy-month with
claims but no premium contributes nothing (see ``dropped_claims`` in
``reports`` for what is left out).

Plan shape.  Payments and claims are summed per policy-month first (map-side
partial aggregation), so the only rows that reach a join are policy-months;
a group contract that holds a large share of all payments becomes a few
dozen rows.  Premium and claim months share their hash partitioning on
``(policy_id, year, month)`` and are joined without another shuffle.  The
count of distinct paying policies is a two-level aggregation, both levels
with partial aggregation, so a large segment never gathers its raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.calendar import month_start
from policyframe.functions.kpis import with_kpis, zero_fill
from policyframe.operators.history import active_rows, periods_on_days
from policyframe.operators.portfolio import (
    SEGMENT_COLUMNS,
    active_multiplicity,
    claim_months,
    premium_months,
    segments,
)

MONTH_KEYS = ["policy_id", "year", "month"]


def segment_policy_months(
    latest: DataFrame, premiums: DataFrame, claims: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Premium policy-months of active policies with their segment and same-month claims.

    One row per (premium policy-month, active_portfolio row of the policy);
    a policy without a portfolio row keeps one row with an all-NULL segment.
    Columns: policy_id, year, month, premium_amount, claim_amount,
    claim_count (claims absent or NULL as 0), then the segment.
    """
    return segment_rows_from_months(premium_months(premiums), claim_months(claims), latest, portfolio)


def segment_rows_from_months(
    premium_by_month: DataFrame, claim_by_month: DataFrame, latest: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """``segment_policy_months`` from policy-month sums of all payments and claims.

    ``premium_by_month`` has ``(policy_id, year, month, _premium)`` and
    ``claim_by_month`` ``(policy_id, year, month, _claim, _claim_rows)``, over
    every policy; the active scope and the repeat factor of repeated policies
    rows are applied here.
    """
    money = premium_by_month.select(*MONTH_KEYS, "_premium").join(
        claim_by_month.select(*MONTH_KEYS, "_claim", "_claim_rows"), MONTH_KEYS, "left"
    )
    scaled = money.join(active_multiplicity(latest), "policy_id").select(
        "policy_id",
        "year",
        "month",
        (F.col("_premium") * F.col("_k")).alias("premium_amount"),
        (zero_fill("_claim") * F.col("_k")).alias("claim_amount"),
        (zero_fill("_claim_rows") * F.col("_k")).alias("claim_count"),
    )
    return scaled.join(segments(portfolio), "policy_id", "left")


def summarize_segments(rows: DataFrame, period_keys: list[str]) -> DataFrame:
    """Segment totals and KPIs of ``segment_policy_months`` rows per segment and period."""
    keys = SEGMENT_COLUMNS + period_keys
    per_policy = rows.groupBy(*keys, "policy_id").agg(
        F.sum("premium_amount").alias("premium_amount"),
        F.sum("claim_amount").alias("claim_amount"),
        F.sum("claim_count").alias("claim_count"),
    )
    totals = per_policy.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("premium_amount").alias("total_premium"),
        F.sum("claim_amount").cast("double").alias("total_claim"),
        F.sum("claim_count").alias("claim_count"),
    )
    return with_kpis(
        totals.select(
            *keys,
            "policy_count",
            "total_premium",
            zero_fill("total_claim").cast("double").alias("total_claim"),
            zero_fill("claim_count").cast("long").alias("claim_count"),
        )
    )


def portfolio_summary(
    latest: DataFrame, premium_by_month: DataFrame, claim_by_month: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Monthly KPIs per product and insured segment over the active book.

    ``latest`` is ``latest_status``, ``portfolio`` the ``active_portfolio``, and
    the money comes as ``premium_months`` and ``claim_months``.  NULL keys group
    together; claims in a month without premium are not counted.
    """
    return summarize_segments(segment_rows_from_months(premium_by_month, claim_by_month, latest, portfolio), ["year", "month"])


def portfolio_summary_yearly(
    latest: DataFrame, premiums: DataFrame, claims: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Yearly KPIs per segment, from the same policy-months as the monthly summary.

    Ratios are computed on the yearly totals, not averaged over months.
    """
    rows = segment_policy_months(latest, premiums, claims, portfolio).drop("month")
    return summarize_segments(rows, ["year"])


def coverage_summary(active_coverages: DataFrame, portfolio: DataFrame) -> DataFrame:
    """One row per active policy and coverage with the policy's product and segment; no aggregation.

    ``product_id`` comes from the portfolio, so a policy whose insured is
    missing keeps its coverages with a NULL product and segment.
    """
    return (
        active_coverages.drop("product_id")
        .join(segments(portfolio), "policy_id", "left")
        .select(
            "policy_id",
            "coverage_id",
            "coverage_type",
            "coverage_limit",
            F.col("deductible").alias("coverage_deductible"),
            *SEGMENT_COLUMNS,
        )
    )


def activity_calendar(latest: DataFrame, paid: DataFrame, claimed: DataFrame) -> DataFrame:
    """Distinct (policy_id, year, month) with a payment or claim of an active policy.

    ``paid`` and ``claimed`` have a row for each payment and claim, or for each
    month that has any.  NULL year or month is kept as a value.  Months are made
    distinct before the semi-join to the active policies, so the join only sees
    policy-months.
    """
    months = paid.select(*MONTH_KEYS).union(claimed.select(*MONTH_KEYS)).distinct()
    active_ids = active_rows(latest).select("policy_id")
    return months.join(active_ids, "policy_id", "left_semi")


def status_timeline(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each month of the activity calendar, the policy's status period on day 1 of the month.

    No period on day 1 (a policy that starts mid-month) gives one row with a
    NULL status.
    """
    asked = calendar.select("policy_id", month_start("year", "month").alias("day"), "year", "month")
    return periods_on_days(history, asked).select(
        "policy_id", "year", "month", "policy_status", "start_date", "end_date", "updated_at"
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Distinct products; identical rows collapse, text compared exactly."""
    return products.select("product_id", "product_name", "renewal_flag").distinct()


def coverage_dimension(coverages: DataFrame) -> DataFrame:
    """Distinct coverage terms over all policies; ``coverage_id`` alone is not a key."""
    return coverages.select(
        "coverage_id",
        "coverage_type",
        "coverage_limit",
        F.col("deductible").alias("coverage_deductible"),
    ).distinct()
