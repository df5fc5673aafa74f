"""Further analyses of the policy book built on the core models.

Each report is a DataFrame function over staged tables or models.  Money is
always summed per policy (or policy-month) before it meets another table, so
no join sees the raw payment or claim rows of a large group contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.calendar import as_date
from policyframe.functions.kpis import safe_ratio, zero_fill
from policyframe.operators.billing import years_paid
from policyframe.operators.history import newest_history_rows
from policyframe.operators.marts import segment_policy_months
from policyframe.operators.portfolio import (
    SEGMENT_COLUMNS,
    active_claim_months,
    active_premium_months,
)
from policyframe.operators.skew import spread_join


# Status history


def monthly_status_flows(transitions: DataFrame) -> DataFrame:
    """Status transitions counted per calendar month and (from, to) pair; NULLs group together."""
    return transitions.groupBy(
        F.year("transition_date").alias("year"),
        F.month("transition_date").alias("month"),
        "from_status",
        "to_status",
    ).agg(F.count(F.lit(1)).alias("transitions"))


def policy_status_mismatch(policies: DataFrame, history: DataFrame) -> DataFrame:
    """Policies rows whose stored status differs from their newest history status.

    Text is compared exactly; NULL differs from any value and equals NULL.
    """
    picked = newest_history_rows(history).select(
        "policy_id",
        F.col("status").alias("latest_status"),
        F.col("start_date").alias("latest_start_date"),
    )
    return (
        policies.select("policy_id", F.col("status").alias("stored_status"))
        .join(picked, "policy_id")
        .where(~F.col("stored_status").eqNullSafe(F.col("latest_status")))
        .select("policy_id", "stored_status", "latest_status", "latest_start_date")
    )


def active_past_expiry(policies: DataFrame, history: DataFrame, as_of=None) -> DataFrame:
    """Policies still 'active' by their newest history row although their expiry date is before ``as_of``."""
    day = as_date(as_of)
    picked = newest_history_rows(history).where(F.col("status") == F.lit("active")).select("policy_id")
    return (
        policies.where(F.col("expiry_date") < day)
        .join(picked, "policy_id")
        .select(
            "policy_id",
            "product_id",
            "effective_date",
            "expiry_date",
            F.datediff(day, F.col("expiry_date")).alias("days_past_expiry"),
        )
    )


# Active book


def active_book_segments(portfolio: DataFrame) -> DataFrame:
    """Policies and insured persons per product and insured segment of the active book."""
    return portfolio.groupBy(*SEGMENT_COLUMNS).agg(
        F.count_distinct("policy_id").alias("policy_count"),
        F.count_distinct("insured_id").alias("insured_count"),
    )


def coverage_count(coverage_summary: DataFrame) -> DataFrame:
    """Coverages per active policy; a policy without coverage has 0."""
    return coverage_summary.groupBy("policy_id").agg(F.count("coverage_id").alias("coverage_count"))


def coverage_type_summary(coverage_summary: DataFrame) -> DataFrame:
    """Per coverage type: policies covered, coverage rows, total limit and mean deductible."""
    return (
        coverage_summary.where(F.col("coverage_id").isNotNull())
        .groupBy("coverage_type")
        .agg(
            F.count_distinct("policy_id").alias("policy_count"),
            F.count(F.lit(1)).alias("coverage_rows"),
            F.sum("coverage_limit").alias("total_limit"),
            F.avg("coverage_deductible").alias("mean_deductible"),
        )
    )


def policy_month_totals(latest: DataFrame, premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Premiums and claims of each active policy-month, claim-only months included.

    Premium months and claim months, each already one row per policy-month,
    meet in a full outer join on the policy and a NULL-safe year and month
    (a NULL year or month is a value of its own).
    """
    prem = active_premium_months(latest, premiums).alias("p")
    clm = active_claim_months(latest, claims).alias("c")
    same_month = (
        (F.col("p.policy_id") == F.col("c.policy_id"))
        & F.col("p.year").eqNullSafe(F.col("c.year"))
        & F.col("p.month").eqNullSafe(F.col("c.month"))
    )
    has_premium = F.col("p.policy_id").isNotNull()
    return prem.join(clm, same_month, "full").select(
        F.coalesce("p.policy_id", "c.policy_id").alias("policy_id"),
        F.when(has_premium, F.col("p.year")).otherwise(F.col("c.year")).alias("year"),
        F.when(has_premium, F.col("p.month")).otherwise(F.col("c.month")).alias("month"),
        F.col("p.premium_amount").alias("premium_total"),
        zero_fill("p.premium_rows").cast("long").alias("premium_rows"),
        F.col("c.claim_amount").alias("claim_total"),
        zero_fill("c.claim_count").cast("long").alias("claim_count"),
    )


def _was_paid(month: str) -> Column:
    """Whether the column ``month`` is among the months of ``years_paid``; a NULL on either side is not."""
    return F.coalesce(F.getbit("paid", F.col(month)), F.lit(0)) == 1


def dropped_claims(active_claims: DataFrame, premiums: DataFrame) -> DataFrame:
    """Active claims in a policy-month without any payment, which the monthly summary leaves out.

    A claim with a NULL year or month never matches and is listed.
    ``premiums`` is the staged table: an active claim's policy is active, so
    its payment months are exactly its active premium months.  They come as one
    row per policy and year.
    """
    paid = years_paid(premiums).withColumnRenamed("year", "claim_year")
    with_paid = active_claims.join(paid, ["policy_id", "claim_year"], "left")
    return with_paid.where(~_was_paid("claim_month")).select(*active_claims.columns)


def approx_segment_policy_count(
    latest: DataFrame, premiums: DataFrame, claims: DataFrame, portfolio: DataFrame, lg_nominal: int = 14
) -> DataFrame:
    """Monthly paying-policy counts per segment from mergeable theta sketches.

    Groups are those of ``portfolio_summary``.  One aggregation builds a sketch
    per group, partially on the map side.  A sketch counts exactly up to
    ``2 ** lg_nominal`` policies; beyond, its relative standard error is under
    1% by default.  ``total_premium`` is exact.
    """
    rows = segment_policy_months(latest, premiums, claims, portfolio)
    return rows.groupBy(*SEGMENT_COLUMNS, "year", "month").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("policy_id", lg_nominal)).cast("double").alias("policy_count_estimate"),
        F.sum("premium_amount").alias("total_premium"),
    )


def kpi_reconciliation(
    latest: DataFrame, premiums: DataFrame, claims: DataFrame, summary: DataFrame
) -> DataFrame:
    """Per month: active premiums and claims in, what the summary reports, and what it drops.

    Months are those with an active payment or claim (NULL is a month of its
    own).  Each figure is summed per month from policy-month aggregates, and
    the per-month figures meet in outer joins on a NULL-safe year and month.
    Claims are dropped as in ``dropped_claims``: the months paid come as one row
    per policy and year, so only the claims are shuffled to find them.
    """
    prem = active_premium_months(latest, premiums)
    clm = active_claim_months(latest, claims).join(years_paid(premiums), ["policy_id", "year"], "left")
    dropped = F.when(~_was_paid("month"), F.col("claim_amount"))

    def monthly(df: DataFrame, **sums) -> DataFrame:
        return df.groupBy("year", "month").agg(*[F.sum(col).alias(name) for name, col in sums.items()])

    def same_month(left: DataFrame, right: DataFrame):
        return left["year"].eqNullSafe(right["_year"]) & left["month"].eqNullSafe(right["_month"])

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"year": "_year", "month": "_month"})

    money_in = monthly(prem, premium_in="premium_amount").withColumn("_paid", F.lit(True))
    claims_in = keyed(monthly(clm, claim_in="claim_amount", claim_dropped=dropped))
    paid = F.col("_paid").isNotNull()
    months = money_in.join(claims_in, same_month(money_in, claims_in), "full").select(
        F.when(paid, F.col("year")).otherwise(F.col("_year")).alias("year"),
        F.when(paid, F.col("month")).otherwise(F.col("_month")).alias("month"),
        "premium_in",
        "claim_in",
        "claim_dropped",
    )
    reported = keyed(monthly(summary, premium_reported="total_premium", claim_reported="total_claim"))
    return months.join(reported, same_month(months, reported), "left").select(
        "year",
        "month",
        zero_fill("premium_in").cast("long").alias("premium_in"),
        zero_fill("premium_reported").cast("long").alias("premium_reported"),
        zero_fill("claim_in").cast("double").alias("claim_in"),
        zero_fill("claim_reported").cast("double").alias("claim_reported"),
        zero_fill("claim_dropped").cast("double").alias("claim_dropped"),
    )


# Whole book, whatever the status


def claims_outside_term(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims dated before their policy takes effect ('before') or after it expires ('after')."""
    position = F.when(F.col("claim_date") < F.col("effective_date"), "before").when(
        F.col("claim_date") > F.col("expiry_date"), "after"
    )
    return (
        claims.select("claim_id", "policy_id", "claim_date")
        .join(policies.select("policy_id", "effective_date", "expiry_date"), "policy_id")
        .withColumn("position", position)
        .where(F.col("position").isNotNull())
        .select("claim_id", "policy_id", "claim_date", "effective_date", "expiry_date", "position")
    )


def cohort_loss_ratio(policies: DataFrame, premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Loss ratio per product and issue-year cohort over every policy, whatever its status.

    Each policies row carries its policy's total premium and claim (0 when
    none); a repeated policies row counts its money again.
    """
    prem = premiums.groupBy("policy_id").agg(F.sum("amount").alias("_premium"))
    clm = claims.groupBy("policy_id").agg(F.sum("claim_amount").alias("_claim"))
    rows = (
        policies.select("policy_id", "product_id", F.year("effective_date").alias("issue_year"))
        .join(prem, "policy_id", "left")
        .join(clm, "policy_id", "left")
    )
    totals = rows.groupBy("product_id", "issue_year").agg(
        F.count_distinct("policy_id").alias("policy_count"),
        F.sum(zero_fill("_premium")).cast("long").alias("total_premium"),
        F.sum(zero_fill("_claim")).cast("double").alias("total_claim"),
    )
    return totals.withColumn("loss_ratio", safe_ratio("total_claim", "total_premium"))


def contract_profitability(policies: DataFrame, premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Every contract with its money and its group: product, issue year and profitability.

    A contract is a distinct policy, product and issue year.  It is 'onerous'
    when the claims of its policy exceed the premiums, else 'profitable'.
    """
    paid = premiums.groupBy("policy_id").agg(F.sum("amount").alias("_premium"))
    claimed = claims.groupBy("policy_id").agg(F.sum("claim_amount").alias("_claim"))
    return (
        policies.select("policy_id", "product_id", F.year("effective_date").alias("issue_year"))
        .distinct()
        .join(paid, "policy_id", "left")
        .join(claimed, "policy_id", "left")
        .select(
            "policy_id",
            "product_id",
            "issue_year",
            zero_fill("_premium").cast("long").alias("premium"),
            zero_fill("_claim").cast("double").alias("claim"),
        )
        .withColumn("profitability", F.when(F.col("claim") > F.col("premium"), "onerous").otherwise("profitable"))
    )


def contract_groups(contracts: DataFrame) -> DataFrame:
    """Contracts, money and loss ratio of each group of ``contract_profitability``."""
    return (
        contracts.groupBy("product_id", "issue_year", "profitability")
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            F.sum("premium").alias("total_premium"),
            F.sum("claim").alias("total_claim"),
        )
        .withColumn("loss_ratio", safe_ratio("total_claim", "total_premium"))
    )


def cohort_earned_loss_ratio(earned: DataFrame, claims: DataFrame, policies: DataFrame, last) -> DataFrame:
    """Claims over earned premium per product, issue-year cohort and accident year.

    ``earned`` is ``earned_premium_monthly`` up to the same closing date
    ``last``; later claims are left out, and undated money stands under a NULL
    year.  A policy's money counts once in every cohort its policies rows name.
    """
    counted = claims.where(F.col("claim_date").isNull() | (F.col("claim_date") <= as_date(last)))
    money = earned.select("policy_id", "year", "earned_premium", F.lit(0).alias("_claims"), F.lit(0.0).alias("_claim"))
    money = money.union(
        counted.select("policy_id", F.year("claim_date"), F.lit(0.0), F.lit(1), zero_fill("claim_amount").cast("double"))
    )
    per_policy = money.groupBy("policy_id", "year").agg(
        F.sum("earned_premium").alias("_earned"), F.sum("_claims").alias("_claims"), F.sum("_claim").alias("_claim")
    )
    cohorts = policies.select("policy_id", "product_id", F.year("effective_date").alias("issue_year")).distinct()
    return (
        per_policy.join(cohorts, "policy_id")
        .groupBy("product_id", "issue_year", "year")
        .agg(
            F.sum("_earned").alias("earned_premium"),
            F.sum("_claims").alias("claim_count"),
            F.sum("_claim").alias("total_claim"),
        )
        .withColumn("loss_ratio", safe_ratio("total_claim", "earned_premium"))
    )


def product_year_premium(policies: DataFrame, premiums: DataFrame) -> DataFrame:
    """Premium per product and recorded payment year over the whole book.

    Payments are summed per policy and year before the join, so a policy's
    payments reach the join as one row per year.
    """
    per_policy = premiums.groupBy("policy_id", F.col("active_year").alias("year")).agg(
        F.sum("amount").alias("_premium")
    )
    return (
        per_policy.join(policies.select("policy_id", "product_id"), "policy_id")
        .groupBy("product_id", "year")
        .agg(F.sum("_premium").alias("total_premium"))
    )


def product_year_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims per product and calendar year of the claim date, over the whole book."""
    per_policy = claims.groupBy("policy_id", F.year("claim_date").alias("year")).agg(
        F.sum("claim_amount").alias("_claim")
    )
    return (
        per_policy.join(policies.select("policy_id", "product_id"), "policy_id")
        .groupBy("product_id", "year")
        .agg(F.sum("_claim").alias("total_claim"))
    )


def product_year_loss_ratio(
    premium_by_year: DataFrame, claim_by_year: DataFrame, low: float = 0.85, high: float = 1.05
) -> DataFrame:
    """Loss ratio per product-year with non-zero premium, flagged against the inclusive band [low, high]."""
    rows = premium_by_year.where(F.col("total_premium") != 0)
    ratio = safe_ratio("total_claim", "total_premium")
    return (
        rows.join(claim_by_year, ["product_id", "year"], "left")
        .select(
            "product_id",
            "year",
            "total_premium",
            zero_fill("total_claim").cast("double").alias("total_claim"),
        )
        .withColumn("loss_ratio", ratio)
        .withColumn("in_band", F.coalesce(F.col("loss_ratio").between(low, high), F.lit(False)))
    )


def coverage_catalogue(policies: DataFrame, coverages: DataFrame) -> DataFrame:
    """Distinct (product_id, coverage_id) pairs observed on the book's coverages."""
    return (
        coverages.select("policy_id", "coverage_id")
        .where(F.col("coverage_id").isNotNull())
        .distinct()
        .join(policies.select("policy_id", "product_id").where(F.col("product_id").isNotNull()), "policy_id")
        .select("product_id", "coverage_id")
        .distinct()
    )


def expand_coverage_templates(policies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Give every policy with a product the coverage set of that product.

    Products are few and may each hold a large share of the policies; those of
    a large product are spread over several tasks.
    """
    book = policies.select("policy_id", "product_id").where(F.col("product_id").isNotNull())
    return spread_join(catalogue, book, "product_id", ["policy_id"]).select("policy_id", "product_id", "coverage_id")


# Statuses counted by the persistency report, in report order.
PERSISTENCY_STATUSES = ("active", "pending", "cancelled", "expired")


def persistency_by_cohort(policies: DataFrame, history: DataFrame) -> DataFrame:
    """Policies per product and issue-year cohort by their current status, and the share still active.

    The current status is the newest history row's (exact text); any other
    text or NULL counts in ``other``, and a policy without history in
    ``no_history``, so the columns add up to ``policy_count``.
    ``persistency`` is active policies over all policies of the cohort.
    """
    picked = newest_history_rows(history).select("policy_id", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    listed = F.coalesce(F.col("_status").isin(*PERSISTENCY_STATUSES), F.lit(False))
    # A policy has one current status, so after this distinct each policy is
    # one row of its cohort and plain conditional counts are distinct counts.
    per_policy = (
        policies.select("policy_id", "product_id", F.year("effective_date").alias("issue_year"))
        .join(picked, "policy_id", "left")
        .distinct()
    )
    counts = per_policy.groupBy("product_id", "issue_year").agg(
        F.count("policy_id").alias("policy_count"),
        *[F.count_if(F.col("_status") == s).alias(s) for s in PERSISTENCY_STATUSES],
        F.count_if(F.col("_found") & ~listed).alias("other"),
        F.count_if(F.col("policy_id").isNotNull() & F.col("_found").isNull()).alias("no_history"),
    )
    return counts.withColumn("persistency", safe_ratio("active", "policy_count"))
