"""The active book: premiums, claims, coverages and insured segments of active policies.

Scope is the policy's *current* status from ``latest_status``, applied to all
time: a policy whose newest status is not exactly 'active' contributes none
of its premiums, claims or coverages, whatever their dates.

The row-level models here join the full payment and claim tables to the
active policies on ``policy_id``.  Both sides grow with the book, so Spark
runs them as shuffle joins; a policy that holds a large share of the
payments (a group contract) is split by adaptive execution's skew-join
handling, because the active side holds only a few rows per policy.
Aggregating marts do not use these row-level joins: see ``marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.calendar import age_band, calendar_age
from policyframe.operators.history import active_rows
from policyframe.operators.skew import spread_join

SEGMENT_COLUMNS = ["product_id", "insured_gender", "insured_region", "insured_age_group"]


def active_premiums(latest: DataFrame, premiums: DataFrame) -> DataFrame:
    """Every payment of every active policy; repeats on either side multiply."""
    active = active_rows(latest).select("policy_id", "product_id")
    return active.join(premiums, "policy_id").select(
        "policy_id",
        "product_id",
        F.col("amount").alias("premium_amount"),
        F.year("payment_date").alias("premium_year"),
        F.month("payment_date").alias("premium_month"),
        "payment_method",
    )


def active_claims(latest: DataFrame, claims: DataFrame) -> DataFrame:
    """Every claim of every active policy, whatever the claim's status or date."""
    active = active_rows(latest).select("policy_id", "product_id")
    return active.join(claims, "policy_id").select(
        "policy_id",
        "product_id",
        "claim_amount",
        F.year("claim_date").alias("claim_year"),
        F.month("claim_date").alias("claim_month"),
        "claim_type",
        "claim_status",
    )


def active_coverages(latest: DataFrame, coverages: DataFrame) -> DataFrame:
    """Coverages of active policies; a policy with none keeps one row of NULL coverage fields.

    The coverages of a large group contract are spread over several tasks.
    """
    active = active_rows(latest).select("policy_id", "product_id")
    spread_by = ["coverage_id", "coverage_type", "coverage_limit", "deductible"]
    return spread_join(active, coverages, "policy_id", spread_by, keep_few=True).select(
        "policy_id",
        "product_id",
        "coverage_id",
        "coverage_type",
        "coverage_limit",
        "deductible",
    )


def active_portfolio(latest: DataFrame, insureds: DataFrame, as_of=None) -> DataFrame:
    """Active policies with their insured's name, gender, region and age band.

    Each active row joins every insured row of its ``insured_id``; a NULL or
    unknown insured drops the policy.  The age is the number of calendar-year
    boundaries up to ``as_of`` (today by default).
    """
    active = active_rows(latest).select("policy_id", "product_id", "insured_id")
    people = insureds.select(
        "insured_id",
        F.col("name").alias("insured_name"),
        F.col("gender").alias("insured_gender"),
        F.col("region").alias("insured_region"),
        age_band(calendar_age("birth_date", as_of)).alias("insured_age_group"),
    )
    return active.join(people, "insured_id").select(
        "policy_id",
        "product_id",
        "insured_id",
        "insured_name",
        "insured_gender",
        "insured_region",
        "insured_age_group",
    )


def active_multiplicity(latest: DataFrame) -> DataFrame:
    """``(policy_id, _k)``: how many ``latest_status`` rows each active policy has.

    Row-level active models repeat each payment and claim once per such row
    (a repeated policies row), so pre-aggregated amounts are scaled by ``_k``.
    """
    return active_rows(latest).groupBy("policy_id").agg(F.count(F.lit(1)).alias("_k"))


def months_of(rows: DataFrame, day: str) -> DataFrame:
    """Policy and calendar month of every row: policy_id, year, month."""
    return rows.select("policy_id", F.year(day).alias("year"), F.month(day).alias("month"))


def premium_months(premiums: DataFrame) -> DataFrame:
    """Payments summed per policy and payment month, before any join.

    The map-side partial aggregation collapses a hot policy to one row per
    month and map task, so later joins never see its raw payment rows.
    """
    return premiums.groupBy(
        "policy_id",
        F.year("payment_date").alias("year"),
        F.month("payment_date").alias("month"),
    ).agg(
        F.sum("amount").alias("_premium"),
        F.count(F.lit(1)).alias("_premium_rows"),
    )


def claim_months(claims: DataFrame) -> DataFrame:
    """Claims summed and counted per policy and claim month, before any join."""
    return claims.groupBy(
        "policy_id",
        F.year("claim_date").alias("year"),
        F.month("claim_date").alias("month"),
    ).agg(
        F.sum("claim_amount").alias("_claim"),
        F.count(F.lit(1)).alias("_claim_rows"),
    )


def active_premium_months(latest: DataFrame, premiums: DataFrame) -> DataFrame:
    """``(policy_id, year, month, premium_amount, premium_rows)`` over ``active_premiums``.

    Equal to grouping ``active_premiums`` by policy and month, but computed on
    pre-aggregated payments.
    """
    k = active_multiplicity(latest)
    return premium_months(premiums).join(k, "policy_id").select(
        "policy_id",
        "year",
        "month",
        (F.col("_premium") * F.col("_k")).alias("premium_amount"),
        (F.col("_premium_rows") * F.col("_k")).alias("premium_rows"),
    )


def active_claim_months(latest: DataFrame, claims: DataFrame) -> DataFrame:
    """``(policy_id, year, month, claim_amount, claim_count)`` over ``active_claims``."""
    k = active_multiplicity(latest)
    return claim_months(claims).join(k, "policy_id").select(
        "policy_id",
        "year",
        "month",
        (F.col("_claim") * F.col("_k")).alias("claim_amount"),
        (F.col("_claim_rows") * F.col("_k")).alias("claim_count"),
    )


def segments(portfolio: DataFrame) -> DataFrame:
    """``(policy_id, segment...)`` rows of the active portfolio."""
    return portfolio.select("policy_id", *SEGMENT_COLUMNS)
