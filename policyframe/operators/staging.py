"""Staging models: typed projections of the raw tables.

Each keeps every input row (repeats included), fixes the column list and
order, types dates and timestamps, and renames the few columns whose raw
names clash with reserved words or other tables.  Nothing is deduplicated,
trimmed or case-folded: cleaning here would hide faults from the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_policies(policies: DataFrame) -> DataFrame:
    return policies.select(
        "policy_id",
        "insured_id",
        "product_id",
        "status",
        F.col("effective_date").cast("date").alias("effective_date"),
        F.col("expiry_date").cast("date").alias("expiry_date"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def stage_status_history(history: DataFrame) -> DataFrame:
    return history.select(
        "policy_id",
        "status",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def stage_insureds(insureds: DataFrame) -> DataFrame:
    return insureds.select(
        "insured_id",
        "name",
        "gender",
        F.col("birth_date").cast("date").alias("birth_date"),
        "region",
    )


def stage_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "renewal_flag")


def stage_coverages(coverages: DataFrame) -> DataFrame:
    return coverages.select(
        "policy_id",
        "coverage_id",
        "coverage_type",
        F.col("limit").alias("coverage_limit"),
        "deductible",
    )


def stage_premiums(premiums: DataFrame) -> DataFrame:
    return premiums.select(
        "premium_id",
        "policy_id",
        "amount",
        F.col("payment_date").cast("date").alias("payment_date"),
        "payment_method",
        F.col("year").cast("int").alias("active_year"),
    )


def stage_claims(claims: DataFrame) -> DataFrame:
    return claims.select(
        "claim_id",
        "policy_id",
        "claim_amount",
        F.col("claim_date").cast("date").alias("claim_date"),
        "claim_type",
        F.col("status").alias("claim_status"),
    )


# Staging model name -> (raw table it reads, function).
STAGING_MODELS = {
    "stage_policies": ("policies", stage_policies),
    "stage_status_history": ("policy_status_history", stage_status_history),
    "stage_insureds": ("insureds", stage_insureds),
    "stage_products": ("products", stage_products),
    "stage_coverages": ("coverages", stage_coverages),
    "stage_premiums": ("premiums", stage_premiums),
    "stage_claims": ("claims", stage_claims),
}
