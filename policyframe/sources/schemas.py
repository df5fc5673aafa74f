"""Declared schemas of the seven raw policy-book tables.

All columns are nullable on purpose: keys and not-null rules are checked by
``operators.quality`` after the load, so bad rows reach the checks instead of
failing the read.  A value that does not fit its declared type fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("renewal_flag", T.StringType()),
    ]
)

INSUREDS = T.StructType(
    [
        T.StructField("insured_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("insured_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

POLICY_STATUS_HISTORY = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

COVERAGES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("coverage_id", T.StringType()),
        T.StructField("coverage_type", T.StringType()),
        T.StructField("limit", T.LongType()),
        T.StructField("deductible", T.LongType()),
    ]
)

PREMIUMS = T.StructType(
    [
        T.StructField("premium_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# Raw tables in load order, each with its declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "insureds": INSUREDS,
    "policies": POLICIES,
    "policy_status_history": POLICY_STATUS_HISTORY,
    "coverages": COVERAGES,
    "premiums": PREMIUMS,
    "claims": CLAIMS,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
