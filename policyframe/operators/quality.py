"""Declared data checks, their violation lists, and the quality report.

Checks are declared once as data (``DECLARED_CHECKS``, 117 of them over the
raw tables and the eighteen models) and evaluated as DataFrames:

* row checks (not-null, accepted values and the three date rules) of one
  relation share a single aggregation, i.e. one scan;
* checks on keys (uniqueness and relationships) turn each row into the keys it
  is asked for, and one aggregation counts the keys of all relations.  It is
  combined on the map side, so a hot key never gathers its rows in one task.

Failing checks are reported, never raised: the report is itself a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.calendar import as_timestamp
from policyframe.operators.frames import union_all

# Values allowed for policy and status-history statuses, and for insured gender.
ACCEPTED_STATUSES = ("active", "cancelled", "expired", "pending")
ACCEPTED_GENDERS = ("M", "F", "Other")

# Freshness thresholds of the policies source, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

REPORT_COLUMNS = ["table_name", "check_name", "column_names", "failures", "status"]


@dataclass(frozen=True)
class Check:
    """One declared check on a relation."""

    table_name: str
    check_name: str
    columns: tuple[str, ...] = ()
    accepted: tuple[str, ...] = field(default=())
    parent: tuple[str, str] | None = None

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)


def _not_null(relation: str, *columns: str) -> list[Check]:
    return [Check(relation, "not_null", (c,)) for c in columns]


def _unique(relation: str, column: str) -> list[Check]:
    return [Check(relation, "unique", (column,))]


def _accepted(relation: str, column: str, values: tuple[str, ...]) -> list[Check]:
    return [Check(relation, "accepted_values", (column,), accepted=values)]


def _row(relation: str, name: str) -> list[Check]:
    return [Check(relation, name)]


DECLARED_CHECKS: list[Check] = [
    # Raw sources
    *_not_null("policies", "policy_id"), *_unique("policies", "policy_id"),
    *_not_null("coverages", "coverage_id"),
    *_not_null("insureds", "insured_id"), *_unique("insureds", "insured_id"),
    *_not_null("claims", "claim_id"), *_unique("claims", "claim_id"),
    *_not_null("policy_status_history", "policy_id"),
    *_not_null("premiums", "premium_id"), *_unique("premiums", "premium_id"),
    *_not_null("products", "product_id"), *_unique("products", "product_id"),
    # Staging models
    *_unique("stage_policies", "policy_id"),
    *_not_null("stage_policies", "policy_id", "insured_id", "product_id", "status",
               "effective_date", "expiry_date", "updated_at"),
    *_accepted("stage_policies", "status", ACCEPTED_STATUSES),
    *_row("stage_policies", "expiry_after_effective"),
    *_row("stage_policies", "updated_after_effective"),
    *_not_null("stage_status_history", "policy_id", "status", "start_date", "updated_at"),
    *_accepted("stage_status_history", "status", ACCEPTED_STATUSES),
    *_row("stage_status_history", "end_after_start"),
    *_unique("stage_insureds", "insured_id"),
    *_not_null("stage_insureds", "insured_id", "name", "gender", "birth_date", "region"),
    *_accepted("stage_insureds", "gender", ACCEPTED_GENDERS),
    *_unique("stage_products", "product_id"),
    *_not_null("stage_products", "product_id", "product_name", "renewal_flag"),
    *_not_null("stage_coverages", "policy_id", "coverage_id", "coverage_type", "coverage_limit", "deductible"),
    Check("stage_coverages", "unique_combination", ("policy_id", "coverage_id")),
    *_unique("stage_premiums", "premium_id"),
    *_not_null("stage_premiums", "premium_id", "policy_id", "amount", "payment_date",
               "payment_method", "active_year"),
    Check("stage_premiums", "relationships", ("policy_id",), parent=("stage_policies", "policy_id")),
    *_unique("stage_claims", "claim_id"),
    *_not_null("stage_claims", "claim_id", "policy_id", "claim_amount", "claim_date",
               "claim_type", "claim_status"),
    Check("stage_claims", "relationships", ("policy_id",), parent=("stage_policies", "policy_id")),
    # Intermediate models
    *_unique("latest_status", "policy_id"),
    *_not_null("latest_status", "policy_id", "policy_status", "start_date", "updated_at"),
    *_accepted("latest_status", "policy_status", ACCEPTED_STATUSES),
    *_row("latest_status", "end_after_start"),
    *_not_null("status_periods", "policy_id", "policy_status", "start_date", "updated_at"),
    *_accepted("status_periods", "policy_status", ACCEPTED_STATUSES),
    *_row("status_periods", "end_after_start"),
    *_not_null("active_premiums", "policy_id", "product_id", "premium_amount", "premium_year",
               "premium_month", "payment_method"),
    *_not_null("active_claims", "policy_id", "product_id", "claim_amount", "claim_year",
               "claim_month", "claim_type", "claim_status"),
    *_not_null("active_coverages", "policy_id", "product_id", "coverage_type", "coverage_limit", "deductible"),
    *_not_null("active_portfolio", "policy_id", "product_id", "insured_id", "insured_name",
               "insured_gender", "insured_region", "insured_age_group"),
    # Marts and dimensions
    *_not_null("portfolio_summary", "product_id", "insured_gender", "insured_region", "insured_age_group",
               "year", "month", "policy_count", "total_premium", "total_claim"),
    *_not_null("coverage_summary", "policy_id", "coverage_id"),
    *_not_null("status_timeline", "policy_id", "year", "month"),
    *_not_null("product_dimension", "product_id"), *_unique("product_dimension", "product_id"),
    *_not_null("coverage_dimension", "coverage_id"),
]

# Staging models are projections of their raw table that keep every row and the columns of its checks.
STAGED_ROWS = {
    "policies": "stage_policies", "policy_status_history": "stage_status_history", "insureds": "stage_insureds",
    "products": "stage_products", "coverages": "stage_coverages", "premiums": "stage_premiums", "claims": "stage_claims",
}

# Staging columns declared not-null (every staging column but the raw history end date).
STAGING_NOT_NULL = [c for c in DECLARED_CHECKS if c.check_name == "not_null" and c.table_name.startswith("stage_")]


# Row conditions of the date rules: a NULL in either date passes.
def end_after_start_violation() -> Column:
    return F.col("end_date") < F.col("start_date")


def expiry_after_effective_violation() -> Column:
    return F.col("expiry_date") < F.col("effective_date")


def updated_after_effective_violation() -> Column:
    """Updated before midnight at the start of the effective day."""
    return F.col("updated_at") < F.col("effective_date").cast("timestamp_ntz")


ROW_RULES = {
    "end_after_start": end_after_start_violation,
    "expiry_after_effective": expiry_after_effective_violation,
    "updated_after_effective": updated_after_effective_violation,
}


# Violation lists


def check_not_null(relations: dict[str, DataFrame], checks: list[Check] = STAGING_NOT_NULL) -> DataFrame:
    """NULL count of every declared not-null column, one row per (relation, column), zeros included."""
    parts = []
    for relation in dict.fromkeys(c.table_name for c in checks):
        cols = [c.columns[0] for c in checks if c.table_name == relation]
        counts = relations[relation].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(relation).alias("relation"),
                                F.lit(c).alias("column_name"),
                                F.col(c).cast("long").alias("null_rows"),
                            )
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    return union_all(parts)


def _value_counts(df: DataFrame, relation: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique(relations: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Non-NULL values held by two or more rows of a declared unique column."""
    if checks is None:
        checks = [c for c in DECLARED_CHECKS if c.check_name == "unique" and c.table_name.startswith("stage_")]
    parts = [
        _value_counts(relations[c.table_name], c.table_name, c.columns[0]).where(F.col("occurrences") > 1)
        for c in checks
    ]
    return union_all(parts)


def check_accepted_values(relations: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Distinct values outside the accepted list, with their row counts; NULL passes."""
    if checks is None:
        checks = [
            c for c in DECLARED_CHECKS if c.check_name == "accepted_values" and c.table_name.startswith("stage_")
        ]
    parts = [
        _value_counts(
            relations[c.table_name].where(~F.col(c.columns[0]).isin(list(c.accepted))),
            c.table_name,
            c.columns[0],
        )
        for c in checks
    ]
    return union_all(parts)


def check_unique_combination(coverages: DataFrame, columns=("policy_id", "coverage_id")) -> DataFrame:
    """Key combinations held by two or more rows; NULLs group together."""
    return (
        coverages.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact text).

    A task holds the parent's keys only.  Its child rows pass by unsorted, and
    those of a frequent key can be split over several tasks.
    """
    keys = parent.select(F.col(parent_column).alias(column)).hint("shuffle_hash")
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationships(premiums: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Premium and claim rows whose policy_id names no policy."""
    return orphans(premiums, "policy_id", policies, "policy_id").select(
        F.lit("stage_premiums").alias("relation"), F.col("premium_id").alias("child_id"), "policy_id"
    ).unionByName(
        orphans(claims, "policy_id", policies, "policy_id").select(
            F.lit("stage_claims").alias("relation"), F.col("claim_id").alias("child_id"), "policy_id"
        )
    )


def check_end_after_start(history: DataFrame, periods: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of the history, the periods and the newest statuses whose end precedes their start."""
    cols = ["policy_id", "policy_status", "start_date", "end_date", "updated_at"]
    staged = history.withColumnRenamed("status", "policy_status")
    parts = [
        df.where(end_after_start_violation()).select(F.lit(name).alias("relation"), *cols)
        for name, df in (
            ("stage_status_history", staged),
            ("status_periods", periods),
            ("latest_status", latest),
        )
    ]
    return union_all(parts)


def check_expiry_after_effective(policies: DataFrame) -> DataFrame:
    """Policies rows whose expiry date precedes their effective date."""
    return policies.where(expiry_after_effective_violation())


def check_updated_after_effective(policies: DataFrame) -> DataFrame:
    """Policies rows last updated before midnight at the start of their effective date."""
    return policies.where(updated_after_effective_violation())


# Report


def _row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of a relation's single-pass checks, from one aggregation over it."""

    def failures(check: Check) -> Column:
        if check.check_name == ROW_COUNT:
            return F.count(F.lit(1))
        if check.check_name == "not_null":
            return F.count_if(F.col(check.columns[0]).isNull())
        if check.check_name == "accepted_values":
            c = F.col(check.columns[0])
            return F.count_distinct(F.when(~c.isin(list(check.accepted)), c))
        return F.count_if(ROW_RULES[check.check_name]())

    counts = df.agg(*[failures(c).alias(f"_c{i}") for i, c in enumerate(checks)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.table_name).alias("table_name"),
                        F.lit(c.check_name).alias("check_name"),
                        F.lit(c.column_names).alias("column_names"),
                        F.col(f"_c{i}").cast("long").alias("failures"),
                    )
                    for i, c in enumerate(checks)
                ]
            )
        ).alias("r")
    ).select("r.*")


# Asks for the number of a relation's rows, which the pass over its row checks counts as well.
ROW_COUNT = "row_count"
# Checks answered by one aggregation pass over their relation.
_ROW_CHECKS = {ROW_COUNT, "not_null", "accepted_values", *ROW_RULES}


def _key_check_counts(relations: dict[str, DataFrame], checks: list[tuple[str, Check]]) -> DataFrame:
    """Failures of the checks on keys, from one aggregation over the keys of all relations.

    ``checks`` come with the relation that answers them; equal questions are
    counted once and reported for each check.
    """
    spark = next(iter(relations.values())).sparkSession
    questions: dict[tuple, list[Check]] = {}
    for relation, check in checks:
        questions.setdefault((relation, check.check_name, check.columns, check.parent), []).append(check)
    # For each relation, the keys that its rows give: question, columns, and whether they are a parent's.
    asked: dict[str, list[tuple[int, tuple[str, ...], bool]]] = {}
    for number, (relation, name, columns, parent) in enumerate(questions):
        asked.setdefault(relation, []).append((number, columns, False))
        if parent:
            asked.setdefault(parent[0], []).append((number, (parent[1],), True))

    def keys_of(relation: str) -> DataFrame:
        keys = [
            F.struct(F.lit(number).alias("question"), F.array(*(F.col(c).cast("string") for c in columns)).alias("key"), F.lit(parent).alias("parent"))
            for number, columns, parent in asked[relation]
        ]
        return relations[relation].select(F.inline(F.array(*keys)))

    # A single NULL is no key; in a combination, NULLs are values like others.
    keys = union_all([keys_of(relation) for relation in asked]).where((F.size("key") > 1) | F.col("key")[0].isNotNull())
    counted = keys.groupBy("question", "key").agg(F.count_if(~F.col("parent")).alias("rows"), F.count_if("parent").alias("parents"))
    found = counted.groupBy("question").agg(
        F.count_if(F.col("rows") > 1).alias("repeated"), F.sum(F.when(F.col("parents") == 0, F.col("rows"))).alias("orphans")
    )
    reported = [
        (number, *(check.table_name, check.check_name, check.column_names))
        for number, same in enumerate(questions.values()) for check in same
    ]
    declared = spark.createDataFrame(reported, "question int, table_name string, check_name string, column_names string")
    failures = F.when(F.col("check_name") == "relationships", F.col("orphans")).otherwise(F.col("repeated"))
    return declared.join(found, "question", "left").select(
        "table_name", "check_name", "column_names", F.coalesce(failures, F.lit(0)).cast("long").alias("failures")
    )


def quality_report(
    relations: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS, same_rows: dict[str, str] | None = None
) -> DataFrame:
    """Evaluate ``checks`` over ``relations`` (name -> DataFrame); one row per check.

    ``failures`` counts offending rows for row and relationship checks, and
    offending distinct values or key combinations for the others; ``status``
    is 'pass' at zero failures, else 'fail'.

    ``same_rows`` names relations that hold the same rows and checked columns as
    another one; their checks are answered together with it.
    """
    answering = [((same_rows or {}).get(c.table_name, c.table_name), c) for c in checks]
    parts = []
    for relation in dict.fromkeys(relation for relation, _ in answering):
        row_checks = [c for r, c in answering if r == relation and c.check_name in _ROW_CHECKS]
        if row_checks:
            parts.append(_row_check_counts(relations[relation], row_checks))
    key_checks = [(r, c) for r, c in answering if c.check_name not in _ROW_CHECKS]
    if key_checks:
        parts.append(_key_check_counts(relations, key_checks))
    return union_all(parts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")).select(
        *REPORT_COLUMNS
    )


# Freshness, links and duplicates


def source_freshness(
    table: DataFrame, now=None, column: str = "updated_at", table_name: str = "policies"
) -> DataFrame:
    """Newest load time of a source, its age in hours, and pass / warn / error at 24 and 48 hours.

    An empty table or an all-NULL column gives NULL time and age and 'error';
    a load time after ``now`` gives a negative age and 'pass'.
    """
    newest = table.agg(F.max(F.col(column).cast("timestamp_ntz")).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_timestamp(now)) / F.lit(3_600_000_000.0)
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > FRESHNESS_ERROR_HOURS, "error")
        .when(F.col("age_hours") > FRESHNESS_WARN_HOURS, "warn")
        .otherwise("pass")
    )
    return (
        newest.withColumn("age_hours", age.cast("double"))
        .withColumn("status", status)
        .select(F.lit(table_name).alias("table_name"), "max_loaded_at", "age_hours", "status")
    )


# The six links of the book: (child table, child column, parent table, parent column).
BOOK_LINKS = [
    ("policies", "insured_id", "insureds", "insured_id"),
    ("policies", "product_id", "products", "product_id"),
    ("policy_status_history", "policy_id", "policies", "policy_id"),
    ("coverages", "policy_id", "policies", "policy_id"),
    ("premiums", "policy_id", "policies", "policy_id"),
    ("claims", "policy_id", "policies", "policy_id"),
]


def link_report(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Orphan rows, orphan values and NULL rows of one child -> parent link (one row).

    The child is reduced to one row per key value (with its row count) before
    the join, so a key held by a third of the child rows is one row.
    """
    keys = child.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_column).alias("_key")).distinct().withColumn("_found", F.lit(True))
    linked = keys.join(parents, "_key", "left")
    orphan = F.col("_key").isNotNull() & F.col("_found").isNull()
    return linked.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_rows"),
    )


def unlinked_references(tables: dict[str, DataFrame], links=BOOK_LINKS) -> DataFrame:
    """Orphan and NULL reference counts for each link of the book (one row per link)."""
    parts = [
        link_report(tables[child], column, tables[parent], parent_column).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            "orphan_rows",
            "orphan_values",
            "null_rows",
        )
        for child, column, parent, parent_column in links
    ]
    return union_all(parts)


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, distinct non-NULL keys (first column) and keys held by two or more rows."""
    key = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(key).cast("long").alias("key_values"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") >= 2)).cast("long").alias("repeated_key_values"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_rows`` for every table of ``tables`` (one row each)."""
    return union_all([duplicate_rows(df, name) for name, df in tables.items()])
