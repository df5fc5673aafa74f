"""Cleaning of the raw book: one spelling per status, no repeated rows, no row without a valid key.

Nothing is dropped for good: rows that break their table's key are set aside
for a person to decide on.

Few rows of a real book repeat another one or share its key.  They are found by
hashes first (``repeated_hashes``), so only they are shuffled and compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.operators.skew import collapse_copies, deal_out, frequent_keys

# The columns that identify a row of each table; the status history has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "insureds": ("insured_id",),
    "policies": ("policy_id",),
    "policy_status_history": (),
    "coverages": ("policy_id", "coverage_id"),
    "premiums": ("premium_id",),
    "claims": ("claim_id",),
}

# Tables whose rows with one key are versions of it, and the column that dates them.
VERSION_COLUMNS = {"policies": "updated_at"}


def harmonized_status(status: Column) -> Column:
    """The status without outer spaces, in lower case, and with one spelling of 'cancelled'."""
    plain = F.translate(F.btrim(status, F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain == "canceled", "cancelled").otherwise(plain)


def harmonized(table: DataFrame) -> DataFrame:
    """The table with one spelling per status, if it has any."""
    return table.withColumn("status", harmonized_status(F.col("status"))) if "status" in table.columns else table


def with_key_hash(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add ``_hash``, of the key or else of the whole row; NULL where a part of the key is NULL."""
    if not key:
        return table.withColumn("_hash", F.xxhash64(*table.columns))
    whole_key = ~F.greatest(*(F.col(c).isNull() for c in key), F.lit(False))
    return table.withColumn("_hash", F.when(whole_key, F.xxhash64(*key)))


def repeated_hashes(hashed: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Every ``_hash`` that several rows hold, once; a very frequent one may be listed by mistake.

    A table has nearly as many hashes as rows.  They are dealt out before they are
    compared, because combining them where they are read would fill the memory of
    those tasks and merge next to nothing.  Hashes with more than ``rows_per_task``
    rows are known from a sketch and take no part, so none fills a task.
    """
    hashes = hashed.select("_hash").where(F.col("_hash").isNotNull())
    frequent = frequent_keys(hashes, "_hash", rows_per_task).select("_hash")
    others = deal_out(hashes.join(F.broadcast(frequent), "_hash", "left_anti"), "_hash")
    nth = F.row_number().over(Window.partitionBy("_hash").orderBy("_hash"))
    return others.withColumn("_nth", nth).where(F.col("_nth") == 2).select("_hash").union(frequent)


def sure_and_doubtful_rows(hashed: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table by ``repeated_hashes``: rows that are clean as they are, and those that must be judged.

    A row with a whole key that no other row has is clean and repeats none.
    """
    marked = hashed.join(repeated.withColumn("_repeated", F.lit(True)), "_hash", "left")
    doubtful = F.col("_hash").isNull() | F.col("_repeated").isNotNull()
    return tuple(marked.where(rows).drop("_hash", "_repeated") for rows in (~doubtful, doubtful))


def judged_rows(table: DataFrame, key: tuple[str, ...], version: str | None = None) -> DataFrame:
    """The distinct rows of a raw table after harmonizing, with ``_copies`` and ``_clean``.

    A row is clean if its key has no NULL and no other distinct row shares it.
    With ``version``, the newest row of a shared key is clean, too, if no other
    is as new; a NULL version is the oldest.

    Only the keys that several rows share meet the rows in a join, so a table
    with few of them is not shuffled again.
    """
    rows = collapse_copies(harmonized(table), table.columns)
    if not key:
        return rows.withColumn("_clean", F.lit(True))
    dated = F.col(version) if version else F.lit(None).cast("timestamp_ntz")
    shared = (
        rows.groupBy(*key, dated.alias("_version"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*key)
        .agg(F.sum("_rows").alias("_sharing"), F.max(F.struct("_version", "_rows")).alias("_newest"))
        .where("_sharing > 1")
    )
    whole_key = ~F.greatest(*(F.col(c).isNull() for c in key), F.lit(False))
    only_newest = (F.col("_newest._rows") == 1) & dated.eqNullSafe(F.col("_newest._version"))
    clean = whole_key & (F.col("_sharing").isNull() | only_newest)
    return rows.join(shared, list(key), "left").select(*table.columns, "_copies", clean.alias("_clean"))
