"""Helpers that keep hot keys and large groups of copies from landing in one task.

Exact repeats of a row are first collapsed into one row with a ``copies``
count by an aggregation, which Spark combines on the map side before any
shuffle.  ``replicate_rows`` turns such counts back into rows: small counts
are exploded in place, while large counts are first cut into chunks that are
spread over the cluster, so no array or task grows with the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of copies that one row expands into inside a single task.
REPLICATION_CHUNK = 4096
# Keys that a frequency sketch returns at most, and those it keeps count of.
MOST_FREQUENT, SKETCHED_KEYS = 1000, 10_000


def collapse_copies(df: DataFrame, columns: Sequence[str], copies: str = "_copies") -> DataFrame:
    """One row per distinct value of ``columns`` with the number of input rows holding it."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many tasks as the session has shuffle partitions.

    Adaptive execution merges partitions by their compressed size.  Rows of short
    codes and dates take many times that in memory once they are sorted or
    grouped, so a step that holds them keeps all of its tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def replicate_rows(df: DataFrame, copies: str = "_copies", chunk: int = REPLICATION_CHUNK) -> DataFrame:
    """Emit each row ``copies`` times (0 or less emits none) and drop the count column."""
    count = F.col(copies)
    small = df.where(count <= chunk).withColumn(
        "_replica", F.explode(F.array_repeat(F.lit(0), F.greatest(count, F.lit(0)).cast("int")))
    )
    n_chunks = F.floor((count - 1) / chunk).cast("long")
    large = (
        df.where(count > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
        # An explicit partition count keeps adaptive execution from folding the
        # (tiny) chunk rows back into one partition before they are expanded.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_chunk")
        .withColumn(
            "_replica",
            F.explode(
                F.array_repeat(
                    F.lit(0), F.least(F.lit(chunk), count - F.col("_chunk") * chunk).cast("int")
                )
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(large).drop("_replica", copies)


def frequent_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """The keys that hold more than ``rows_per_task`` rows, each with ``_parts``, the number of tasks they need.

    One aggregation keeps a frequency sketch, partially on the map side.  It
    finds every key with more than a thousandth of all rows, and returns a
    thousand keys at most.
    """
    top = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {MOST_FREQUENT}, {SKETCHED_KEYS})").alias("top"))
    return top.select(F.inline("top")).where(F.col("count") > rows_per_task).select(
        F.col("item").alias(key), F.ceil(F.col("count") / rows_per_task).cast("int").alias("_parts")
    )


def spread_join(
    few: DataFrame, many: DataFrame, on: str, spread_by: Sequence[str], keep_few: bool = False, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Join where a key may hold a large share of ``many`` and few rows of ``few``.

    Only keys with more than ``rows_per_task`` rows of ``many`` are split: by a
    hash of the ``spread_by`` columns into parts of about that size, while their
    rows of ``few`` are repeated once per part.  With ``keep_few``, rows of
    ``few`` without a match stay, as in a left join.
    """
    # A thousand rows at most, so they can go to every task.
    frequent = F.broadcast(frequent_keys(many, on, rows_per_task))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.pmod(F.xxhash64(*spread_by), parts).cast("int")
    dealt = many.join(frequent, on, "left").withColumn("_part", part).drop("_parts").withColumn("_matched", F.lit(True))
    repeated = few.join(frequent, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    joined = repeated.join(dealt, [on, "_part"], "left" if keep_few else "inner")
    if keep_few:
        # A frequent key has a match in some part; copies that found none are no rows of their own.
        joined = joined.where(F.col("_parts").isNull() | F.col("_matched"))
    return joined.drop("_part", "_parts", "_matched")


def join_on_counted_keys(
    big: DataFrame,
    keyed: DataFrame,
    on: str,
    count: str,
    rows: int,
    how: str = "inner",
    spread_by: str | Sequence[str] = (),
    share: float = 0.001,
) -> DataFrame:
    """Join ``big`` to ``keyed``, whose column ``count`` says how many rows of ``big`` hold each key.

    ``rows`` is the size of ``big``.  A key that holds more than ``share`` of it
    is cut into parts of that size by a hash of the ``spread_by`` columns, and
    its rows of ``keyed`` are repeated once per part.  No more than ``1 /
    share`` keys can be that frequent, so only they are broadcast.  ``keyed``
    has at most one row per key, or rows whose counts each cover the key.  The
    result keeps the part as ``_salt``.  ``how`` is 'inner' or 'left'.
    """
    most = max(int(rows * share), 1)
    parts = F.ceil(F.col(count) / most).cast("int")
    frequent = keyed.where(F.col(count) > most).groupBy(on).agg(F.max(parts).alias("_parts"))
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    salt = F.pmod(F.xxhash64(*(spread or [c for c in big.columns if c != on])), F.col("_parts")).cast("int")
    salted_big = big.join(F.broadcast(frequent), on, "left").withColumn("_salt", F.coalesce(salt, F.lit(0))).drop("_parts")
    salted_keys = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return salted_big.join(salted_keys, [on, "_salt"], how)


def next_greater(
    pairs: DataFrame, key: str, value: str, bucket, out: str = "_next"
) -> DataFrame:
    """For distinct non-NULL ``(key, value)`` pairs, add the key's next greater value.

    ``bucket`` is an order-preserving, coarse column of ``value`` (a day for
    a timestamp).  Neighbours are found inside ``(key, bucket)`` groups, and
    the last value of a bucket takes the first value of the key's next
    bucket from a window over bucket summaries only.  No task sorts all
    values of one key, however many it has.
    """
    v = pairs.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(value)
    v = v.withColumn("_next_in_bucket", F.lead(value).over(in_bucket))
    firsts = v.groupBy(key, "_bucket").agg(F.min(value).alias("_first"))
    firsts = firsts.withColumn(
        "_next_bucket_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_next_bucket_first")
    return v.join(firsts, [key, "_bucket"]).select(
        key, value, F.coalesce("_next_in_bucket", "_next_bucket_first").alias(out)
    )
