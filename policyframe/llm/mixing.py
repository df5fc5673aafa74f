"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled but repeatable order.  A document's
virtual finish time is the number of tokens its source has served once the
document is through, divided by the source's target.  All queues share one
clock: read in order of finish time, the sources appear in the wanted
proportions at every point, and time 1 is the total budget.  A source whose
target exceeds its size goes round again, up to ``MAX_PASSES`` times.

Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PASSES = 3
# Rows of one source that share a running sum; larger sources are split.
QUEUE_ROWS = 1 << 14


def source_targets(sized: DataFrame) -> DataFrame:
    """Target tokens per source: source, source_size, target.

    ``sized`` has source and size.  Sources in order of code point (NULL last)
    weigh 1, 2, 3, 1, ... and share the total by weight.  No target exceeds
    ``MAX_PASSES`` times its source; what is cut is shared by weight among the
    rest.  That makes each target the smaller of its ceiling and weight times
    one common level, and the level is the largest of those found by filling
    the sources up in order of ceiling per weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    ceiling = MAX_PASSES * F.col("source_size")
    filling = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(filling), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size", F.least(ceiling.cast("double"), F.col("weight") * level).alias("target")
    )


def fair_queue(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """Every document with its place in the mix.

    ``docs`` has doc_id and source.  Returns one row per input row: ``row`` (a
    struct of all its columns), size, source_size, target, ``passes`` (how
    often the mix takes it, 0 to ``MAX_PASSES``) and ``finish`` (virtual time
    at which its first pass ends; NULL if the target is 0).  A document
    belongs to the budget if at least half of it is served by then, which
    keeps each source within half a document of its target.

    NULL is a source of its own.  Rows that share a doc_id, or have none, queue
    one after another, in an order that their columns fix.
    Texts without words take no room and are taken once if their place comes
    up.  An empty table gives an empty mix.
    """
    queued = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("turn"),
        F.xxhash64(F.struct("*")).alias("tie"),
    )
    # The turn's leading bits cut every queue into stretches that one task can sum up.
    splits = max(0, (queued.count() // QUEUE_ROWS).bit_length())
    stretch = F.shiftright(F.col("turn"), 64 - splits) if splits else F.lit(0).cast("bigint")
    queued = queued.withColumn("stretch", stretch)
    sums = queued.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums).withColumnRenamed("source", "of_source")
    starts = (
        sums.withColumn("served", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("of_source", F.col("stretch").alias("of_stretch"), "served", "source_size", "target")
    )
    in_stretch = (
        Window.partitionBy("source", "stretch").orderBy("turn", "tie").rowsBetween(Window.unboundedPreceding, 0)
    )
    served = F.col("served") + F.col("within")
    taken = [
        (served + n * F.col("source_size") - F.col("size") / 2 <= F.col("target")).cast("int") for n in range(MAX_PASSES)
    ]
    return (
        queued.withColumn("within", F.sum("size").over(in_stretch))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
        .select(
            "row",
            "size",
            "source_size",
            "target",
            sum(taken[1:], taken[0]).alias("passes"),
            F.try_divide(served, F.col("target")).alias("finish"),
        )
    )


def mixed(docs: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs`` with their columns, once per pass, in order of virtual finish time."""
    queue = fair_queue(docs, size, seed)
    lap = F.try_divide(F.col("source_size"), F.col("target"))
    return (
        queue.where("passes > 0")
        .select("row", "finish", lap.alias("lap"), F.explode(F.sequence(F.lit(1), F.col("passes"))).alias("pass"))
        .orderBy(F.col("finish") + (F.col("pass") - 1) * F.col("lap"), "row.doc_id")
        .select("row.*")
    )
