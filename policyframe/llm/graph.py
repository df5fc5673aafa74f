"""Connected components of links that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.storage import settled


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect neighbours of every node to the smallest of them: those above the node, or the node and those below."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = both.join(lowest, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    below = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach: node, component.

    ``links`` has integer columns a and b.  Alternating star operations shorten
    the paths until each component is one star; the number of passes grows with
    the logarithm of the longest path.  Each pass is written to the shared
    folder, so a lost executor costs one pass at most.  Links of a node to
    itself are ignored.
    """
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        current = settled(_star(_star(current, large=True), large=False))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        seen = state
