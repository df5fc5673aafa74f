"""Exact copies of documents, whatever their white space.

Every partition puts the fingerprints of its texts into a counting quotient
filter.  Filters are cut into ranges of fingerprints, and each range is merged
in a task of its own.  Only texts whose fingerprint was counted more than once
can have copies; they are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm import quotient_filter
from policyframe.llm.quotient_filter import U64, PackedFilter
from policyframe.llm.storage import settled
from policyframe.llm.text import SPACES_PATTERN, whole_text
from policyframe.operators.skew import join_on_counted_keys

FINGERPRINT_BITS = 64
# Fingerprints that one task merges; it holds some 30 bytes for each.
RANGE_SIZE = 1 << 22
LEAST_RANGES = 32
_FILTER_FIELDS = "quotient_bits int, runs binary, remainders binary, repeated binary, counts binary"


def even_spaces(text: Column) -> Column:
    """The text with every run of white space as one space."""
    return F.regexp_replace(text, SPACES_PATTERN, " ")


def repeated_fingerprints(fingerprints: DataFrame, rows: int, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Fingerprints that more than one row holds: fingerprint, n.

    ``fingerprints`` has one bigint column whose highest ``bits`` bits count.
    ``rows`` is about its number of rows and sets how many ranges there are.
    """
    range_bits = min(bits, (max(rows // RANGE_SIZE, LEAST_RANGES) - 1).bit_length())
    rest = bits - range_bits

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [batch.column(0).to_numpy().view(np.uint64) >> U64(64 - bits) for batch in batches]
        values, counts = quotient_filter.counted(np.concatenate([np.zeros(0, np.uint64), *seen]))
        ranges = (values >> U64(rest)).astype(np.int64)
        held = np.unique(ranges)
        parts = []
        for low, high in zip(np.searchsorted(ranges, held), np.searchsorted(ranges, held, "right")):
            parts.append(quotient_filter.packed(values[low:high] & U64((1 << rest) - 1), counts[low:high], rest))
        columns = list(zip(*parts)) or [()] * 5
        types = [pa.int32(), *[pa.binary()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), *(pa.array(c, t) for c, t in zip(columns, types))], names=["range", *PackedFilter._fields]
        )

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        parts = [PackedFilter(*row) for row in zip(*(table[name].to_pylist() for name in PackedFilter._fields))]
        values, counts = quotient_filter.merged(parts, rest)
        more = counts > 1
        whole = (values[more] | U64(key[0].as_py() << rest)) << U64(64 - bits)
        return pa.table({"fingerprint": whole.view(np.int64), "n": counts[more]})

    filters = fingerprints.mapInArrow(filtered, f"range bigint, {_FILTER_FIELDS}")
    return filters.groupBy("range").applyInArrow(merged, "fingerprint bigint, n bigint")


def exact_copies(docs: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Every document with the copy that stays: doc_id, keep_id, group_size, text_sha256.

    Texts are equal if they are the same after every run of white space becomes
    one space; NULL counts as empty.  ``keep_id`` is the smallest doc_id among
    equal texts, NULL only if none of them has one.  Rows that repeat a doc_id
    give repeated rows.  ``bits`` of the fingerprints (64 at most) count; fewer
    bits cost more comparisons and change no result.
    """
    text = even_spaces(whole_text())
    fingerprint = F.xxhash64("text").bitwiseAND(F.lit(-1 << (64 - bits)))
    texts = docs.select("doc_id", text.alias("text"))
    known = settled(texts.select("doc_id", fingerprint.alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")))
    rows = known.count()
    repeated = settled(repeated_fingerprints(known.select("fingerprint"), rows, bits))

    suspects = texts.withColumn("fingerprint", fingerprint)
    suspects = join_on_counted_keys(suspects, repeated, "fingerprint", "n", rows, spread_by="doc_id")
    # The first grouping keeps the join's partitions, where a frequent text is spread over many tasks.
    found = suspects.groupBy("fingerprint", "_salt", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = found.groupBy("fingerprint", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = settled(groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    placed = join_on_counted_keys(known, groups, "text_sha256", "group_size", rows, how="left", spread_by="doc_id")
    return placed.select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), "text_sha256",
    )
