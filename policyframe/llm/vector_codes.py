"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

The components become integers, so that all runs give the same codes.  Every
part position has a codebook, which a fixed number of rounds fits to all
vectors.  To find nearest entries, the parts of some thousand vectors are sorted
along a Hilbert curve and cut into blocks that know their bounding box and their
sum.  The distances from a box to the entries leave a shortlist for the block.
A block with one entry left is counted as a whole; the members of the others are
compared with their shortlist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.hilbert import hilbert_places
from policyframe.llm.storage import settled
from policyframe.operators.skew import join_on_counted_keys

SCALE = 4096
# Beyond this, the squared distances of long vectors could leave 64-bit integers.
LARGEST_COMPONENT = 4096
BLOCK = 16
CHUNK_COMPONENTS = 1 << 20
CURVE_BITS, CURVE_DIMENSIONS = 63, 12


class Blocks(NamedTuple):
    """One part of several vectors in the order of the curve; the last block repeats its last member.

    ``members`` is indexed by block, member and component; ``order`` has the
    vector of every member.
    """

    order: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    def stored(self) -> list[bytes]:
        return [values.tobytes() for values in self]

    @classmethod
    def read(cls, stored: list[bytes], width: int) -> Blocks:
        order, sizes, members, *boxes = (np.frombuffer(values, np.int64) for values in stored)
        return cls(order, sizes, members.reshape(len(sizes), BLOCK, width), *(box.reshape(-1, width) for box in boxes))


def blocks_of(part: np.ndarray) -> Blocks:
    """The blocks of one part position: ``part`` has a row per vector."""
    seen = part[:, :CURVE_DIMENSIONS]
    bits = min(CURVE_BITS // seen.shape[1], 16)
    low, high = int(seen.min()), int(seen.max())
    order = np.argsort(hilbert_places((seen - low) * ((1 << bits) - 1) // max(high - low, 1), bits), kind="stable")
    count = -(-len(part) // BLOCK)
    members = part[order[np.minimum(np.arange(count * BLOCK), len(part) - 1)]].reshape(count, BLOCK, -1)
    sizes = np.full(count, BLOCK)
    sizes[-1] = len(part) - (count - 1) * BLOCK
    sums = members.sum(axis=1) - members[:, -1] * (BLOCK - sizes)[:, None]
    return Blocks(order, sizes, members, members.min(axis=1), members.max(axis=1), sums)


def shortlists(blocks: Blocks, codebook: np.ndarray) -> np.ndarray:
    """For every block and entry, whether the entry may be the nearest one of a member.

    An entry is out if it is farther from the whole box than some other entry can be from any member.
    """
    from_low, from_high = codebook - blocks.low[:, None], codebook - blocks.high[:, None]
    least = (np.maximum(np.maximum(-from_low, from_high), 0) ** 2).sum(axis=2)
    most = np.maximum(from_low**2, from_high**2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest(members: np.ndarray, codebook: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every member, the lowest one among equals, and its squared distance."""
    entry = np.zeros(members.shape[:2], np.int64)
    distance = np.full(members.shape[:2], np.iinfo(np.int64).max)
    for number, place in enumerate(codebook):
        some = np.flatnonzero(listed[:, number])
        here = ((members[some] - place) ** 2).sum(axis=2)
        closer = here < distance[some]
        distance[some] = np.where(closer, here, distance[some])
        entry[some] = np.where(closer, number, entry[some])
    return entry, distance


def entry_totals(blocks: Blocks, codebook: np.ndarray) -> np.ndarray:
    """For each entry, the number of vectors nearest to it and the sums of their components."""
    listed = shortlists(blocks, codebook)
    totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
    sure = listed.sum(axis=1) == 1
    np.add.at(totals, listed[sure].argmax(axis=1), np.column_stack([blocks.sizes[sure], blocks.sums[sure]]))
    members = blocks.members[~sure]
    entry, _ = nearest(members, codebook, listed[~sure])
    real = np.arange(BLOCK) < blocks.sizes[~sure][:, None]
    for number in range(len(codebook)):
        mine = members[(entry == number) & real]
        totals[number] += [len(mine), *mine.sum(axis=0)]
    return totals


def _usable(parts: int) -> Column:
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_COMPONENT))
    return F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & fine


def _as_integers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as whole numbers, indexed by vector, part and component."""
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64)
    return scaled.reshape(len(column), parts, -1)


def _in_blocks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per some thousand vectors: their vec_ids, labels and, for every part, the stored blocks."""

    def sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(CHUNK_COMPONENTS // width, BLOCK)
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                some = batch.slice(start, most)
                numbers = _as_integers(some["vector"], parts)
                blocks = [blocks_of(numbers[:, part]).stored() for part in range(parts)]
                columns = [some["vec_id"].to_pylist()], [some["label"].to_pylist()], [blocks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.list_(some["vec_id"].type), pa.list_(some["label"].type), blocks_type))],
                    names=["vec_id", "label", "blocks"],
                )

    blocks_type = pa.list_(pa.list_(pa.binary()))
    of = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.mapInArrow(sorted_parts, f"vec_id array<{of['vec_id']}>, label array<{of['label']}>, blocks array<array<binary>>")


def _totals(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """How many vectors are nearest to each entry, and the sums of their components, over all chunks."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for blocks in batch["blocks"]:
                for part, stored in enumerate(blocks.as_py()):
                    totals[part] += entry_totals(Blocks.read(stored, width), codebooks[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])

    # As many rows as the codebooks have numbers, whatever the size of the table.
    sums = chunks.select("blocks").mapInArrow(summed, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row.total for row in sums.orderBy("place").collect()], np.int64).reshape(parts, entries, width + 1)


def _assigned(chunks: DataFrame, codebooks: np.ndarray, schema: str) -> DataFrame:
    """vec_id, label, code and error of every vector."""
    parts, _, width = codebooks.shape

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch["vec_id"][row].values, batch["label"][row].values
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, stored in enumerate(batch["blocks"][row].as_py()):
                    blocks = Blocks.read(stored, width)
                    entry, distance = nearest(blocks.members, codebooks[part], shortlists(blocks, codebooks[part]))
                    codes[blocks.order, part] = entry.ravel()[: len(ids)]
                    error[blocks.order] += distance.ravel()[: len(ids)]
                text = pa.array([code.tobytes().hex() for code in codes], pa.string())
                yield pa.RecordBatch.from_arrays([ids, labels, text, pa.array(error)], names=["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(coded, schema)


@dataclass(frozen=True)
class Codes:
    """``vectors`` has vec_id, label, code and error; ``codebooks`` is indexed by part, entry and component."""

    vectors: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codes:
    """Codes of all vectors of ``table`` (vec_id, embedding, label), and the codebooks they refer to.

    Codebooks start from the vectors with the ``entries`` (256 at most) smallest
    vec_ids, or from all if there are fewer.  Each round moves every entry to
    the rounded-down mean of the parts nearest to it; unused ones stay.
    ``code`` has two hexadecimal digits per part, and ``error`` is the squared
    distance of the integer vector to its entries.

    Dropped are vectors that are NULL or empty, hold NULL, non-finite components
    or ones of 4096 and more in size, cannot be cut into ``parts`` equal parts,
    or differ in length from the one with the smallest vec_id.  Rows that repeat
    a vec_id count each.  An empty table gives no codes and empty codebooks.
    """
    vectors = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(_usable(parts))
    in_order = [F.asc_nulls_last("vec_id"), F.col("vector")]
    first = vectors.orderBy(*in_order).select(F.size("vector")).first()
    length = first[0] if first else parts
    vectors = vectors.where(F.size("vector") == length)
    start = vectors.orderBy(*in_order).limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _as_integers(start, parts).transpose(1, 0, 2) if first else np.zeros((parts, 0, 1), np.int64)
    of = {field.name: field.dataType.simpleString() for field in vectors.schema}
    schema = f"vec_id {of['vec_id']}, label {of['label']}, code string, error bigint"
    if not first:
        return Codes(table.sparkSession.createDataFrame([], schema), codebooks)
    chunks = settled(_in_blocks(vectors, parts, length // parts))
    for _ in range(rounds):
        totals = _totals(chunks, codebooks)
        counts, sums = totals[:, :, :1], totals[:, :, 1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return Codes(settled(_assigned(chunks, codebooks, schema)), codebooks)


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors summed over equal labels; NULL labels belong together."""
    # A prefix tells every label from NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    keyed = codes.withColumn("_label", key)
    totals = settled(keyed.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_rows")))
    joined = join_on_counted_keys(keyed, totals, "_label", "_rows", codes.count(), spread_by="vec_id")
    return joined.select(*codes.columns, "label_error")
