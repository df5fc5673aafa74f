"""Near copies of documents, found by SetSketch registers and confirmed on full sets.

A document is the set of its distinct word windows.  Each set becomes a row of
registers: every element sends points of a Poisson process to random
registers, and a register keeps the logarithm of its smallest point.  The
share of equal registers follows the overlap of two sets, so sets that agree in
a whole band of registers are candidates.  A likelihood estimate from the
registers drops candidates that are clearly apart; the rest are compared on
their full sets.

Documents with equal sets count once.  Within a band value, every member is
first compared with the smallest one.  Most members are then connected; only
the strays are compared with the others, in blocks.  No step pairs up a whole
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm import hashing
from policyframe.llm.graph import components
from policyframe.llm.hashing import GOLDEN, U64, mix
from policyframe.llm.storage import settled

BANDS, BAND_WIDTH = 24, 5
REGISTERS = BANDS * BAND_WIDTH
BASE = 1.2
# Registers are at least 0 for any set and stay below 256 up to 10^16 elements.
LIFT = 32
# Candidates estimated this far below the threshold (over five standard errors) are dropped.
MARGIN = 0.2
# Members of large groups get finer registers, whose estimates are this close.
FINE_REGISTERS, FINE_MARGIN = 512, 0.07
BLOCK = 1024


def registers(elements: np.ndarray, row: np.ndarray, rows: int, count: int = REGISTERS) -> np.ndarray:
    """One line of ``count`` bytes per row from its distinct elements; all zero for an empty set.

    Elements send points in rising order and stop at a limit beyond which few
    registers gain; rows with a register still empty go again with a higher limit.
    """
    sizes = np.bincount(row, minlength=rows)
    smallest = np.full((rows, count), np.inf)
    limit = (np.log(count) + 4) / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        picked = todo[row]
        state, at, point = elements[picked], row[picked], np.zeros(picked.sum())
        while len(state):
            state = mix(state + GOLDEN)
            point = point - np.log(((state >> U64(11)) + U64(1)) * 2.0**-53) / count
            near = point <= limit[at]
            state, at, point = state[near], at[near], point[near]
            register = (mix(state) % U64(count)).astype(np.int64)
            np.minimum.at(smallest.reshape(-1), at * count + register, point)
        todo = todo & np.isinf(smallest).any(axis=1)
        limit = limit * 2
    levels = np.floor(LIFT - np.log(smallest) / np.log(BASE))
    return np.clip(np.where(sizes[:, None] > 0, levels, 0), 0, 255).astype(np.uint8)


def likeliest_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, given how their registers compare."""
    above, below = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    equal = a.shape[-1] - above - below
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    highest = np.minimum(share_a / share_b, share_b / share_a)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    best, overlap = np.full(np.shape(above), -np.inf), np.zeros(np.shape(above))
    for step in np.linspace(0, 1, 41):
        guess = step * highest
        up, down = chance(share_a - share_b * guess), chance(share_b - share_a * guess)
        fit = above * np.log(up + 1e-9) + below * np.log(down + 1e-9) + equal * np.log(np.maximum(1 - up - down, 1e-9))
        overlap = np.where(fit > best, guess, overlap)
        best = np.maximum(fit, best)
    return overlap


def sketches(docs: DataFrame, width: int, count: int = REGISTERS, whole: bool = False) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets only; NULL without words) and registers.

    With ``whole``, ``elements`` holds the set itself, as the sorted high halves of its hashes; else it is NULL.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch["text"]):
                elements, row = hashing.shingle_sets(part, width)
                sizes = np.bincount(row, minlength=part.rows)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                keys = np.empty((part.rows, 2), np.uint64)
                for k in range(2):
                    sums = np.concatenate([[U64(0)], np.cumsum(mix(elements + U64(k + 1)))])
                    keys[:, k] = sums[ends[1:]] - sums[ends[:-1]]
                lines = registers(elements, row, part.rows, count)
                high = (elements >> U64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first_row, part.rows),
                        pa.array(sizes),
                        pa.array([k.tobytes() if n else None for k, n in zip(keys, sizes)], pa.binary()),
                        pa.array([line.tobytes() for line in lines], pa.binary()),
                        pa.array([high[a:b].tobytes() if whole else None for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "registers", "elements"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(sketched, "doc_id bigint, n_shingles bigint, set_key binary, registers binary, elements binary")


def _overlapping(pairs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Pairs (a, b) of (a, b, text_a, text_b) whose sets share at least ``threshold`` percent of their union."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                sets = []
                for name in ("text_a", "text_b"):
                    found = [(e, r + p.first_row) for p in hashing.slices(some[name]) for e, r in [hashing.shingle_sets(p, width)]]
                    sets.append([np.concatenate(x) for x in zip(*found)])
                (a, row_a), (b, row_b) = sets
                # An element marked with its pair's number is found twice if both sets hold it.
                marked = np.sort(np.concatenate([mix(a ^ mix(row_a.astype(np.uint64))), mix(b ^ mix(row_b.astype(np.uint64)))]))
                twice = marked[1:][marked[1:] == marked[:-1]]
                shared = np.isin(mix(a ^ mix(row_a.astype(np.uint64))), twice, assume_unique=True)
                common = np.bincount(row_a[shared], minlength=some.num_rows)
                union = np.bincount(row_a, minlength=some.num_rows) + np.bincount(row_b, minlength=some.num_rows) - common
                keep[start : start + some.num_rows] = 100 * common >= threshold * union
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a bigint, b bigint")


def _registers_of(column: pa.Array) -> np.ndarray:
    lines = column.to_pylist()
    return np.frombuffer(b"".join(lines), np.uint8).reshape(len(lines), -1)


def _likely(pairs: DataFrame, threshold: int) -> DataFrame:
    """Pairs whose registers do not rule out that they reach the threshold."""

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                overlap = likeliest_overlap(
                    _registers_of(batch["registers_a"]), _registers_of(batch["registers_b"]),
                    batch["size_a"].to_numpy(), batch["size_b"].to_numpy(),
                )
                yield batch.select(["a", "b"]).filter(pa.array(overlap >= threshold / 100 - MARGIN))

    return pairs.mapInArrow(plausible, "a bigint, b bigint")


def _missing_links(placed: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) from different components that share a band value, to be confirmed on their full sets.

    ``placed`` has bucket, doc_id, component and whether that is the ``main``
    component of the bucket, with the numbers of blocks for members of it and
    for the other members, the strays; ``sets`` has doc_id, registers and
    elements.  Every block of strays meets every block of the bucket in a task
    of its own, and the main blocks never meet each other.  Partners are compared
    on the halves of their sets' hashes, the likeliest first; once two
    components are surely linked, their other members need no comparison.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("main_blocks")).otherwise(F.col("stray_blocks"))).cast("int")
    dealt = placed.withColumn("block", F.when(F.col("main"), F.col("stray_blocks") + block).otherwise(block))
    partners = F.col("stray_blocks") + F.when(F.col("main"), 0).otherwise(F.col("main_blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "doc_id", "component",
    ).join(sets.select("doc_id", "registers", "elements"), "doc_id")
    least = FINE_REGISTERS * (threshold / 100 - FINE_MARGIN)

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        ids, home = table["doc_id"].to_numpy(), table["component"].to_numpy().copy()
        lines, side = _registers_of(table["registers"].combine_chunks()), table["block"].to_numpy()
        sets = [np.frombuffer(elements, np.uint32) for elements in table["elements"].to_pylist()]
        left, right = np.flatnonzero(side == key[1].as_py()), np.flatnonzero(side == key[2].as_py())
        found = []
        for i in left:
            rest = right[home[right] != home[i]]
            same = (lines[rest] == lines[i]).sum(axis=1)
            likely = np.flatnonzero(same >= least)
            for j in rest[likely[np.argsort(-same[likely])]]:
                if home[i] != home[j]:
                    common, total = len(np.intersect1d(sets[i], sets[j], assume_unique=True)), len(sets[i]) + len(sets[j])
                    if 100 * common >= threshold * (total - common):
                        found.append((ids[i], ids[j]))
                        # Large sets share some halves by chance.
                        common -= int(10 * len(sets[i]) * len(sets[j]) / 2**32)
                        if 100 * common >= threshold * (total - common):
                            home[home == home[j]] = home[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return met.groupBy("bucket", "low", "high").applyInArrow(compared, "a bigint, b bigint").distinct()


def near_copy_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of distinct ``width``-word windows
    (A-Z taken as a-z) share at least ``threshold`` percent of their union; a
    text with fewer words has one window of all of them.  ``component_id`` is
    the smallest doc_id that links lead to.  NULL and empty texts are linked
    with nothing and stay alone.  Rows that repeat a doc_id give repeated rows.
    A pair at the threshold is missed with a chance below 1 in 10,000.
    """
    sketched = settled(sketches(docs, width).drop("elements"))
    copies = sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers")
    )
    sets = settled(copies)

    def band(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.substring("registers", k * BAND_WIDTH + 1, BAND_WIDTH))

    banded = sets.select("doc_id", F.explode(F.array(*(band(k) for k in range(BANDS)))).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("center"), F.count("*").alias("n")).where("n > 1")
    members = settled(banded.join(shared, "bucket").where("doc_id != center"))
    involved = members.select("doc_id").union(members.select("center")).distinct()
    texts = settled(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(involved, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    facts = sets.select("doc_id", "n_shingles", "registers")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(*(F.col(c).alias({"doc_id": name, "n_shingles": f"size_{name}"}.get(c, f"{c}_{name}")) for c in frame.columns))

    stars = members.select(F.col("doc_id").alias("a"), F.col("center").alias("b")).distinct()
    likely = _likely(stars.join(side(facts, "a"), "a").join(side(facts, "b"), "b"), threshold)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _overlapping(pairs.join(side(texts, "a"), "a").join(side(texts, "b"), "b"), width, threshold)

    links = confirmed(likely)
    groups = components(links)
    placed = members.select("bucket", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
    blocks = largest.select(
        "bucket",
        # In a bucket of one block, all members count as strays.
        F.when(F.col("n") > BLOCK, F.col("main.component")).alias("main_component"),
        F.when(F.col("n") > BLOCK, F.floor(F.col("main.n") / BLOCK) + 1).otherwise(0).cast("int").alias("main_blocks"),
        F.when(F.col("n") > BLOCK, F.floor((F.col("n") - F.col("main.n")) / BLOCK) + 1).otherwise(1).cast("int").alias("stray_blocks"),
    )
    unsure = settled(
        placed.join(blocks, "bucket").withColumn("main", F.col("component").eqNullSafe(F.col("main_component"))).drop("main_component")
    )
    fine = sketches(texts.join(unsure.select("doc_id").distinct(), "doc_id"), width, FINE_REGISTERS, whole=True)
    missing = confirmed(_missing_links(unsure, fine, threshold))
    groups = components(groups.select("node", "component").toDF("a", "b").union(missing))
    of_set = sets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-copy group.

    A doc_id names one document: of rows that repeat it, the one with the
    smallest text stays.  Rows without a doc_id cannot be told apart and all stay.
    """
    own = F.col("doc_id") == F.col("component_id")
    counted = near_copy_groups(docs, width, threshold).groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or(own).alias("own"))
    kept = settled(counted.where("own"))
    once = docs.join(kept.where("n = 1"), "doc_id", "left_semi")
    in_order = Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct(*docs.columns)))
    numbered = docs.join(kept.where("n > 1"), "doc_id", "left_semi").select(F.struct("*").alias("row"), F.row_number().over(in_order).alias("place"))
    return once.union(numbered.where("place = 1").select("row.*")).union(docs.where("doc_id is null")).select(*docs.columns)
