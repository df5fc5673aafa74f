"""Removal of passages that occur earlier in the corpus, by longest previous factors.

The longest previous factor of a position is the longest string that starts
there and also starts earlier.  In suffix order, the strings that share their
first bytes are neighbours, so a position has a previous factor of
``LENGTH`` bytes exactly if a smaller position stands among the neighbours that
share that many.  Factors are followed up to that length, which decides what
goes: every byte under such a factor does, and the first copy stays.

To spread the suffix order over a cluster, each ``LENGTH``-byte window is
represented by its anchor, the ``ANCHOR``-byte string in it with the smallest
hash.  Equal windows have equal anchors, so each anchor can be settled alone.
Consecutive windows of one anchor form a stretch.  Stretches equal as a whole
need no sorting; only where copies begin, end or differ are the bytes put into
suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm import hashing
from policyframe.llm.hashing import U64, mix
from policyframe.llm.storage import settled

LENGTH = 100
ANCHOR = 24
CHUNK_BYTES = 1 << 20
FOUND = "doc_id bigint, start bigint, windows bigint"


def _consecutive(marks: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of every run of true ``marks``; a true ``breaks`` starts a new run."""
    before = np.concatenate([[False], marks[:-1]])[: len(marks)]
    starts = np.flatnonzero(marks & (~before | breaks))
    ends = np.flatnonzero(marks & ~np.concatenate([marks[1:] & ~breaks[1:], [False]])[: len(marks)]) + 1
    return starts, ends - starts


def anchored_stretches(part: hashing.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a slice: first byte, number of windows, hash of the anchor, hash of all bytes."""
    data = part.data
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    strings = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for at in range(0, ANCHOR, 8):
        strings = mix(strings + hashing.eight_bytes(data)[at : at + len(strings)])
    # The high half orders by hash, the low half holds the place and lets the leftmost win.
    smallest = (strings & ~U64(0xFFFFFFFF)) | np.arange(len(strings), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < width:
        smallest = np.minimum(smallest[: span - width], smallest[width - span :])
    anchors = (smallest & U64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, part.offsets[1:-1], 1)
    row = np.cumsum(edges)
    inside = row[:count] == row[LENGTH - 1 : LENGTH - 1 + count]
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    starts, windows = _consecutive(inside, new)
    return starts, windows, strings[anchors[starts]], hashing.string_hashes(data, starts, windows - 1 + LENGTH)


def stretches(docs: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch["text"]):
                starts, windows, anchor, content = anchored_stretches(part)
                row = np.searchsorted(part.offsets, starts, "right") - 1
                ids = batch["doc_id"].to_numpy()[part.first_row + row]
                columns = (ids, starts - part.offsets[row], windows, anchor.view(np.int64), content.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "windows", "anchor", "content"])

    return docs.mapInArrow(found, f"{FOUND}, anchor bigint, content bigint")


def has_previous_factor(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of some rising starts, whether the ``LENGTH`` bytes there also begin at an earlier one."""
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
    order = np.zeros(len(data) + LENGTH - 7, np.uint64)
    for k in range(8):
        order = (order << U64(8)) | padded[k : k + len(order)]
    known = 8
    while True:
        ranks = np.unique(order, return_inverse=True)[1].astype(np.uint64)
        step = min(known, LENGTH - known)
        if known + step >= LENGTH:
            break
        order = (ranks[:-step] << U64(32)) | ranks[step:]
        known += step
    neighbours = (ranks[starts] << U64(32)) | ranks[starts + step]
    # Equal strings stand in order of position, so the nearest smaller position comes right before.
    in_order = np.argsort(neighbours, kind="stable")
    later = np.zeros(len(starts), bool)
    later[in_order[1:]] = neighbours[in_order[1:]] == neighbours[in_order[:-1]]
    return later


def _settled_by_suffix_order(unsettled: DataFrame) -> DataFrame:
    """Windows with an earlier copy among stretches that share an anchor but differ as a whole."""

    def of_chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        part = next(hashing.slices(table["bytes"], 1 << 62))
        windows = table["windows"].to_numpy()
        row = np.repeat(np.arange(part.rows), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        later = has_previous_factor(part.data, part.offsets[row] + place)
        at, count = _consecutive(later, place == 0)
        ids, starts = table["doc_id"].to_numpy()[row[at]], table["start"].to_numpy()[row[at]] + place[at]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, starts, count)], names=["doc_id", "start", "windows"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            # Cut only between anchors: all stretches of one meet in one chunk.
            anchors = batch["anchor"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]])
            first = 0
            for cut, end in zip(cuts[:-1], cuts[1:]):
                new = cut > 0 or not waiting or waiting[-1]["anchor"][-1].as_py() != anchors[0]
                if new and size + (cut - first) * 2 * LENGTH >= CHUNK_BYTES:
                    yield of_chunk([*waiting, batch.slice(first, cut - first)])
                    waiting, size, first = [], 0, cut
            if first < batch.num_rows:
                waiting.append(batch.slice(first))
                size += (batch.num_rows - first) * 2 * LENGTH
        if waiting:
            yield of_chunk(waiting)

    ordered = unsettled.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return ordered.mapInArrow(found, FOUND)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows that start earlier, too: doc_id, start (byte), windows (how many in a row)."""
    of_anchor = Window.partitionBy("anchor")
    first = F.rank().over(Window.partitionBy("anchor", "content").orderBy("doc_id", "start")) == 1
    marked = settled(
        stretches(docs)
        .select("*", first.alias("first"), (F.min("content").over(of_anchor) != F.max("content").over(of_anchor)).alias("differ"))
        .where("differ or not first")
    )
    open_stretches = marked.where("first").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("stretches"))

    def with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["stretches"]):
                raw = text.cast(pa.binary()).as_py()
                own = own.values
                starts, windows = own.field("start"), own.field("windows")
                cut = [raw[s : s + w - 1 + LENGTH] for s, w in zip(starts.to_pylist(), windows.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(own), pa.int64()), starts, windows, own.field("anchor"), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "windows", "anchor", "bytes"],
                )

    unsettled = docs.join(open_stretches, "doc_id").mapInArrow(with_bytes, f"{FOUND}, anchor bigint, bytes binary")
    return marked.where("not first").select("doc_id", "start", "windows").union(_settled_by_suffix_order(unsettled))


def _one_text_per_id(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose doc_id stands for one text, and the others: without a doc_id, or with another text than the first.

    The first text of a doc_id is the one with the smallest hash.
    """
    hashed = F.xxhash64("text")
    texts = docs.groupBy("doc_id").agg(F.min(hashed).alias("first"), F.max(hashed).alias("last"))
    odd = settled(texts.where("doc_id is null or first != last").select("doc_id", "first"))
    if odd.isEmpty():
        return docs, docs.limit(0)
    marked = docs.join(odd.withColumnRenamed("doc_id", "odd_id"), F.col("doc_id").eqNullSafe(F.col("odd_id")), "left")
    apart = F.coalesce(F.col("first").isNotNull() & (F.col("doc_id").isNull() | (hashed != F.col("first"))), F.lit(False))
    return marked.where(~apart).select(*docs.columns), marked.where(apart).select(*docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """What remains of every document: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    Texts are taken as UTF-8 bytes.  A byte goes if a string of ``LENGTH`` bytes
    covers it that also starts earlier: in a document with a smaller doc_id, or
    before in the same one.  NULL and empty texts have no bytes.  Repeated rows
    are taken as one document and give repeated results.  Rows without a doc_id,
    and those that give a doc_id another text, have no place in the order of
    documents: they stay whole and count as nobody's earlier copy.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs, apart = _one_text_per_id(docs)
    repeated = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"]):
                raw = text.cast(pa.binary()).as_py()
                if not runs.is_valid:
                    rows.append((len(raw), 0, 0, raw))
                    continue
                starts = runs.values.field("start").to_numpy()
                change = np.zeros(len(raw) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + runs.values.field("windows").to_numpy() - 1 + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    whole = apart.select("*", F.lit(None).cast(repeated.schema["runs"].dataType).alias("runs"))
    return docs.join(repeated, "doc_id", "left").union(whole).mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
