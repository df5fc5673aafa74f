"""Packing tokenized documents into training sequences of several lengths.

Documents are routed by length to context tiers (powers of two).  Each tier is
packed on its own: a window takes its longest waiting piece, and the gap is
filled with the longest pieces that fit, from the same or shorter tiers; the
last one is cut to fit exactly.  So no window but a task's last is padded.
Finished windows are dealt into step groups of equal token counts, such that
windows with long pieces, which cost more attention, spread evenly.

Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 1 << 15
BLOCK_PIECES = 4096
END_ID = 0
# The split rule of the byte-level vocabulary, as its publishers give it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, tier int, step_group bigint"
)

Piece = tuple[int, int, int, int]  # length, document number, start, end


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed_windows(lengths: list[tuple[int, int, int]], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Windows (tier, pieces) from (document, start, end) stretches, and the pieces left for the next call.

    With ``last``, what remains goes into one window that is not full.
    """
    longest = TIERS[-1]
    windows, waiting = [], []
    for doc, start, end in lengths:
        while end - start >= longest:
            windows.append((longest, [(longest, doc, start, start + longest)]))
            start += longest
        if end > start:
            waiting.append((end - start, doc, start, end))
    waiting.sort()
    total = sum(piece[0] for piece in waiting)
    while waiting:
        piece = waiting.pop()
        tier = next(t for t in TIERS if t >= piece[0])
        if total < tier:
            waiting.append(piece)
            break
        total -= tier
        window, gap = [piece], tier - piece[0]
        while gap:
            at = bisect_right(waiting, (gap, 1 << 62, 0, 0))
            if at:
                window.append(waiting.pop(at - 1))
            else:
                _, doc, start, end = waiting.pop(0)
                window.append((gap, doc, start, start + gap))
                insort(waiting, (end - start - gap, doc, start + gap, end))
            gap -= window[-1][0]
        windows.append((tier, window))
    if last:
        window = []
        while waiting:
            window.append(waiting.pop())
        if window:
            windows.append((longest, window))
        waiting = []
    return windows, waiting


def step_groups(windows: list[tuple[int, list[Piece]]], first: int) -> tuple[list[int], int]:
    """A step group for each window, and the next free group number.

    A group holds windows of one tier and ``STEP_TOKENS`` tokens at most; windows are dealt back
    and forth in order of attention cost.
    """
    groups = [0] * len(windows)
    for tier in TIERS:
        own = [i for i, (t, _) in enumerate(windows) if t == tier]
        own.sort(key=lambda i: -sum(piece[0] ** 2 for piece in windows[i][1]))
        count = -(-len(own) * tier // STEP_TOKENS)
        for place, i in enumerate(own):
            lap, at = divmod(place, count)
            groups[i] = first + (at if lap % 2 == 0 else count - 1 - at)
        first += count
    return groups, first


def pack(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per piece of a document: which tokens go where.

    ``docs`` has doc_id and text; every document ends with token ``END_ID``, and
    a NULL or empty text consists of it alone.  Columns: doc_id, start (tokens of
    the document before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the
    sequence), tier (length the sequence is padded to) and step_group.  Repeated
    rows, and rows without a doc_id, are packed as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens=SPECIAL)
        task = TaskContext.get().partitionId() << 32
        sequence = group = 0
        names: list[int | None] = []
        tokens: dict[int, np.ndarray] = {}
        stretches: list[tuple[int, int, int]] = []

        def placed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, group, stretches
            windows, left = packed_windows(stretches, last)
            groups, group = step_groups(windows, group)
            ids_of, rows = [], []
            for (tier, window), step in zip(windows, groups):
                offset = 0
                for length, doc, start, end in window:
                    ids = tokens[doc]
                    crc = zlib.crc32(ids[start:end].tobytes())
                    ids_of.append(names[doc])
                    rows.append((start, length, crc, len(ids), task + sequence, offset, tier, task + step))
                    offset += length
                sequence += 1
            stretches = [(doc, start, end) for _, doc, start, end in left]
            for doc in tokens.keys() - {doc for doc, _, _ in stretches}:
                del tokens[doc]
            columns = np.array(rows, np.int64).reshape(-1, 8).T
            types = [pa.int64()] * 6 + [pa.int32(), pa.int64()]
            arrays = [pa.array(ids_of, pa.int64()), *(pa.array(c).cast(t) for c, t in zip(columns, types))]
            return pa.RecordBatch.from_arrays(arrays, names=[part.split()[0] for part in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4")
                tokens[len(names)] = np.append(ids, np.uint32(END_ID))
                stretches.append((len(names), 0, len(ids) + 1))
                names.append(doc_id)
                if len(stretches) >= BLOCK_PIECES:
                    yield placed(last=False)
        yield placed(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(packed, SCHEMA)
