"""64-bit hashes of words and word sequences, computed on the bytes of Arrow columns.

Everything works on whole arrays: a task handles some megabytes of text with a
few numpy calls, and never makes a Python object for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
GOLDEN = U64(0x9E3779B97F4A7C15)
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048
STRINGS = 1 << 14
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


@dataclass(frozen=True)
class Slice:
    """Some rows of a text column: their bytes, and where each row starts and the last one ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """A text column in runs of whole rows of about ``most`` bytes, ``SLICE_ROWS`` at most; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, row + SLICE_ROWS) if most == SLICE_BYTES else end
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For every place, the number that its next eight bytes form; past the end come zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))


def string_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of some strings in ``data`` of at least one byte each.

    A hash sums up well-mixed values of a string's eight-byte pieces and their
    places.  Sums of byte values times powers of one base would be cheaper, but
    texts of regular patterns can cancel them.
    """
    hashes = np.zeros(len(starts), np.uint64)
    every = eight_bytes(data)
    # Some strings at a time: their pieces take up much more room than the strings' numbers.
    for some in (slice(at, at + STRINGS) for at in range(0, len(starts), STRINGS)):
        pieces = -(-sizes[some] // 8)
        first_piece = np.cumsum(pieces) - pieces
        string = np.repeat(np.arange(len(pieces)), pieces)
        place = np.arange(len(string)) - first_piece[string]
        held = np.minimum(sizes[some][string] - 8 * place, 8)
        values = every[starts[some][string] + 8 * place] & _FIRST_BYTES[held]
        mixed = mix(values + mix(place.astype(np.uint64) + GOLDEN))
        hashes[some] = mix(np.add.reduceat(mixed, first_piece) + sizes[some].astype(np.uint64))
    return hashes


def word_hashes(part: Slice, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z taken as a-z, and for each row the index of its first word (plus the end).

    With ``longest``, only that many leading bytes of a word count.
    """
    in_word = ~_IS_SPACE[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    before = np.concatenate([[False], in_word[:-1]])[: len(in_word)]
    starts = np.flatnonzero(in_word & (~before | edge[:-1]))
    after = np.concatenate([in_word[1:], [False]])[: len(in_word)]
    ends = np.flatnonzero(in_word & (~after | edge[1:])) + 1
    if longest:
        ends = np.minimum(ends, starts + longest)
    return string_hashes(_LOWER[part.data], starts, ends - starts), np.searchsorted(starts, part.offsets)


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word windows: hashes ordered by row, and the row of each.

    A row with fewer words has one window of all its words; a row without words has none.
    """
    words, first = word_hashes(part)
    counts = np.diff(first)
    row = np.repeat(np.arange(part.rows), counts)
    place = np.arange(len(words)) - first[row]
    starts = np.flatnonzero((place + width <= counts[row]) | ((place == 0) & (counts[row] > 0)))
    value = np.zeros(len(starts), np.uint64)
    for step in range(width):
        at = starts + step
        inside = at < first[row[starts] + 1]
        value = np.where(inside, mix(value + words[np.minimum(at, len(words) - 1)] + GOLDEN), value)
    order = np.lexsort((value, row[starts]))
    value, row = value[order], row[starts][order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], row[new]
