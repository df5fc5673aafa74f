"""Counting quotient filters: sorted fingerprints with counts in little space.

A fingerprint is cut in two.  The leading bits, its quotient, are not stored:
the filter notes in unary how many fingerprints each quotient has, and keeps
their remaining bits, the remainders, in rising order.  A count takes space only
where it is above one.  Filters are read back without loss, so filters of
different parts of a table merge into the filter of the whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

U64 = np.uint64


class PackedFilter(NamedTuple):
    """A filter of fingerprints of ``bits`` bits, as bytes to store or send."""

    quotient_bits: int
    runs: bytes
    remainders: bytes
    repeated: bytes
    counts: bytes


def counted(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in rising order, each with the sum of its counts (1 each by default)."""
    counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
    order = np.argsort(fingerprints, kind="stable")
    values = fingerprints[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def packed(values: np.ndarray, counts: np.ndarray, bits: int) -> PackedFilter:
    """The filter of distinct, rising fingerprints below 2^``bits``; it has about as many quotients as fingerprints."""
    quotient_bits = min(bits, max(len(values), 1).bit_length())
    remainder_bits = bits - quotient_bits
    # Shifts by the full width are undefined, and both parts may be empty.
    quotients = (values >> U64(remainder_bits)) if remainder_bits < 64 else np.zeros_like(values)
    # One bit per fingerprint, and a zero after each quotient's last one.
    runs = np.ones(len(values) + (1 << quotient_bits), bool)
    runs[np.cumsum(np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits)) + np.arange(1 << quotient_bits)] = False
    stored = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _width(remainder_bits)]
    more = np.flatnonzero(counts > 1)
    return PackedFilter(
        quotient_bits, np.packbits(runs).tobytes(), stored.tobytes(), more.astype(np.uint32).tobytes(), counts[more].tobytes()
    )


def unpacked(part: PackedFilter, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in rising order, and their counts."""
    remainder_bits = bits - part.quotient_bits
    width = _width(remainder_bits)
    stored = np.frombuffer(part.remainders, np.uint8).reshape(-1, width)
    values = np.zeros((len(stored), 8), np.uint8)
    values[:, :width] = stored
    values = values.view("<u8").ravel() & U64((1 << remainder_bits) - 1)
    runs = np.unpackbits(np.frombuffer(part.runs, np.uint8), count=len(values) + (1 << part.quotient_bits))
    # The zeros before a fingerprint's bit count the quotients that are complete.
    quotients = (np.cumsum(runs == 0)[runs == 1]).astype(np.uint64)
    counts = np.ones(len(values), np.int64)
    counts[np.frombuffer(part.repeated, np.uint32)] = np.frombuffer(part.counts, np.int64)
    return values | ((quotients << U64(remainder_bits)) if remainder_bits < 64 else quotients), counts


def merged(parts: list[PackedFilter], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of several filters with their counts added up."""
    values, counts = zip(*(unpacked(part, bits) for part in parts))
    return counted(np.concatenate(values), np.concatenate(counts))


def _width(remainder_bits: int) -> int:
    """Bytes that hold a remainder."""
    return max(1, -(-remainder_bits // 8))
