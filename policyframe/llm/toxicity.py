"""Severity of toxic language by ordinal regression.

A cumulative-link model: one weight per hashed text feature, shared by all
grades, and one rising threshold between each grade and the next.  The chance
that a text is worse than grade k is ``sigmoid(score - threshold_k)``; the sum
of these chances is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm import hashing
from policyframe.llm.hashing import U64, mix

FEATURE_BITS = 20
STEM_BYTES = 5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def expected_severity(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def features(part: hashing.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row: (feature, row).  A word counts whole and by its first bytes."""
    words, first = hashing.word_hashes(part)
    stems = hashing.word_hashes(part, longest=STEM_BYTES)[0]
    row = np.repeat(np.arange(part.rows), np.diff(first)).astype(np.uint64)
    found = np.concatenate([words, mix(stems + U64(1))]) >> U64(64 - FEATURE_BITS)
    both = np.unique((np.concatenate([row, row]) << U64(FEATURE_BITS)) | found)
    return (both & U64((1 << FEATURE_BITS) - 1)).astype(np.int64), (both >> U64(FEATURE_BITS)).astype(np.int64)


def fit(texts: pa.Array, grades: np.ndarray, penalty: float = 1e-4, steps: int = 300, least_texts: int = 3) -> SeverityModel:
    """Fit weights and thresholds by proximal gradient steps on the likelihood of the grades.

    Grades are whole numbers from 0.  ``penalty`` pulls weights to exactly 0, so
    only features that matter stay; a feature must occur in ``least_texts`` texts,
    and twice as often in those graded above 0 as in the others.
    A table with a single grade gives a model without weights.
    """
    bad = grades > 0
    found, rows = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for part in hashing.slices(texts):
        feature, row = features(part)
        found.append(feature.astype(np.int32))
        rows.append((row + part.first_row).astype(np.int32))
    feature, row = np.concatenate(found), np.concatenate(rows)
    in_all = np.bincount(feature, minlength=1 << FEATURE_BITS)
    in_bad = np.bincount(feature[bad[row]], minlength=1 << FEATURE_BITS)
    telling = (in_all >= least_texts) & (in_bad * (~bad).sum() >= 2 * (in_all - in_bad) * bad.sum())
    feature, row = feature[telling[feature]], row[telling[feature]]
    names, feature = np.unique(feature, return_inverse=True)
    levels = max(int(grades.max(initial=0)), 1)
    worse = grades[:, None] > np.arange(levels)
    share = np.clip(worse.mean(axis=0), 1e-3, 1 - 1e-3) if len(grades) else np.full(levels, 0.5)
    thresholds = np.log((1 - share) / share)
    weights, memory = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(steps if len(names) and worse.any() else 0):
        scores = np.bincount(row, weights[feature], minlength=len(grades))
        error = sigmoid(scores[:, None] - thresholds) - worse
        slope = np.bincount(feature, error.sum(axis=1)[row], minlength=len(names)) / len(grades)
        memory += slope**2
        rate = 0.3 / np.sqrt(memory)
        weights = weights - rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        thresholds = np.sort(thresholds + 2 * error.mean(axis=0))
    full = np.zeros(1 << FEATURE_BITS, np.float32)
    full[names] = weights
    return SeverityModel(full, thresholds)


def scored(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, expected severity (from 0 to the highest grade) and ``toxic`` (a grade above 0 is likelier than not).

    NULL and empty texts have no features and get the severity of a text without signs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch["text"]):
                feature, row = features(part)
                scores = np.bincount(row, shared.value.weights[feature], minlength=part.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first_row, part.rows),
                        pa.array(shared.value.expected_severity(scores)),
                        pa.array(scores > shared.value.thresholds[0]),
                    ],
                    names=["doc_id", "severity", "toxic"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(predicted, "doc_id bigint, severity double, toxic boolean")
