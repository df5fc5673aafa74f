"""Exact copies, vector codes and spelling variants against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from policyframe.llm import exact_copies, hilbert, letter_trees, quotient_filter, spelling, vector_codes

TEXTS = [
    None, "", " ", "\n\t", "one two", "one  two", "one\ttwo\n", "one two", "One two", "onetwo", "é one", "é one",
    "long " * 30_000, "long\n" * 30_000, "long " * 29_999 + "end", "a b", "a b",
]


def test_exact_copies_match_brute_force(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(100 + i, "hot text", "x", 1) for i in range(300)]
    random.Random(0).shuffle(rows)
    # Columns named like the operator's own must not disturb it.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, n int").repartition(5)
    even = {row[0]: re.sub("[\x20\t-\r]+", " ", row[1] or "") for row in rows}
    members = {text: [i for i in even if even[i] == text] for text in even.values()}
    expected = {i: (min(members[t]), len(members[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in even.items()}
    for bits in (64, 3):  # Three bits make different texts share fingerprints.
        got = exact_copies.exact_copies(docs, bits).collect()
        assert {row.doc_id: (row.keep_id, row.group_size, row.text_sha256) for row in got} == expected


def test_exact_copies_with_repeated_and_missing_ids_and_without_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(row)[:3] for row in exact_copies.exact_copies(docs).collect()]
    assert Counter(got) == Counter([(1, 1, 3), (1, 1, 3), (None, 1, 3), (None, None, 2), (None, None, 2), (2, 2, 1)])
    assert exact_copies.exact_copies(docs.where("doc_id > 5")).count() == 0


@pytest.mark.parametrize("bits", [1, 9, 40, 64])
def test_quotient_filters_merge_without_loss(bits):
    rng = np.random.default_rng(bits)
    parts = [rng.integers(0, 2 ** min(bits, 12), size, dtype=np.uint64) << np.uint64(max(bits - 12, 0)) for size in (0, 1, 700, 3000)]
    packed = [quotient_filter.packed(*quotient_filter.counted(part), bits) for part in parts]
    values, counts = quotient_filter.merged(packed, bits)
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())
    assert (np.diff(values.astype(float)) > 0).all()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 5), (3, 3), (5, 2)])
def test_hilbert_neighbours_are_one_step_apart(dimensions, bits):
    grid = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    places = hilbert.hilbert_places(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert set(np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1)) == {1}


def brute_codes(rows, parts, entries, rounds):
    rows = sorted((row for row in rows if row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])), key=lambda row: row[0])
    vectors = np.floor(4096 * np.array([row[1] for row in rows])).astype(int).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for final in [False] * rounds + [True]:
        distances = ((vectors[:, :, None] - books) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part, entry in itertools.product(range(parts), range(books.shape[1])) if not final else ():
            mine = vectors[nearest[:, part] == entry, part]
            books[part, entry] = mine.sum(axis=0) // len(mine) if len(mine) else books[part, entry]
    errors = distances.min(axis=2).sum(axis=1).tolist()
    return books, {row[0]: ("".join(f"{c:02x}" for c in code), error) for row, code, error in zip(rows, nearest, errors)}


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(5, 8))
    rows = [(i, [float(x) for x in centers[i % 5] + rng.normal(size=8) / 50], [None, 1, 2][i % 3]) for i in range(400)]
    # Ties, equal vectors and unusable ones.
    rows += [(400 + i, [0.0] * 8, 1) for i in range(50)]
    rows += [(500, None, 1), (501, [None] + [0.0] * 7, 1), (502, [float("nan")] * 8, None), (503, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<float>, label int, code string").repartition(3)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    books, expected = brute_codes(rows, parts=4, entries=6, rounds=3)
    codes = vector_codes.vector_codes(table, parts=4, entries=6, rounds=3)
    assert (codes.codebooks == books).all()
    got = vector_codes.with_label_error(codes.vectors).collect()
    assert {row.vec_id: (row.code, row.error) for row in got} == expected
    sums = Counter()
    for row in got:
        sums[row.label] += row.error
    assert all(row.label_error == sums[row.label] for row in got)


def test_vector_codes_of_few_odd_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    few = spark.createDataFrame([(2, [1.0, 2.0], 1), (1, [0.5, -0.5], None), (3, [1.0], 1), (4, [1.0] * 4, 1), (5, [1e9, 0.0], 1), (6, [], 1)], schema)
    codes = vector_codes.vector_codes(few, parts=2)
    assert sorted(map(tuple, codes.vectors.collect())) == [(1, None, "0000", 0), (2, 1, "0101", 0)]
    none = vector_codes.vector_codes(few.where("vec_id > 9"))
    assert vector_codes.with_label_error(none.vectors).count() == 0 and none.digest() == hashlib.sha256(b"").hexdigest()


def test_blocks_with_one_possible_entry_count_as_a_whole():
    part = np.concatenate([np.arange(64).reshape(-1, 2), 10_000 + np.arange(50).reshape(-1, 2)])
    codebook = np.array([[30, 30], [10_020, 10_020], [5_000_000, 0]])
    blocks = vector_codes.blocks_of(part)
    assert not vector_codes.shortlists(blocks, codebook)[:, 2].any()
    assert vector_codes.entry_totals(blocks, codebook).tolist() == [[32, *part[:32].sum(axis=0)], [25, *part[32:].sum(axis=0)], [0, 0, 0]]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_vocabulary() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choices("abcdé", k=rng.randint(3, 6))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(500)}
    return words | {"x" * 300: 2, "x" * 301: 50, "x" * 299 + "y": 50, "abcabc": 2}


@pytest.mark.parametrize("cell_words", [30_000, 20])
def test_spelling_variants_match_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    words = made_up_vocabulary()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b)) for a in words if near[a]}
    form = {a: b for a, b in best.items() if words[b] >= 10 * words[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {a: (form.get(a), root(a), words[a], len(near[a]), words.get(form.get(a))) for a in words}
    got = spelling.with_forms(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == expected
    assert any(form.get(b) for b in form.values())


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "Colour colour COLOUR-colours ÉCOLES école1écoles"), (2, None), (3, ""), (4, "a" * 5000), (5, "colour")]
    runs = spelling.long_runs(spark.createDataFrame(texts, "doc_id bigint, text string"), shortest=6)
    counts = {row.word: row.n for row in spelling.word_counts(runs, shortest=6, least=1).collect()}
    assert counts == {"colour": 4, "colours": 1, "Écoles": 1, "écoles": 1, "a" * 5000: 1}
    assert spelling.with_forms(spelling.word_counts(runs.where(F.lit(False)))).count() == 0


def test_trees_reach_every_near_word():
    rng = np.random.default_rng(1)
    words = rng.integers(97, 101, (3000, 6)).astype(np.uint8)
    pairs = {(int(a), int(b)) for asked, held in letter_trees.near_words(words, words[:50]) for a, b in zip(asked, held)}
    different = (words[:50, None] != words[None]).sum(axis=2)
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(different == 1))}
