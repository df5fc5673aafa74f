"""Spelling variants: rare words that are one letter away from a far more frequent one.

The words of a corpus are counted first.  Words of one length are then dealt to
cells of a k-d tree over their letter counts, and each word is sent to the cells
that one edit can lead to.  A cell searches a tree of its own, so neither the
whole vocabulary nor all pairs of a cell ever stand in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.letter_trees import LETTERS, Node, leaves_in_reach, letter_counts, near_words, one_edit, tree
from policyframe.llm.storage import settled

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words per cell, as estimated from a sample of the vocabulary.
CELL_WORDS = 30_000
SAMPLE_WORDS = 100_000


def lowered(word: Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    plain = F.length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def long_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """Every whole run of at least ``shortest`` letters in the texts, A-Z in lower case: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS_PATTERN}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lowered(F.col("word")).alias("word"))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """How often each word of ``shortest`` letters or more occurs, if at least ``least`` times: word, n."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and letters (one byte each) of the words of each length."""
    # All letters of the pattern lie in Latin-1, whose bytes sort like their code points.
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in encoded])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, np.frombuffer(b"".join(encoded[row] for row in rows), np.uint8).reshape(-1, length)


def _open_boxes(node: Node, low: np.ndarray, high: np.ndarray, cells: Iterator[int]) -> Node:
    """The same cuts with boxes that leave no gaps; each leaf has the number of a cell instead of words."""
    if not node.halves:
        return Node(low, high, np.array([next(cells)]))
    left_high, right_low = high.copy(), low.copy()
    left_high[node.letter], right_low[node.letter] = node.cut, node.cut + 1
    left, right = node.halves
    halves = _open_boxes(left, low, left_high, cells), _open_boxes(right, right_low, high, cells)
    return Node(low, high, None, node.letter, node.cut, halves)


def _whole_box(node: Node) -> Node:
    return _open_boxes(node, np.zeros(LETTERS, np.int32), np.full(LETTERS, np.iinfo(np.int32).max, np.int32), count())


def cells_by_length(vocabulary: DataFrame) -> dict[int, Node]:
    """For every word length in a sample of the vocabulary, a tree whose leaves are cells.

    The sample of about 100,000 words, picked by their hashes, decides where
    cells are cut; which words are compared does not depend on it.
    """
    share = min(SAMPLE_WORDS / max(vocabulary.count(), 1), 1.0)
    picked = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)).select("word")
    sample = picked.toArrow()["word"].combine_chunks()
    return {n: _whole_box(tree(letter_counts(letters), max(int(CELL_WORDS * share), 1))) for n, _, letters in _by_length(sample)}


def _dealt(vocabulary: DataFrame, cells: dict[int, Node]) -> DataFrame:
    """The vocabulary, each word in its ``home`` cell and in those that one edit can lead to."""
    single = _whole_box(Node(np.zeros(0), np.zeros(0)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, letters in _by_length(batch["word"]):
                counts = letter_counts(letters)
                for other in (length - 1, length, length + 1):
                    node = cells.get(other, single)
                    home = np.full(len(rows), -1)
                    if other == length:
                        for leaf, inside in leaves_in_reach(node, counts, 0, 0):
                            home[inside] = leaf.words[0]
                    for leaf, near in leaves_in_reach(node, counts, *one_edit(length, other)):
                        cell = leaf.words[0]
                        some = batch.take(pa.array(rows[near]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), other)), pa.array(np.full(len(near), cell)), *some.columns, pa.array(home[near] == cell)],
                            names=["length", "cell", "word", "n", "home"],
                        )

    return vocabulary.select("word", "n").mapInArrow(dealt, "length bigint, cell bigint, word string, n bigint, home boolean")


def _found_in_cell(key: tuple, table: pa.Table) -> pa.Table:
    """For every word sent to a cell, how many near words live there, and the most frequent one."""
    table = table.combine_chunks()
    # In this order, the first of several near words is the one to take.
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words, n, home = table["word"].combine_chunks(), table["n"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    points = np.flatnonzero(home)
    by_length = list(_by_length(words))
    letters = next((letters[home[rows]] for length, rows, letters in by_length if length == key[0].as_py()), None)
    for _, rows, asked in by_length if len(points) else ():
        for query, point in near_words(letters, asked):
            np.add.at(near, rows[query], 1)
            np.minimum.at(best, rows[query], points[point])
    told = np.flatnonzero(home | (near > 0))
    found = pa.array(np.where(best[told] < len(words), best[told], 0), mask=near[told] == 0)
    return pa.table({
        "word": words.take(pa.array(told)), "n": n[told], "n_near": near[told],
        "near_n": pa.array(n).take(found), "near_word": words.take(found),
    })


def with_forms(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Every word with the spelling it is a variant of: word, form, root, n, n_near, form_n.

    ``vocabulary`` has distinct words of letters up to U+00FF and their numbers
    of occurrences n.  Two words are near if they differ by one inserted, deleted
    or replaced letter; ``n_near`` counts a word's near words.  ``form`` is the
    most frequent of them, the first in code-point order among equals, if it
    occurs at least ``times`` as often as the word (2 or more); else NULL.
    ``root`` follows the forms to the last.  An empty vocabulary gives no rows.
    """
    cells = cells_by_length(vocabulary)
    found = _dealt(vocabulary, cells).groupBy("length", "cell").applyInArrow(
        _found_in_cell, "word string, n bigint, n_near bigint, near_n bigint, near_word string"
    )
    best = F.min(F.when(F.col("near_word").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near_word")))
    judged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= times * F.col("n")
    forms = settled(judged.select(
        "word", F.when(enough, F.col("best.near_word")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.rank")).alias("form_n"),
    ))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Frequencies grow by ``times`` with every form, which bounds the steps; each pass doubles them.
    steps = int(math.log(max(vocabulary.agg(F.max("n")).first()[0] or 1, 1), times))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
