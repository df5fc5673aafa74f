"""Words that differ by one letter, found with k-d trees over letter counts.

One edit changes few letter counts: a replaced letter lowers one count and
raises another, an inserted one raises one.  A search therefore enters only the
boxes of the tree that lie so close, and compares letters in their leaves.

Words are bytes, one per letter, and every tree holds words of one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF = 64
PIECE = 4096
LETTERS = 32


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each line of ``words``; rare letters share a column."""
    column = words & 31
    counts = np.zeros((len(words), LETTERS), np.int32)
    for place in range(words.shape[1]):
        counts[np.arange(len(words)), column[:, place]] += 1
    return counts


@dataclass(frozen=True)
class Node:
    """A box of letter counts.

    A leaf has the numbers of its ``words``.  Other nodes have two ``halves``:
    words with at most ``cut`` times the ``letter``, and the rest.
    """

    low: np.ndarray
    high: np.ndarray
    words: np.ndarray | None = None
    letter: int = 0
    cut: int = 0
    halves: tuple[Node, ...] = ()


def tree(counts: np.ndarray, leaf: int = LEAF, words: np.ndarray | None = None) -> Node:
    """The tree of the words with these letter counts, cut at the letter whose count is spread most.

    A leaf has more than ``leaf`` words only if all of them have the same letters.
    """
    words = np.arange(len(counts)) if words is None else words
    mine = counts[words]
    low, high = mine.min(axis=0), mine.max(axis=0)
    if len(words) <= leaf or (low == high).all():
        return Node(low, high, words)
    letter = int(np.argmax(mine.var(axis=0)))
    values = mine[:, letter]
    cut = min(int(np.median(values)), int(high[letter]) - 1)
    halves = tuple(tree(counts, leaf, words[side]) for side in (values <= cut, values > cut))
    return Node(low, high, None, letter, cut, halves)


def leaves_in_reach(
    node: Node, counts: np.ndarray, added: int, removed: int, asked: np.ndarray | None = None
) -> Iterator[tuple[Node, np.ndarray]]:
    """Every leaf with the numbers of the words that can enter its box by adding and removing so many letters."""
    asked = np.arange(len(counts)) if asked is None else asked
    mine = counts[asked]
    near = (np.maximum(node.low - mine, 0).sum(axis=1) <= added) & (np.maximum(mine - node.high, 0).sum(axis=1) <= removed)
    asked = asked[near]
    if len(asked) and node.halves:
        for half in node.halves:
            yield from leaves_in_reach(half, counts, added, removed, asked)
    elif len(asked):
        yield node, asked


def one_letter_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every line of ``some`` and of ``others``, whether one edit turns one word into the other."""
    if some.shape[1] > others.shape[1]:
        return one_letter_apart(others, some).T
    shorter, shift = some.shape[1], others.shape[1] - some.shape[1]
    # Equal letters from the start, and equal ones from the end, must leave room for one edit only.
    total = np.zeros((len(some), len(others)), np.int32)
    for from_end in (False, True):
        alike = np.ones(total.shape, bool)
        for place in range(shorter):
            at, there = (shorter - 1 - place, shorter - 1 - place + shift) if from_end else (place, place)
            alike &= some[:, at, None] == others[None, :, there]
            total += alike
    if shift:
        return total >= shorter
    return total == shorter - 1


def one_edit(length: int, other: int) -> tuple[int, int]:
    """How many letters one edit can add and remove on the way from a word's length to another's."""
    return int(length <= other), int(length >= other)


def near_words(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of ``queries`` and ``points`` that are one edit apart, as numbers of both, some leaves' worth at a time.

    The lengths of queries and points differ by one at most.
    """
    reach = one_edit(queries.shape[1], points.shape[1])
    for leaf, asked in leaves_in_reach(tree(letter_counts(points)), letter_counts(queries), *reach):
        # Words with the same letters may fill a leaf without limit; pieces keep the memory bounded.
        for held in np.array_split(leaf.words, -(-len(leaf.words) // PIECE)):
            for some in np.array_split(asked, -(-len(asked) // PIECE)):
                query, point = np.nonzero(one_letter_apart(queries[some], points[held]))
                if len(query):
                    yield some[query], held[point]
