"""I-Match fingerprints: hashes of the informative terms of a text.

Very common terms say nothing about a text, and very rare ones change with
every typo, so only terms within a band of document frequency count: the
lexicon.  A fingerprint hashes a text's sorted distinct lexicon terms once for
each of several random subsets of the lexicon.  An edit changes only the
subsets that hold the edited terms, so the share of equal hashes tells how
alike two texts are.

The same subsets of all terms are hashed as well.  A text with few or no
lexicon terms, such as one of a large group of near copies, is thus never
judged by these alone.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.text import whole_text, words

# A term belongs to the lexicon if this share of distinct texts has it.  A document has a bounded number of
# distinct terms, so the least share bounds the lexicon, whatever the number of documents.
LEAST_SHARE, MOST_SHARE = 1 / 200, 1 / 10
# Random subsets that hold one term in 8, in 64 and in 512; small ones tell long texts apart by degrees.
SUBSET_BITS = (3, 6, 9)
SUBSETS_EACH = 8
DIGITS = 8
EMPTY = "0" * DIGITS


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text in lower case."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms within the band, counted over all distinct texts."""
    total = docs.select(F.xxhash64(whole_text())).distinct().count()
    texts = docs.select(whole_text().alias("text")).distinct()
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    within = counts.where((F.col("n") >= max(2, least_share * total)) & (F.col("n") <= most_share * total))
    return sorted(row.term for row in within.select("term").toLocalIterator())


def _subset_number(term: Column, bits: int) -> Column:
    """Draws a number below ``2 ** bits`` for a term; subset n holds the terms that draw n."""
    return F.shiftrightunsigned(term, 8).bitwiseAND((1 << bits) - 1)


def _subset_hash(of_text: Column, bits: int, subset: int) -> Column:
    inside = F.filter(of_text, lambda term: _subset_number(term, bits) == subset)
    return F.when(F.size(inside) == 0, F.lit(EMPTY)).otherwise(F.lower(F.lpad(F.hex(F.xxhash64(inside)), DIGITS, "0")))


def _level_hashes(of_text: Column, bits: int) -> Column:
    """Hashes of all subsets of one size, looked up among the terms that any of them holds."""
    drawn = F.filter(of_text, lambda term: _subset_number(term, bits) < SUBSETS_EACH)
    return _bound(drawn, lambda some: F.concat(*(_subset_hash(some, bits, subset) for subset in range(SUBSETS_EACH))))


def fingerprint(text: Column, of_lexicon: list[int]) -> Column:
    """The fingerprint of a text as hexadecimal text; equal texts have equal ones.

    The first half hashes lexicon terms, the second half all terms.  Subsets
    without terms have only digits 0.
    """

    def hashed(of_text: Column) -> Column:
        return F.concat(*(_level_hashes(of_text, bits) for bits in SUBSET_BITS))

    def both(of_text: Column) -> Column:
        informative = F.filter(of_text, lambda term: term.isin(of_lexicon)) if of_lexicon else F.slice(of_text, 1, 0)
        return F.concat(_bound(informative, hashed), hashed(of_text))

    return _bound(F.array_sort(terms(text)), both)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of; 1 for equal fingerprints."""
    count = 2 * len(SUBSET_BITS) * SUBSETS_EACH

    def part(of: Column, i: Column) -> Column:
        return F.substr(of, i * DIGITS + 1, F.lit(DIGITS))

    used = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY))
    equal = F.filter(used, lambda i: part(a, i) == part(b, i))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(equal) / F.greatest(F.size(used), F.lit(1)))


def fingerprints(docs: DataFrame, of_lexicon: list[int]) -> DataFrame:
    """doc_id and fingerprint of every document; a NULL text counts as empty."""
    return docs.select("doc_id", fingerprint(whole_text(), of_lexicon).alias("fingerprint"))
