"""Quality rules as a short-circuit cascade.

Each rule is a Boolean column that is true where a document is rejected.  A
document is kept if no rule rejects it, so the order of the rules changes
only the work: once one rule rejects a document, the rest are not evaluated.
``ordered_rules`` measures each rule's time and share of rejections on a
sample and puts the rules with the most rejections per second first.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.text import SPACE, whole_text, words

SYMBOLS_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the Boolean column from the ``measures`` of a text."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


def duplicate_line_count(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return F.aggregate(
        F.array(lines), F.lit(0), lambda _, rows: F.size(rows) - F.size(F.array_distinct(rows))
    )


def repeated_word_count(word_list: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, the first occurrence included.

    Every window becomes its 64-bit hash and its position.  After sorting, equal
    windows are neighbours; their words are compared before they count.
    """
    size = F.size(word_list)

    def hashed(i: Column) -> Column:
        window = F.xxhash64(F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2))
        return F.struct(window.alias("hash"), i.alias("at"))

    def window_at(value: Column) -> Column:
        return F.slice(word_list, value["at"] + 1, 3)

    def same(a: Column, b: Column) -> Column:
        return (a["hash"] == b["hash"]) & (window_at(a) == window_at(b))

    def repeats(windows: Column) -> Column:
        firsts = F.filter(windows, lambda value, i: same(value, F.get(windows, i + 1)))
        seconds = F.filter(windows, lambda value, i: same(F.get(windows, i - 1), value))
        return F.array_distinct(F.concat(firsts["at"], seconds["at"]))

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda so_far, width: so_far + width)

    # A one-element array binds a list to a name, so that it is computed once.
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), size - 3), hashed))
    repeated = F.get(F.transform(F.array(windows), repeats), F.lit(0))
    starts = F.sort_array(repeated)
    return F.when(size < 4, F.lit(0)).otherwise(F.get(F.transform(F.array(starts), covered), F.lit(0)))


def measures(text: Column, word_list: Column) -> dict[str, Column]:
    """What the rules look at, by name."""
    return {
        "n_words": F.size(word_list).cast("bigint"),
        "word_chars": F.length(F.array_join(word_list, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS_PATTERN)).cast("bigint"),
        "n_dup_lines": duplicate_line_count(text).cast("bigint"),
        "n_repeat_words": repeated_word_count(word_list).cast("bigint"),
        "n_lines": F.size(F.split(text, "\n")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }


# Limits of the default rules; texts of ordinary prose stay well inside them.
DEFAULT_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * (m["n_dup_lines"] - 1) > 30 * m["n_lines"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def ordered_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, sample_rows: int = 1000, runs: int = 2
) -> tuple[Rule, ...]:
    """The rules by falling rejections per second, both measured on ``sample_rows`` documents.

    The sample decides only the order of evaluation, never a verdict, so it is
    taken from the first rows that Spark finds: reading stops once there are
    enough, whatever the size of the table.  On an empty table, and among
    equals, the given order stays.
    """
    first = docs.select(whole_text().alias("text")).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(first, "text string").withColumn("words", words(F.col("text"))).cache()

    def measured(measure: Column) -> tuple[float, int]:
        best, found = float("inf"), 0
        for _ in range(runs):
            start = time.perf_counter()
            found = sample.agg(measure).first()[0] or 0
            best = min(best, time.perf_counter() - start)
        return best, found

    sample.count()
    idle, _ = measured(F.count(F.lit(1)))
    of_sample = measures(F.col("text"), F.col("words"))
    value = {}
    for rule in rules:
        seconds, rejected = measured(F.count_if(rule.rejects(of_sample)))
        value[rule.name] = rejected / max(seconds - idle, 0.001)
    sample.unpersist()
    return tuple(sorted(rules, key=lambda rule: -value[rule.name]))


def passes(rules: tuple[Rule, ...], of_text: dict[str, Column]) -> Column:
    """True where no rule rejects; evaluation stops at the first rule that does."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        verdict = verdict.when(rule.rejects(of_text), F.lit(False))
    return verdict.otherwise(F.lit(True))


def _with_words(docs: DataFrame, kept: Column) -> DataFrame:
    return docs.select(kept, whole_text().alias("text")).withColumn("words", words(F.col("text")))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns.

    Measures are computed only when the cascade gets to a rule that needs
    them.  A NULL or empty text has no words and fails the default rules.
    Repeated rows are judged alike.  Other columns may have any name.
    """
    verdict = passes(rules, measures(F.col("text"), F.col("words")))
    # A generated column keeps the optimizer from copying the word list into the filter once per use.
    judged = _with_words(docs, F.struct("*").alias("row")).select("row", F.explode(F.array(verdict)).alias("passes"))
    return judged.where("passes").select("row.*")


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Every document with all its ``measures`` and whether it ``passes`` the rules.

    A NULL text has no words.  One row per input row.
    """
    measured = measures(F.col("text"), F.col("words"))
    # Generated columns are computed once, whatever is selected or filtered on top.
    stated = _with_words(docs, F.col("doc_id")).select(
        "doc_id", F.inline(F.array(F.struct(*(m.alias(name) for name, m in measured.items()))))
    )
    return stated.withColumn("passes", passes(rules, {name: F.col(name) for name in measured}))
