"""Column expressions over whole texts, evaluated inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space and U+0009 to U+000D.
SPACE = " \t\n\x0b\f\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order: maximal runs of anything but white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.lit([]).cast("array<string>")).otherwise(F.split(trimmed, SPACES_PATTERN))


def span_list(spans: Column, kinds: tuple[str, ...] = ()) -> Column:
    """Spans as text, kind:start:end joined by commas; with ``kinds``, only spans of these."""
    some = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
