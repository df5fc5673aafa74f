"""Chat transcripts from event logs.

A log holds what happened to each conversation in sequence: messages that
start, streamed pieces, edits and regenerated replies.  ``final_messages``
folds the events into the messages as they stand at the end, and
``formatted_chats`` renders each conversation as one training text with a loss
mask.  ``parsed_turns`` reads a rendered text back.

Everything here is a DataFrame operation, and one shuffle by conversation
serves all steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
# A control string and its escaped forms: "<", backslashes, "turn" or "/turn".
CONTROL_PATTERN = r"<(\\*/?turn)"
ESCAPED_PATTERN = r"<\\(\\*/?turn)"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every control string, so that none stays intact."""
    return F.regexp_replace(text, CONTROL_PATTERN, r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_PATTERN, r"<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that remain after all events: conv_id, number (from 1), role, text.

    ``events`` has conv_id, seq, kind, role, text.  Kind ``message`` opens a
    message with its text, ``delta`` appends to the latest message, ``edit``
    replaces its text, and ``regenerate`` starts it afresh.  Events run in order
    of seq; equal ones run by kind, role and text, and repeated rows one after
    another, as events of their own.  A NULL kind counts as ``message``, a NULL text or role as empty.  Pieces before the first message
    form a message of their own, which takes the role of its first event.
    """
    filled = events.select(
        "conv_id", "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", F.col("kind") != "message", "kind", "role", "text")
    # By default, a window's sums would take in all rows of equal order at once.
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = filled.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.count_if(F.col("kind") == "message").over(so_far).alias("opened"),
        F.count_if(F.col("kind") != "delta").over(so_far).alias("version"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("place", "version", "role", "text")))
    current = F.filter("pieces", lambda piece: piece["version"] == F.element_at("pieces", -1)["version"])
    return (
        placed.groupBy("conv_id", "opened").agg(pieces.alias("pieces"))
        .select(
            "conv_id", F.col("pieces")[0]["place"].alias("place"), F.col("pieces")[0]["role"].alias("role"),
            F.array_join(F.transform(current, lambda piece: piece["text"]), "").alias("text"),
        )
        .select("conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy("place")).alias("number"), "role", "text")
    )


def formatted_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, segments.

    Every turn reads ``<turn role>``, a line break, the escaped message and
    ``</turn>`` with a line break; roles are percent-encoded.  ``segments`` cuts
    ``text`` into consecutive pieces with a flag ``trained``, the loss mask: it
    is true for the messages of ``trained_role`` only.
    """
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    parts = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("trained")),
        F.struct(escaped(F.col("text")).alias("text"), (F.col("role") == trained_role).alias("trained")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("trained")),
    )
    turns = F.array_sort(F.collect_list(F.struct("number", parts.alias("parts"))))
    segments = F.flatten(F.transform(turns, lambda turn: turn["parts"]))
    return (
        messages.groupBy("conv_id").agg(segments.alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("text"), "segments")
    )


def parsed_turns(text: Column) -> Column:
    """The turns of a rendered text as an array of structs (role, text)."""
    turns = F.split(text, TURN_END)

    def parsed(turn: Column) -> Column:
        head = F.substring_index(turn, ">\n", 1)
        return F.struct(
            F.url_decode(F.substr(head, F.lit(len("<turn ") + 1))).alias("role"),
            unescaped(F.substr(turn, F.length(head) + 3)).alias("text"),
        )

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parsed)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    trained = F.filter(segments, lambda segment: segment["trained"])
    return F.array_join(F.transform(trained, lambda segment: unescaped(segment["text"])), "")
