"""Secrets in source code, configuration and prose.

Known shapes (keyword assignments, access keys, long hex strings) are matched
directly.  Beyond them, texts are read as code and configuration: a small lexer
finds pairs of a name and the literals or names assigned to it, literals follow
the names they pass through, and a literal counts as a secret if any name that
it reaches is a sensitive one and the literal looks random enough.  Under a
strongly sensitive name, plain words are secrets, too.

A value without quotes is a literal, as in environment files, INI and YAML,
unless it is a call or a name that the same text assigns, imports or takes as a
parameter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")

# name = "literal" | 'literal' | other_name, with ":", ":=" and "=>" as well; parts may be joined by "+".
# Other values have no "value" here and are read as plain ones.
PAIR = re.compile(
    r"""(?:(?P<line>^[ \t]*(?:(?:export|set|ENV|-)[ \t]+)?)|(?<![\w.-]))["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*"""
    r"""(?P<value>(?:"[^"\n]*+"|'[^'\n]*+'|[A-Za-z_][\w.]*+)(?:[ \t]*\+[ \t]*(?:"[^"\n]*+"|'[^'\n]*+'|[A-Za-z_][\w.]*+))*)?""",
    re.MULTILINE,
)
PART = re.compile(r""""(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<name>[A-Za-z_][\w.]*)""")
# A plain value fills a line's word; inside a line it ends where a list, a call or a query string goes on.
PLAIN_LINE = re.compile(r"""[^\s"'(\[{]\S*(?<![,;])""")
PLAIN_INSIDE = re.compile(r"""[^\s,;&:=(){}\[\]"']+(?:=+(?![^\s,;&)}\]"']))?""")
CALL = re.compile(r"""[A-Za-z_][\w.]*(?:\([^()\n]*(?:\((?!\s)|\)(?![^\s;,.:)\]}])|$)|\[[^\[\]\n]*(?:\](?![^\s;,.:)\]}(\[])|$))""", re.MULTILINE)
# Names bound without an assignment: parameters and imports.
BOUND = re.compile(r"\(([^()]*)\)[ \t]*(?:->[^\n:{]*)?[:{=]|^[ \t]*(?:from[ \t]+\S+[ \t]+)?import[ \t]+([^\n]*)", re.MULTILINE)
# How strongly a part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "private": 2, "auth": 2, "signing": 1, "encryption": 1, "access": 1, "api": 1, "key": 1,
}
LEAST_SCORE = 5
# From this score on, a name makes a secret of plain words, too, unless it ends in a part that says they are about one.
STRONG_NAME = 3
ABOUT = {"label", "hint", "prompt", "message", "text", "title", "name", "placeholder", "help", "error", "url", "path", "file"}
# ${NAME}, $NAME, <name>, {{name}} or {name} as a whole.
PLACEHOLDER = re.compile(r"\$\{[^{}]*\}|\$[A-Z_][A-Z0-9_]*|<[\w .-]*>|\{\{[^{}]*\}\}|\{[\w.]*\}")
LINE_END = re.compile(r"[ \t\r,;]*(?:#.*)?$", re.MULTILINE)


def name_parts(name: str) -> list[str]:
    """A name's parts in lower case, split at punctuation and changes of case."""
    return [part.lower() for part in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]


def name_score(name: str) -> int:
    """Sum of the weights of a name's parts."""
    return sum(NAME_WEIGHTS.get(part, 0) for part in name_parts(name))


def literal_score(literal: str) -> int:
    """0 for placeholders and short literals, 1 for words, up to 4 for long random strings."""
    if len(literal) < 8 or PLACEHOLDER.fullmatch(literal):
        return 0
    if re.search(r"\s", literal) or not re.search(r"[0-9]", literal):
        return 1
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return 2 + (entropy > 3) + (len(literal) >= 20)


def takes_words(name: str, score: int) -> bool:
    """Whether a name of a score makes a secret of plain words, too."""
    return score >= STRONG_NAME and name_parts(name)[-1] not in ABOUT


def is_secret(score: int, words: bool, literal: int) -> bool:
    """Whether a literal of a score is a secret under a name of a score that takes words or not."""
    return words if literal == 1 else literal > 0 and literal + score >= LEAST_SCORE


def bound_names(text: str) -> set[str]:
    """Names that the text imports or takes as parameters."""
    return {"self", "this"}.union(*(re.findall(r"[A-Za-z_]\w*", m[1] or m[2] or "") for m in BOUND.finditer(text)))


def plain_value(text: str, pair: re.Match) -> tuple[int, int] | None:
    """Span of a pair's value without quotes; None if there is none or it is a call.

    A value without digits must end its line and not name a secret itself, as types and variables do.
    """
    start = pair.start("value") if pair["value"] else pair.end()
    plain = (PLAIN_INSIDE if pair["line"] is None else PLAIN_LINE).match(text, start)
    if not plain or CALL.match(text, start):
        return None
    if not re.search(r"[0-9]", plain[0]) and (pair["line"] is None or name_score(plain[0]) or not LINE_END.match(text, plain.end())):
        return None
    return plain.span()


@dataclass(eq=False)
class Assigned:
    """What a name stands for after an assignment: its own literals, and what it takes over from other names.

    ``asked`` has the names' scores under which everything here has been judged.
    """

    literals: list[tuple[int, int]]
    sources: list[Assigned]
    asked: set[tuple[int, bool]] = field(default_factory=set)

    def unjudged(self, score: int, words: bool) -> Iterator[tuple[int, int]]:
        """Literals that lead here and were not judged yet under a name as sensitive as this one."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if not any(score <= known and words <= both for known, both in node.asked):
                node.asked.add((score, words))
                waiting += node.sources
                yield from node.literals


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names of the same text."""
    assigned: dict[str, Assigned] = {}
    scores: dict[tuple[int, int], int] = {}
    bound = None
    found = set()
    for pair in PAIR.finditer(text):
        reached = Assigned([], [])
        parts = list(PART.finditer(text, *pair.span("value"))) if pair["value"] else []
        names = [part["name"] for part in parts if part["name"]]
        if len(names) == len(parts) and (plain := plain_value(text, pair)):
            bound = bound_names(text) if bound is None else bound
            # A name may be followed by the brackets that close a call or a list.
            whole = not text[pair.end() : plain[1]].strip(")]}")
            if not (names and whole and all(n in assigned or (head := n.split(".")[0]) in bound or head in assigned for n in names)):
                reached.literals.append(plain)
                parts = []
        for part in parts:
            if not part["name"]:
                reached.literals.append(part.span("double" if part["double"] is not None else "single"))
            elif part["name"] in assigned:
                reached.sources.append(assigned[part["name"]])
        assigned[pair["name"]] = reached
        if score := name_score(pair["name"]):
            words = takes_words(pair["name"], score)
            for span in reached.unjudged(score, words):
                if span not in scores:
                    scores[span] = literal_score(text[slice(*span)])
                if is_secret(score, words, scores[span]):
                    found.add(span)
    return sorted(found)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """All secret spans of a text, in code points, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        known = list(found)
        found += [
            ("literal", start, end) for start, end in assigned_secrets(text)
            if not any(s <= start and end <= e for _, s, e in known)
        ]
    order = (*KINDS, "literal")
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


@F.arrow_udf(from_arrow_type(SPANS))
def secret_spans(texts: pa.Array) -> pa.Array:
    """Secret spans of every text; NULL has none."""
    return pa.array(
        [[{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(text or "")] for text in texts.to_pylist()], SPANS
    )


@F.arrow_udf(StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    """The texts with ``[secret]`` in place of every secret; overlapping spans give one mark."""

    def redacted(text: str | None) -> str | None:
        if not text or not (spans := secrets_in(text)):
            return text
        kept, at = [], 0
        for _, start, end in spans:
            if start >= at:
                kept += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    return pa.array([redacted(text) for text in texts.to_pylist()], pa.string())


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``; all rows and other columns stay as they are."""
    return docs.withColumn("text", without_secrets(F.col("text").cast("string")))


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points) of the secrets in every whole text.

    NULL and empty texts have none; repeated rows are reported alike.
    """
    return docs.select("doc_id", secret_spans(F.col("text").cast("string")).alias("spans"))
