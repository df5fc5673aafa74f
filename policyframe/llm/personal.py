"""Personal data in texts, found by weak supervision.

Candidates are spans that look like contact or identity data.  Simple labelers
vote on each: a strict pattern, a checksum or value range, a gazetteer of known
names and codes, cue words nearby, and formatting.  Expectation-maximisation
estimates from all votes how reliable each labeler is, and a final classifier
over the shape of spans is trained on the resulting probabilities.  Spans that
match a strict pattern always stay; the classifier adds others.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from policyframe.llm.storage import settled

KINDS = ("email", "ip", "card", "phone")
CANDIDATES = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("shape", pa.string())])
)

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits starts where no digit stands before it, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9][0-9().\x20/-]{6,24}[0-9](?![\w-])")
SPELLED_EMAIL = re.compile(r"(?<!\S)[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z]{2,})+", re.IGNORECASE)

# Top-level domains of common mail providers, and words that announce personal data.
MAIL_DOMAINS = frozenset("com org net edu gov info de fr es it nl uk eu ch at io".split())
CUES = re.compile(r"\b(?:tel|phone|mobile|call|fax|mail|e-?mail|contact|card|visa|account|iban|ssn|passport|ip|host)\b", re.IGNORECASE)
LABELERS = ("pattern", "range", "gazetteer", "context", "format")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four strict patterns, leftmost first and without overlaps within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.groups())):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return found


def votes_on(text: str, kind: str, start: int, end: int) -> tuple[str, str]:
    """One vote per labeler (``+``, ``-`` or ``0`` for none), and the shape of the span."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    digits = digits_of(span)
    mail = kind in ("email", "spelled_email")
    cue = bool(CUES.search(before))
    grouped = bool(re.search(r"[0-9][ ().-]+[0-9]", span))
    known = span.rsplit(".", 1)[-1].lower().strip(")] ") in MAIL_DOMAINS if mail else digits[:1] in "3456" and len(digits) == 16
    votes = (
        "+" if kind in KINDS else "-",
        "0" if mail else "+" if kind == "ip" or passes_luhn(digits) else "-",
        "+" if known else "0",
        "+" if cue else "-",
        "+" if mail or grouped else "-",
    )
    return "".join(votes), f"{kind} {'cue' if cue else 'none'} {'grouped' if grouped else 'plain'} {min(len(digits), 20)}"


def candidates_in(text: str) -> list[dict]:
    found = strict_spans(text)
    taken = [(start, end) for _, start, end in found]
    for kind, pattern in (("number", NUMBER), ("spelled_email", SPELLED_EMAIL)):
        if kind == "number" or "at" in text and ("(" in text or "[" in text):
            found += [
                (kind, *m.span()) for m in pattern.finditer(text)
                if (kind != "number" or 9 <= len(digits_of(m[0])) <= 19) and not any(m.start() < e and s < m.end() for s, e in taken)
            ]
    order = (*KINDS, "number", "spelled_email")
    found.sort(key=lambda span: (span[1], order.index(span[0])))
    return [
        dict(zip(("kind", "start", "end", "votes", "shape"), (kind, start, end, *votes_on(text, kind, start, end))))
        for kind, start, end in found
    ]


@F.arrow_udf(from_arrow_type(CANDIDATES))
def candidates(texts: pa.Array) -> pa.Array:
    """Candidate spans of every text with their votes and shapes; NULL has none."""
    return pa.array([candidates_in(t) if t and re.search("[0-9@\\[(]", t) else [] for t in texts.to_pylist()], CANDIDATES)


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance that a span of each vote pattern is personal, and each labeler's vote chances by truth.

    Expectation-maximisation from the majority vote on; labelers are taken as independent given the truth.
    """
    codes = np.array([["-0+".index(v) for v in line] for line in votes])
    personal = np.clip(0.5 + (codes - 1).mean(axis=1) / 2, 0.05, 0.95)
    chances = np.zeros((2, codes.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([(1 - personal) * counts, personal * counts])
        for vote in range(3):
            chances[:, :, vote] = weight @ (codes == vote) + 1
        chances /= chances.sum(axis=2, keepdims=True)
        fit = np.log(weight.sum(axis=1) + 1)[:, None] + np.log(chances[:, np.arange(codes.shape[1]), codes]).sum(axis=2)
        personal = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -50, 50)))
    return personal, chances


def personal_shapes(found: DataFrame, least_chance: float = 0.9) -> list[str]:
    """Shapes of spans that the trained classifier takes for personal data.

    ``found`` has ``spans`` from ``candidates``.  Votes and shapes are counted over all
    documents; the number of different ones is fixed by the code above.  The
    classifier weighs the parts of a shape (kind, cue, grouping, digits) by how
    often they occur in spans that the votes say are personal.
    """
    seen = found.select(F.explode("spans").alias("span")).groupBy("span.votes", "span.shape").count().collect()
    if not seen:
        return []
    counts = np.array([row["count"] for row in seen], float)
    personal, _ = reliabilities([row.votes for row in seen], counts)
    parts: dict[tuple[int, str], np.ndarray] = {}
    truth = np.array([((1 - personal) * counts).sum(), (personal * counts).sum()]) + 1
    for row, chance, count in zip(seen, personal, counts):
        for part in enumerate(row.shape.split()):
            parts[part] = parts.get(part, np.zeros(2)) + np.array([1 - chance, chance]) * count

    def chance_of(shape: str) -> float:
        odds = np.log(truth) + sum(np.log((parts[part] + 0.5) / (truth + 1)) for part in enumerate(shape.split()))
        return 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))

    return sorted({row.shape for row in seen if chance_of(row.shape) >= least_chance})


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points) of the personal data in every whole text.

    Spans come by start and then kind.  NULL and empty texts have none; repeated rows are reported alike.
    """
    found = settled(docs.select("doc_id", candidates(F.col("text").cast("string")).alias("spans")))
    shapes = personal_shapes(found)

    def kept(span: Column) -> Column:
        return span["kind"].isin(*KINDS) | span["shape"].isin(*shapes)

    spans = F.transform(F.filter("spans", kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", spans.alias("spans"))
