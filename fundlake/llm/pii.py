"""Personal data and credentials in whole texts, by weak supervision.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers;
those spans always stand.  Wider patterns propose further candidates, and
several labelers (patterns, word lists, the words before) vote on each: for,
against, or not at all.  Expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is, without labelled text.  A span
classifier then learns from those beliefs which shapes in which contexts are
personal, and decides on the candidates.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch

KINDS = ("email", "ip", "card", "phone", "credential")
# An address is found by its sign first and then extended to both sides, and a number
# starts where its digits start: the time grows with the text's length, not its square.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
OTHER_THAN_DIGITS = re.compile(r"[^0-9]+")

# Candidates beyond the strict patterns.
SPELLED_DOMAIN = re.compile(r" ?[\[(]at[\])] ?[\w-]++(?: ?[\[(]dot[\])] ?[\w-]++)++", re.I)
SPELLED_LOCAL_PART = re.compile(r"[\w.+-]*+")
WORD_EDGE = re.compile(r"\b[\w.+-]")
WIDER = (
    ("phone", re.compile(r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-]|\.[0-9])")),
    ("credential", re.compile(r"(?<![\w+/=-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}(?![\w+/-])")),
)
# Words that announce a kind, in the languages of the corpus.
CONTEXT = {
    "email": {"mail", "email", "e-mail", "contact", "correo", "courriel", "kontakt"},
    "phone": {"phone", "call", "tel", "telephone", "mobile", "fax", "telefon", "teléfono", "téléphone", "anruf"},
    "credential": {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "bearer", "auth"},
}
# Fixed beginnings of access keys and tokens of well-known services.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk-", "xoxb-", "xoxp-", "AIza", "eyJ")
LABELERS = ("pattern", "word list", "context", "digits", "plain text")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean, votes: int, shape: int>>"


def _luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """The places of e-mail addresses, leftmost first."""
    end = 0
    for m in DOMAIN.finditer(text):
        before = text[end : m.start()]
        start = end + len(before.rstrip(LOCAL_PART))
        end = m.start() + 1
        if start < m.start():
            yield start, m.end()
            end = m.end()


def _spelled_addresses(text: str) -> Iterator[tuple[int, int]]:
    """The places of addresses such as ``name (at) host (dot) org``, leftmost first."""
    end = 0
    for m in SPELLED_DOMAIN.finditer(text):
        length = SPELLED_LOCAL_PART.match(text[end : m.start()][::-1]).end()
        edge = WORD_EDGE.search(text, m.start() - length, m.start())
        end = m.start() + 1
        if edge:
            yield edge.start(), m.end()
            end = m.end()


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the strict patterns, leftmost first in each kind."""
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in _addresses(text)]
    if DIGIT.search(text):
        found += [
            (m.start(), 1, m.end()) for m in IP.finditer(text)
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split("."))
        ]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = OTHER_THAN_DIGITS.sub("", m[0])
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [
                (m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(OTHER_THAN_DIGITS.sub("", m[0])) <= 15
            ]
    return sorted(found)


def _votes(kind: str, span: str, before: str) -> tuple[int, int]:
    """The labelers' votes on a candidate as one number in base 3, and its shape."""
    words = re.findall(r"[\w-]+", before.lower())[-3:]
    announced = any(w in CONTEXT[kind] for w in words)
    digits = len(OTHER_THAN_DIGITS.sub("", span))
    classes = bool(re.search("[a-z]", span)) + bool(re.search("[A-Z]", span)) + (digits > 0)
    hexadecimal = re.fullmatch("[0-9a-f]+|[0-9A-F]+", span) is not None
    if kind == "credential":
        pattern = 1 if hexadecimal or re.fullmatch("[A-Z0-9]{20}", span) else -1 if re.search("[-/_]", span) else 0
        listed = 1 if span.startswith(KEY_STARTS) else 0
        numbers = 1 if digits >= 3 else -1
        plain = -1 if re.search(r"[a-z]{7,}|[A-Z][a-z]{4,}", span) else 0
    elif kind == "phone":
        pattern = 1 if re.fullmatch(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}", span) else -1
        listed = -1 if span.lstrip("(")[0] in "01" else 0  # no area code starts so
        numbers, plain = (1 if digits == 10 else -1), 0
    else:
        pattern, listed = 1, 1 if re.search(r"(com|org|net|edu|info|de|fr|es|io)$", span, re.I) else 0
        numbers, plain = 0, 0
    votes = (pattern, listed, 1 if announced else 0, numbers, plain)
    shape = (((WIDER_KINDS.index(kind) * 2 + announced) * 4 + min(3, len(span) // 12)) * 4 + min(3, classes)) * 2 + hexadecimal
    return sum((v + 1) * 3**i for i, v in enumerate(votes)), shape


WIDER_KINDS = ["email", *(kind for kind, _ in WIDER)]


def _candidates(text: str) -> list[dict]:
    strict = strict_spans(text)
    found = [(start, kind, end, True, 0, 0) for start, kind, end in strict]
    wider = [("email", *place) for place in _spelled_addresses(text)]
    if DIGIT.search(text):
        wider += [(name, *m.span()) for name, pattern in WIDER for m in pattern.finditer(text)]
    starts, ends = [s[0] for s in strict], [0, *accumulate((s[2] for s in strict), max)]
    for name, start, end in wider:
        if ends[bisect_left(starts, end)] <= start:  # no strict span overlaps
            votes, shape = _votes(name, text[start:end], text[max(0, start - 40) : start])
            found.append((start, KINDS.index(name), end, False, votes, shape))
    names = ("kind", "start", "end", "strict", "votes", "shape")
    return [dict(zip(names, (KINDS[k], s, e, strict, v, f))) for s, k, e, strict, v, f in sorted(found)]


def labeler_reliability(votes: np.ndarray, seen: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns, without true labels.

    ``votes`` has a row for each pattern with -1, 0 or 1 from each labeler, and
    ``seen`` counts it.  Returns the belief that a pattern is personal, and the
    probability of each vote by class and labeler.
    """
    belief = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        table = np.empty((2, votes.shape[1], 3))
        share = np.empty(2)
        for c, weight in enumerate((seen * (1 - belief), seen * belief)):
            share[c] = weight.sum() + 1
            for v in (-1, 0, 1):
                # A labeler is taken to lean the right way until the counts say otherwise.
                lean = 4 if v == (1 if c else -1) else 1
                table[c, :, v + 1] = (weight[:, None] * (votes == v)).sum(axis=0) + lean
        table /= table.sum(axis=2, keepdims=True)
        chance = np.log(share) + np.stack(
            [np.log(table[c, np.arange(votes.shape[1]), votes + 1]).sum(axis=1) for c in (0, 1)], axis=1
        )
        now = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -50, 50)))
        if np.abs(now - belief).max() < 1e-9:
            break
        belief = now
    return belief, table


def _accepted(counts: pd.DataFrame, least: float) -> list[int]:
    """The pairs of votes and shape, as one number, that the span classifier takes for personal."""
    if counts.empty:
        return []
    digits = counts["votes"].to_numpy()[:, None] // 3 ** np.arange(len(LABELERS)) % 3 - 1
    seen, shape = counts["count"].to_numpy(float), counts["shape"].to_numpy()
    belief, _ = labeler_reliability(digits, seen)
    # Logistic regression on parts of the shape and the votes, fitted to the beliefs.
    parts = [shape // 64, shape // 32 % 2, shape // 8 % 4, shape // 2 % 4, shape % 2]
    columns = [np.ones(len(shape)), *digits.T.astype(float)]
    columns += [(part == value).astype(float) for part in parts for value in np.unique(part)]
    x = np.stack(columns, axis=1)
    weights, scale = np.zeros(x.shape[1]), seen / seen.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (scale * (belief - p)) - 1e-4 * weights
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    chosen = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) >= least
    return (counts["votes"] * 1000 + counts["shape"])[chosen].tolist()


SPAN_TYPE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
    ("strict", pa.bool_()), ("votes", pa.int32()), ("shape", pa.int32()),
]))


def _proposed(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The named columns and all candidate spans of each row, with their votes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_candidates(text.as_py() or "") for text in batch.column(len(columns))]
            yield pa.record_batch([*batch.columns[:-1], pa.array(spans, SPAN_TYPE)], names=[*columns, "spans"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), f"spans {SPANS}"])
    return docs.select(*columns, "text").mapInArrow(find, schema)


def _learned(proposed: DataFrame, least: float) -> list[int]:
    # At most 3^5 vote patterns times the number of shapes, whatever the number of spans.
    counts = proposed.select(F.explode("spans").alias("s")).filter("not s.strict").groupBy("s.votes", "s.shape").count()
    return _accepted(counts.toPandas(), least)


def find_personal_data(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), least: float = 0.9) -> DataFrame:
    """The personal data of every row: the named ``columns`` and ``spans``.

    ``docs`` needs ``text`` and the columns.  ``spans`` is sorted by start and
    holds ``kind``, ``start`` and ``end`` (in code points, end exclusive) and
    ``strict``, true for matches of the strict patterns.  ``least`` is the
    belief that any other span needs.  Null and empty texts have no spans;
    equal texts have equal spans.
    """
    found = Scratch(docs.sparkSession, "personal-data").keep(_proposed(docs, columns))
    accepted = F.array(*map(F.lit, _learned(found, least))).cast("array<int>")
    return found.withColumn("spans", F.transform(
        F.filter("spans", lambda s: s["strict"] | F.array_contains(accepted, s["votes"] * 1000 + s["shape"])),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")),
    ))


def span_report(found: DataFrame) -> DataFrame:
    """Counts of strict spans by kind, their checksum, and all spans as text."""

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *map(number, KINDS[:4]),
        F.sha2(joined(strict), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def _masked(text: str, accepted: frozenset[int]) -> str:
    parts, at = [], 0
    for s in _candidates(text):
        if s["end"] > at and (s["strict"] or s["votes"] * 1000 + s["shape"] in accepted):
            if s["start"] >= at:
                parts += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
            at = s["end"]
    return "".join([*parts, text[at:]])


def mask(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans get one mark.  All rows and other columns stay as they are,
    and so do null texts and texts without personal data.
    """
    accepted = frozenset(_learned(_proposed(docs, ()), least))
    place = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_masked(text, accepted) if text else text for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(replace, docs.schema)
