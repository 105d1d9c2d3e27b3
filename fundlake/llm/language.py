"""Language of whole texts, and of the parts of mixed ones.

A word's script leaves only the languages that are written in it.  Each word
then has a log-probability under every language, from runs of three bytes, and
a Viterbi pass with a penalty for every change of language labels the words.
The label that covers most of a text is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import chunks, utf8, words_of

FEATURES = 1 << 16
UNKNOWN = "und"
RESULT = (
    "doc_id bigint, lang_pred string, score double,"
    " spans array<struct<first_word: int, last_word: int, lang: string>>"
)

# Scripts by the leading byte of a UTF-8 sequence; 0 is not a letter of its own script.
_SCRIPT = np.zeros(256, np.int8)
for _number, _lead_bytes in enumerate(
    (
        [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],  # Latin
        [0xCD, 0xCE, 0xCF],  # Greek
        [*range(0xD0, 0xD5)],  # Cyrillic, Armenian
        [0xD6, 0xD7],  # Hebrew
        [*range(0xD8, 0xE0)],  # Arabic and its neighbours
        [0xE0, 0xE1],  # scripts of South and South-East Asia, Georgian, Ethiopic
        [0xE3],  # kana
        [*range(0xE4, 0xEA)],  # Han
        [*range(0xEA, 0xEE)],  # Hangul
    ),
    1,
):
    _SCRIPT[_lead_bytes] = _number
SCRIPTS = int(_SCRIPT.max()) + 1


@dataclass
class LanguageModel:
    """Log-probabilities of byte runs, and the scripts in use, by language."""

    languages: list[str]
    weights: np.ndarray  # (languages, FEATURES), float32
    scripts: np.ndarray  # (SCRIPTS, languages), 0 where a language uses a script, else a penalty


def _features(data: np.ndarray) -> np.ndarray:
    """The run of three bytes around each byte, A-Z in lower case, hashed."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    low = np.concatenate([[32], low, [32]]).astype(np.uint32)
    return ((low[:-2] * 0x9E3779B1 + low[1:-1] * 0x85EBCA6B + low[2:] * 0xC2B2AE35) >> 16).astype(np.int32)


def train(docs: DataFrame, sample: int = 20_000) -> LanguageModel:
    """Learn from rows of ``docs`` with ``text`` and ``lang``.

    At most about ``sample`` rows are used, spread over all rows by a hash of
    their text; rows with a null in either column are left out.
    """
    known = docs.select("text", "lang").dropna()
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for words in words_of(batch.column(0)):
                found = _features(words.data)
                for i, (row, _) in enumerate(words.rows()):
                    part = slice(words.text[i], words.text[i + 1])
                    total = seen.setdefault(languages[row], np.zeros(FEATURES + SCRIPTS, np.int64))
                    total[:FEATURES] += np.bincount(found[part], minlength=FEATURES)
                    total[FEATURES:] += np.bincount(_SCRIPT[words.data[part]], minlength=SCRIPTS)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), at, total[at]], names=["lang", "at", "seen"])

    # One row for each language and hashed feature: bounded whatever the number of documents.
    counts = drawn.mapInArrow(count, "lang string, at bigint, seen bigint").groupBy("lang", "at").agg(
        F.sum("seen").alias("seen")
    ).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), FEATURES + SCRIPTS))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}), counts["at"]] = counts["seen"]
    runs, letters = table[:, :FEATURES] + 0.5, table[:, FEATURES:]
    letters[:, 0] = letters.sum(axis=1)
    used = letters >= 0.001 * letters[:, :1]
    used |= ~used.any(axis=0)  # a script that no language uses rules none out
    weights = np.log(runs / runs.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, weights, np.where(used.T, 0, -1e4).astype(np.float32))


def _viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, for all texts side by side.

    ``first`` holds the number of each text's first word.  A text's word t is
    decoded together with word t of all others that are at least as long.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    n = scores.shape[1]
    came = np.empty(scores.shape, np.int16)
    label = np.empty(len(scores), np.int16)
    stay = np.arange(n, dtype=np.int16)
    last = np.zeros((len(length), n), np.float32)
    for t, m in enumerate(active):
        own = last[:m]
        best = own.argmax(axis=1)
        jump = own[np.arange(m), best][:, None] - penalty
        came[start[:m] + t] = np.where(own >= jump, stay, best[:, None])
        last[:m] = np.maximum(own, jump) + scores[start[:m] + t]
    state = last.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = start[:m] + t
        label[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return label


def _label(column: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    """Language, score and spans of each row of a column."""
    n, rows = len(model.languages), len(column)
    scores, sizes, first, lettered = [], [], [np.zeros(1, np.int64)], np.zeros(rows, bool)
    total = 0
    for words in words_of(column):
        edges = np.stack([words.start, words.end], axis=1).ravel()
        script = np.zeros(len(words.start), np.int8)
        own = np.zeros((len(words.start), n), np.float32)
        if len(edges):
            inside = edges[:-1] if edges[-1] == len(words.data) else edges
            found, kind = _features(words.data), _SCRIPT[words.data]
            script = np.maximum.reduceat(kind, inside)[::2]
            for i in range(n):
                own[:, i] = np.add.reduceat(model.weights[i][found], inside)[::2]
            own += model.scripts[script]
        scores.append(own)
        sizes.append(np.where(script > 0, words.end - words.start, 0))
        first.append(words.first[1:] + total)
        latin = np.r_[0, np.cumsum((words.data | 0x20) - ord("a") < 26)][words.text]
        lettered[words.row0 : words.row0 + len(latin) - 1] = np.diff(latin) > 0
        total += len(words.start)
    first = np.concatenate(first)
    scores, sizes = (np.concatenate(scores), np.concatenate(sizes)) if scores else (np.zeros((0, n), np.float32), np.zeros(0, int))
    # Without an ASCII letter there may be others, or only signs such as a multiplication sign.
    unsure = [i for i in np.flatnonzero(~lettered) if column[i].is_valid]
    for i in unsure:
        lettered[i] = any(map(str.isalpha, column[i].as_py()))
    labels = _viterbi(scores, first, penalty)

    text = np.repeat(np.arange(rows), np.diff(first))
    cover = np.bincount(text * n + labels, weights=sizes + 1e-9, minlength=rows * n).reshape(rows, n)
    whole = np.stack([np.bincount(text, weights=scores[:, i], minlength=rows) for i in range(n)], axis=1)
    chosen = cover.argmax(axis=1)
    share = cover.max(axis=1) / np.maximum(cover.sum(axis=1), 1e-9)
    belief = 1 / np.exp(np.minimum(whole - whole[np.arange(rows), chosen][:, None], 50)).sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    predicted = np.where(lettered, chosen, n)

    edge = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])][: len(text)])
    place = np.arange(len(text)) - first[text]
    ends = np.r_[edge[1:], len(text)][: len(edge)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(place[edge], pa.int32()), pa.array(place[ends], pa.int32()), pa.array(names[labels[edge]], pa.string())],
        names=["first_word", "last_word", "lang"],
    )
    bounds = pa.array(np.searchsorted(edge, first), pa.int32())
    return [
        pa.array(names[predicted], pa.string()),
        pa.array(np.where(lettered, np.clip(share * np.maximum(belief, 1 / n), 0, 1), 0.0)),
        pa.ListArray.from_arrays(bounds, spans),
    ]


def _parts(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts with little text in column ``place``, so that few scores are held at once."""
    for batch in batches:
        for lo, hi in chunks(utf8(batch.column(place))[1]):
            yield batch.slice(lo, hi - lo)


def identify(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``spans`` of each row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``spans`` names the language of each stretch of words, counted from 0.
    Null texts and texts without a letter, and every text if no language was
    learned, give ``und`` with score 0.  Equal texts get equal results.
    """
    if not model.languages:
        return docs.select("doc_id").selectExpr(
            "doc_id", f"'{UNKNOWN}' lang_pred", "0D score",
            "cast(array() as array<struct<first_word: int, last_word: int, lang: string>>) spans",
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 1):
            columns = [part.column(0), *_label(part.column(1), shared.value, switch_penalty)]
            yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(label, RESULT)


def with_known_language(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model, with all columns.

    Null texts, texts without a letter, and all texts if no language was
    learned, go.
    """
    if not model.languages:
        return docs.limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, place):
            predicted = _label(part.column(place), shared.value, switch_penalty)[0]
            yield part.filter(pc.not_equal(predicted, UNKNOWN))

    return docs.mapInArrow(known, docs.schema)


def held_out(id_column: str, folds: int, fold: int):
    """Whether a row belongs to the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
