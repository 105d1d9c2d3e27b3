"""Removal of long passages that repeat across documents.

Passages are found wherever they were pasted, also in the middle of a line.  The
MinHash of a window of neighbouring runs of words is its smallest run; it is the
window's band.  Runs and windows are so short that half of ``least_words``
unchanged words always hold a whole window.  A passage that is 0.8 similar to
its copy has such a stretch, however its words were changed, so each pair of
similar passages has a band in common.

Documents that collide in a band are compared with the first document that
holds it, on their exact shingles: stretches of at least ``least_words`` words
whose Jaccard similarity with that document's text is high enough are repeats.
That document may hold only a part of what two later ones share.  So those that
it leaves with other words near the band meet again over the band together with
each shingle of such words, until no two are left that were not compared.
Shingles that reach into the shared words are left out: a common line is followed
by the same word in many documents that have nothing else in common.  A place that
has found a source looks for no other.  Repeats of repeats are joined into
components, and the first document keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import Scratch
from fundlake.llm.words import mix, shingles, words_of

SHINGLE = 5
COMPARED = (
    "row bigint, source bigint, spans array<struct<start: bigint, end: bigint, at: bigint>>, "
    "bands array<struct<band: bigint, first: bigint, last: bigint>>"
)


def _bands(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The banded MinHash values of all windows of a text's words, and the word where each starts."""
    run = _run_length(least_words)
    window = max(1, least_words // 2 - run + 1)
    if len(hashes) < max(least_words, run + window - 1):
        return hashes[:0], np.empty(0, np.int64)
    runs = shingles(hashes, run)
    lowest = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(axis=1) + np.arange(len(runs) - window + 1)
    bands, first = np.unique(runs[at := np.unique(lowest)], return_index=True)
    return bands, at[first]


def _run_length(least_words: int) -> int:
    return max(SHINGLE, least_words * 3 // 10)


def _shared(words: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles of one text the other holds too, and the word where they start there."""
    own = shingles(words, SHINGLE)
    there, first = np.unique(shingles(other, SHINGLE), return_index=True)
    place = np.minimum(np.searchsorted(there, own), len(there) - 1)
    return there[place] == own, first[place]


def _repeated(shared: np.ndarray, least_words: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches ``(first word, after the last)`` of a text that another holds too."""
    if not shared.any():
        return []
    # Runs of shared shingles; a changed word breaks five of them, so short breaks do not end a stretch.
    edge = np.flatnonzero(np.diff(np.r_[False, shared, False].astype(np.int8))).reshape(-1, 2)
    edge = edge[edge[:, 1] - edge[:, 0] >= SHINGLE]
    found: list[tuple[int, int]] = []
    first, last, held = -1, -1, 0

    def close() -> None:
        # Both copies have about as many shingles, so the shared part s gives Jaccard s / (2 - s).
        part = held / max(1, last - first)
        if last - first + SHINGLE - 1 >= least_words and part / (2 - part) >= similarity:
            found.append((first, last + SHINGLE - 1))

    for a, b in edge.tolist():
        if first >= 0 and a - last <= 2 * SHINGLE and (held + b - a) / (b - first) / (2 - (held + b - a) / (b - first)) >= similarity:
            last, held = b, held + b - a
        else:
            if first >= 0:
                close()
            first, last, held = a, b, b - a
    if first >= 0:
        close()
    return found


def _telling(shared: np.ndarray) -> np.ndarray:
    """The shingles that tell a text apart from another: those that the other lacks, but for
    the ones at the edges of such places, which hold words of both."""
    places = np.flatnonzero(np.diff(np.r_[False, ~shared, False].astype(np.int8))).reshape(-1, 2)
    first, last = places[:, 0], places[:, 1] - 1
    # A single changed word is in the middle of its place.
    edge = np.minimum(SHINGLE - 1, (last - first) // 2)
    first, last = np.where(first > 0, first + edge, 0), np.where(last < len(shared) - 1, last - edge, last)
    size = np.maximum(last - first + 1, 0)
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _further_bands(
    words: np.ndarray, other: np.ndarray, shared: np.ndarray, found: list[tuple[int, int]], source: int, least_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each common band of two texts with each shingle near it that tells them apart.

    Where the band is in a repeated stretch, only the stretch counts as near.  Also
    returns the word where each band starts.
    """
    (bands, at), (known, _) = _bands(words, least_words), _bands(other, least_words)
    common = np.isin(bands, known, assume_unique=True)
    run = _run_length(least_words)
    bands, at, missing = bands[common], at[common], _telling(shared)
    low, high = at + run - least_words, at + least_words - SHINGLE
    for first, last in found:
        inside = (at >= first) & (at + run <= last)
        low[inside], high[inside] = np.maximum(low[inside], first), np.minimum(high[inside], last - SHINGLE)
    begin, end = np.searchsorted(missing, low), np.searchsorted(missing, high, "right")
    size = np.maximum(end - begin, 0)
    near = missing[np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)]
    keys = np.repeat(mix(bands, 5), size) + mix(shingles(words, SHINGLE)[near], 6)
    keys, first = np.unique(mix(keys ^ mix(np.array([source], np.uint64), 7), 8), return_index=True)
    return keys, np.repeat(at, size)[first]


def repeated_passages(docs: DataFrame, scratch: Scratch, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """The passages that an earlier document holds too.

    Returns ``row``, ``source`` (the row of the earlier document), and ``start``,
    ``end`` and ``at``: byte offsets of the passage in the text, and of a place in
    its copy in the earlier one.  ``docs`` needs ``row`` (distinct, bigint) and ``text``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                bands = [_bands(words.hash[own], least_words)[0] for _, own in words.rows()]
                number = np.repeat(rows[words.row0 : words.row0 + len(bands)], [len(b) for b in bands])
                yield pa.record_batch([number, np.concatenate(bands).view(np.int64)], names=["row", "band"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("at", pa.int64())]))
        for batch in batches:
            sources = batch.column(1).to_pylist()
            other = [
                (words.hash[own], words.start[own] - words.text[i])
                for words in words_of(batch.column(3)) for i, (_, own) in enumerate(words.rows())
            ]
            spans, further = [], []
            for words in words_of(batch.column(2)):
                for i, (row, own) in enumerate(words.rows()):
                    start, end = words.start[own] - words.text[i], words.end[own] - words.text[i]
                    there, there_start = other[row]
                    shared, place = _shared(words.hash[own], there)
                    found = _repeated(shared, least_words, similarity)
                    middle = [place[a:b][shared[a:b]] for a, b in found]
                    spans.append([
                        {"start": int(start[a]), "end": int(end[b - 1]), "at": int(there_start[np.sort(m)[len(m) // 2]])}
                        for (a, b), m in zip(found, middle)
                    ])
                    keys, at = _further_bands(words.hash[own], there, shared, found, sources[row], least_words)
                    further.append((keys.view(np.int64), start[at], end[at + _run_length(least_words) - 1]))
            ends = np.cumsum([0, *(len(keys) for keys, _, _ in further)], dtype=np.int32)
            columns = [np.concatenate(c) for c in zip(*further)] or [np.empty(0, np.int64)] * 3
            bands = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["band", "first", "last"]))
            yield pa.record_batch([*batch.columns[:2], pa.array(spans, spans_type), bands], names=["row", "source", "spans", "bands"])

    # Equal texts are one repeat each; only the first of them is searched for others.
    named = docs.select("row", F.md5("text").alias("name")).filter("name is not null")
    equal = scratch.keep(named.join(named.groupBy("name").agg(F.min("row").alias("source")), "name").filter("row > source"))
    copies = docs.select("row", "text").join(equal.select("row", "source"), "row").filter(
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")) >= least_words
    )
    size = F.octet_length("text").cast("bigint")
    whole = copies.select("row", "source", F.lit(0).cast("bigint").alias("start"), size.alias("end"), F.expr("octet_length(text) div 2").alias("at"))
    found = [scratch.keep(whole)]
    docs = docs.select("row", "text").join(equal, "row", "left_anti")
    bands = scratch.keep(docs.mapInArrow(index, "row bigint, band bigint"))
    pairs = scratch.keep(_with_first_holder(bands).select("row", "source").distinct())
    scratch.drop(bands)
    either = pairs.select("row").unionByName(pairs.select(F.col("source").alias("row"))).distinct()
    texts = scratch.keep(docs.join(either, "row", "left_semi"))
    others = texts.select(F.col("row").alias("source"), F.col("text").alias("other"))
    met, further = [pairs], []
    while True:
        # Later rounds compare few pairs, so only the texts of these move.
        compared = scratch.keep(
            pairs.join(texts, "row").join(others.join(pairs.select("source").distinct(), "source", "left_semi"), "source")
            .select("row", "source", "text", "other").mapInArrow(compare, COMPARED)
        )
        found.append(scratch.keep(compared.select("row", "source", F.inline("spans"))))
        further.append(scratch.keep(compared.select("row", F.inline("bands"))))
        scratch.drop(compared)
        # A place that has a source looks for no other, but may be one for later documents.
        known = scratch.together(found).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("known"))
        explained = F.exists("known", lambda span: (span["start"] <= F.col("first")) & (span["end"] >= F.col("last")))
        # Only a band with a new holder can bring documents together that did not meet before.
        fresh = further[0]
        if len(further) > 1:
            fresh = scratch.keep(scratch.together(further).join(further[-1].select("band").distinct(), "band", "left_semi"))
        later = scratch.keep(_with_first_holder(fresh))
        if len(further) > 1:
            scratch.drop(fresh)
        pairs = later.join(known, "row", "left")
        pairs = pairs.filter(~F.coalesce(explained, F.lit(False))).select("row", "source").distinct()
        pairs = scratch.keep(pairs.join(scratch.together(met), ["row", "source"], "left_anti"))
        scratch.drop(later)
        if pairs.isEmpty():
            return scratch.together(found)
        met.append(pairs)


def _with_first_holder(bands: DataFrame) -> DataFrame:
    """The bands that several rows hold, but for those of the first one, with its number as ``source``."""
    # Most bands have one holder, so each row moves once and nothing is combined before.
    holders = Window.partitionBy("band").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bands.withColumn("source", F.first("row").over(holders)).filter("row > source")


def _links(found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect each passage with those removed around its copy in the source.

    ``again`` marks a passage whose copy was removed.  A copy may lie in many
    removed passages, so copies that share one are a group, named after its first,
    and each passage has one link to a group instead of one to every other passage.
    """
    removed = found.select(
        F.col("row").alias("held_by"), F.col("start").alias("place"), "end", "node", F.lit(False).alias("copy")
    )
    copies = found.select(
        F.col("source").alias("held_by"), F.col("at").alias("place"), F.lit(None).cast("bigint").alias("end"), "node",
        F.lit(True).alias("copy"),
    )
    order = ["place", "copy", "node"]
    so_far = Window.partitionBy("held_by").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy("held_by").orderBy(*(F.desc(c) for c in order))
    backwards = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Up to where the passages reach that start at or before a place, and at or before the last copy.
    reached = removed.unionByName(copies).withColumn("reach", F.max("end").over(so_far))
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    reached = reached.withColumn("reach_before", F.last(F.when(F.col("copy"), F.col("reach")), ignorenulls=True).over(before))
    begins = F.col("copy") & ~F.coalesce(F.col("reach_before") > F.col("place"), F.lit(False))
    grouped = reached.withColumn("first", F.last(F.when(begins, F.col("node")), ignorenulls=True).over(so_far))
    following = F.last(F.when(F.col("copy"), F.struct("place", "first")), ignorenulls=True).over(backwards)
    grouped = grouped.withColumn("next", following)
    linked = F.when(F.col("copy"), F.col("reach") > F.col("place")).otherwise(F.col("next.place") < F.col("end"))
    return grouped.filter(linked).select(F.col("node").alias("a"), F.col("next.first").alias("b"), F.col("copy").alias("again"))


def _first_sources(found: DataFrame, scratch: Scratch) -> DataFrame:
    """``found`` with the source of a passage that was itself removed replaced by the first of its component."""
    found = scratch.keep(found.withColumn("node", F.monotonically_increasing_id()))
    links = scratch.keep(_links(found))
    if links.isEmpty():
        return found
    labelled = found.join(connected_components(links.select("a", "b"), scratch), "node", "left")
    lowest = labelled.filter("component is not null").groupBy("component").agg(F.min("source").alias("lowest"))
    repeats = links.filter("again").select(F.col("a").alias("node"), "again")
    return labelled.join(lowest, "component", "left").join(repeats, "node", "left").withColumn(
        "source", F.when(F.col("again"), F.col("lowest")).otherwise(F.col("source"))
    )


def _cut(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without its spans, given in bytes, and the number of bytes removed."""
    raw, kept, at, removed = text.encode(), [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if end > at:
            kept.append(raw[at : max(at, start)])
            removed += end - max(at, start)
            at = end
    kept.append(raw[at:])
    return b" ".join(part.strip(b" ") for part in kept if part.strip(b" ")).decode(), removed


def without_repeats(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage removed but for its first copy.

    ``docs`` needs ``doc_id`` and ``text``; all its columns and rows stay.  Two
    columns follow: ``removed_bytes`` and ``source_ids``, the documents that keep
    the removed passages.  First is the document with the smallest ``doc_id``
    (null before all), and among equal ones the one with the smallest hash of its text.
    A document that is a copy as a whole ends up with an empty text.  Null texts
    stay null; passages that only repeat within one document stay.
    """
    scratch = Scratch(docs.sparkSession, "without-repeats")
    clash = [c for c in docs.columns if c in ("removed_bytes", "source_ids")]
    docs = docs.drop(*clash)
    # Sorted by doc_id, the row numbers say which of two documents comes first.
    ordered = scratch.keep(
        docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    found = _first_sources(repeated_passages(ordered, scratch, least_words, similarity), scratch)
    named = found.join(ordered.select(F.col("row").alias("source"), F.col("doc_id").alias("source_id")), "source")
    spans = named.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.array_sort(F.collect_set("source_id")).alias("source_ids")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                short, size = _cut(text, own)
                texts.append(short)
                removed.append(size)
            yield pa.record_batch(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), batch.column(3)],
                names=["row", "short", "removed_bytes", "source_ids"],
            )

    changed = ordered.select("row", "text").join(spans, "row").select("row", "text", "spans", "source_ids").mapInArrow(
        cut, "row bigint, short string, removed_bytes bigint, source_ids array<bigint>"
    )
    changed = scratch.keep(changed)
    rest = [F.coalesce("short", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return ordered.join(changed, "row", "left").select(
        *rest,
        F.coalesce("removed_bytes", F.lit(0)).alias("removed_bytes"),
        F.coalesce("source_ids", F.expr("cast(array() as array<bigint>)")).alias("source_ids"),
    )
