"""Exact Jaccard join of whole documents on their word shingles.

A grouped prefix join.  All shingles are put in one order, common ones last.
Two documents that are similar enough must then share one of the first few
shingles of both (the prefix), so only documents that meet there are compared.
Documents with equal prefixes and sizes form one group and meet as one.

Links are only needed as far as they connect documents, so a bucket of groups
never turns into all of its pairs:

1. every group in a bucket is compared with the bucket's leader, the group
   with the fewest rarer shingles;
2. groups that did not end in their leader's component are compared with the
   rest of the bucket, so no link between components is lost.

Which shingles count as common only changes how much is compared, never the
result.  A candidate is first ruled out on small sketches of both shingle sets,
which bound from below how many shingles the sets do not share; the others are
verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import Scratch
from fundlake.llm.words import mix, shingles, words_of

COUNTED_AT_ONCE = 4_000_000
SIGNATURE = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint,"
    " prefix_a bigint, prefix_b bigint, prefix array<bigint>, sketch binary"
)


def _shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row."""
    for words in words_of(column):
        for _, own in words.rows():
            yield np.unique(shingles(words.hash[own], k))


def _sketch(own: np.ndarray) -> bytes:
    """For each remainder of the shingles, whether an odd number of them has it."""
    width = 1 << max(6, (2 * len(own)).bit_length())
    seen = np.bincount((own & np.uint64(width - 1)).view(np.int64), minlength=width)
    return np.packbits(seen.astype(np.uint8) & 1).tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """A lower bound for the number of shingles that only one of two sets holds."""
    if len(x) > len(y):
        x, y = y, x
    wide, narrow = int.from_bytes(y), int.from_bytes(x)
    bits = 8 * len(y)
    while bits > 8 * len(x):
        bits //= 2
        wide = (wide >> bits) ^ (wide & ((1 << bits) - 1))
    return (wide ^ narrow).bit_count()


def _common_shingles(docs: DataFrame, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in at least about ``share`` of all documents, and a coarse rank.

    There are at most (mean size of a set) / ``share`` * 2 of them, whatever the
    number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, 0

        def flush() -> pa.RecordBatch:
            values, seen = np.unique(np.concatenate(held), return_counts=True)
            often = seen >= max(4, rows * share)
            return pa.record_batch([values[often].view(np.int64), seen[often]], names=["shingle", "seen"])

        for batch in batches:
            for own in _shingle_sets(batch.column(0), k):
                held.append(own)
                size, rows = size + len(own), rows + 1
                if size >= COUNTED_AT_ONCE:
                    yield flush()
                    held, size, rows = [], 0, 0
        if held:
            yield flush()

    least = max(4, docs.count() * share / 2)
    common = (
        docs.select("text").mapInArrow(count, "shingle bigint, seen bigint")
        .groupBy("shingle").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least)
    ).toArrow()
    values = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(common["seen"].to_numpy()[order]).astype(np.int64)


def _signatures(docs: DataFrame, k: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, rank = shared.value

        def ordered(own: np.ndarray) -> np.ndarray:
            if not len(values):
                return own
            at = np.minimum(np.searchsorted(values, own), len(values) - 1)
            often = values[at] == own
            return np.concatenate([own[~often], own[often][np.argsort(rank[at[often]], kind="stable")]])

        for batch in batches:
            numbers, prefixes, sketches = [], [], []
            for own in _shingle_sets(batch.column(2), k):
                n = len(own)
                prefix = ordered(own)[: n - -(-percent * n // 100) + 1] if n else own
                prefixes.append(prefix.view(np.int64))
                sketches.append(_sketch(own))
                numbers.append([n, *(mix(x, salt).sum(dtype=np.uint64) for x in (own, prefix) for salt in (3, 4))])
            numbers = np.array(numbers, np.uint64).reshape(-1, 5).view(np.int64)
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
            yield pa.record_batch(
                [
                    batch.column(0), batch.column(1), *(pa.array(c) for c in numbers.T),
                    pa.ListArray.from_arrays(ends, flat), pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "prefix_a", "prefix_b", "prefix", "sketch"],
            )

    return docs.select("doc_id", "text_hash", "text").mapInArrow(sign, SIGNATURE).withColumn("node", F.monotonically_increasing_id())


def _verified(
    pairs: DataFrame, signed: DataFrame, docs: DataFrame, k: int, percent: int, scratch: Scratch
) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose texts are similar enough."""

    def of_both(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(nodes.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in nodes.columns)), side)
        return pairs

    def may_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                (100 + percent) * _least_difference(x, y) <= (100 - percent) * size
                for size, x, y in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                for x, y in zip(_shingle_sets(batch.column(2), k), _shingle_sets(batch.column(3), k))
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sketched = of_both(pairs, signed.select("node", "n_shingles", "sketch"))
    sketched = sketched.select("a", "b", F.expr("n_shingles_a + n_shingles_b"), "sketch_a", "sketch_b")
    close = scratch.keep(sketched.mapInArrow(may_pass, "a bigint, b bigint"))
    # Written first, so that Spark knows its size when it plans the join with the texts.
    ends = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = scratch.keep(signed.select("node", "doc_id", "text_hash").join(ends, "node", "left_semi"))
    texts = scratch.keep(docs.alias("d").join(
        needed.alias("n"), F.expr("d.text_hash = n.text_hash and d.doc_id <=> n.doc_id")
    ).select("n.node", "d.text"))
    links = scratch.keep(
        of_both(close, texts).select("a", "b", "text_a", "text_b").mapInArrow(passes, "a bigint, b bigint")
    )
    for table in (texts, needed, close):
        scratch.drop(table)
    return links


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, common_share: float = 1 / 2000) -> DataFrame:
    """Each row of ``docs`` with the component of similar documents it belongs to.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    A document's set holds its distinct runs of ``words`` words; a shorter text
    is one run.  Two documents link when 100 * |intersection| >= ``percent`` *
    |union|.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links.

    Null and wordless texts have no shingles and are their own component.  Rows
    that repeat a ``doc_id`` are compared and returned one by one.  Rows without
    a ``doc_id`` take part; their component is null if no member has one.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = scratch.keep(_signatures(docs, words, percent, _common_shingles(docs, words, common_share)))

    # Equal sets are one node, equal prefixes and sizes one group of nodes.
    sets = signed.filter("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min(F.struct("node", "prefix_a", "prefix_b")).alias("first")
    ).select("n_shingles", "set_a", "set_b", "first.*")
    sets = scratch.keep(sets)
    groups = sets.groupBy("n_shingles", "prefix_a", "prefix_b").agg(
        F.min("node").alias("head")
    )
    members = scratch.keep(
        sets.join(groups, ["n_shingles", "prefix_a", "prefix_b"]).select("node", "head")
    )
    heads = members.filter("node = head").select("node")
    prefixes = scratch.keep(
        signed.join(heads, "node", "left_semi").select(F.col("node").alias("head"), F.col("n_shingles").alias("size"), "prefix")
    )
    # Most prefix shingles are in one group only and lead nowhere.
    repeated = scratch.keep(
        prefixes.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    postings = scratch.keep(
        prefixes.select("head", "size", F.posexplode("prefix").alias("at", "shingle")).join(repeated, "shingle", "left_semi")
    )
    leaders = postings.groupBy("shingle").agg(F.min(F.struct("at", "head", "size")).alias("leader"))
    buckets = scratch.keep(postings.join(leaders, "shingle"))
    scratch.drop(postings)

    def may_link(at: str, size: str, other_at: str, other_size: str) -> str:
        return f"least({size} - {at}, {other_size} - {other_at}) * {100 + percent} >= {percent} * ({size} + {other_size})"

    starred = buckets.filter("head <> leader.head").filter(may_link("at", "size", "leader.at", "leader.size"))
    starred = starred.select(F.col("leader.head").alias("a"), "head").distinct()
    pairs = starred.join(members.select("head", F.col("node").alias("b")), "head").select("a", "b")
    inside = members.filter("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b"))
    links = _verified(pairs.unionByName(inside), signed, docs, words, percent, scratch)

    # What the leaders left apart: groups outside their leader's component against the whole bucket.
    labels = connected_components(links, scratch)
    labelled = members.join(labels, "node", "left").select("node", "head", F.coalesce("component", "node").alias("label"))
    labelled = scratch.keep(labelled)
    spans = labelled.groupBy("head").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    spans = scratch.keep(spans)
    # With each shingle go the few before it in its prefix.
    before = F.expr("slice(prefix, greatest(at - 3, 1), least(at, 4))").alias("before")
    known = buckets.join(spans.join(prefixes.select("head", "prefix"), "head"), "head").select(
        *buckets.columns, "low", "high", before
    ).join(
        spans.select(F.col("head").alias("lead"), F.col("low").alias("lead_low"), F.col("high").alias("lead_high")),
        F.col("leader.head") == F.col("lead"),
    ).select("shingle", "head", "at", "before", "size", "low", "high", "lead_low", "lead_high")
    known = scratch.keep(known)
    apart = known.filter("low <> lead_low or high <> lead_high or low <> high")
    # Groups that share one of the shingles just before this one have met there already.
    meeting = apart.alias("x").join(known.alias("y"), F.expr(
        "x.shingle = y.shingle and x.head <> y.head and not arrays_overlap(x.before, y.before) and (x.low <> y.low or x.high <> y.high or x.low <> x.high) and "
        + may_link("x.at", "x.size", "y.at", "y.size")
    )).select(F.least("x.head", "y.head").alias("g"), F.greatest("x.head", "y.head").alias("h")).distinct()
    mixed = spans.filter("low <> high").select(F.col("head").alias("g"), F.col("head").alias("h"))
    left = labelled.select(F.col("head").alias("g"), F.col("node").alias("a"), F.col("label").alias("label_a"))
    right = labelled.select(F.col("head").alias("h"), F.col("node").alias("b"), F.col("label").alias("label_b"))
    rest = meeting.unionByName(mixed).join(left, "g").join(right, "h").filter("label_a <> label_b").select("a", "b")
    rest = scratch.keep(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.unionByName(_verified(rest, signed, docs, words, percent, scratch))
    for table in (rest, known, spans, labelled, buckets, repeated, prefixes, members):
        scratch.drop(table)

    # Back to rows: over equal sets to every document.
    labels = connected_components(links, scratch)
    named = signed.join(
        sets.select("n_shingles", "set_a", "set_b", F.col("node").alias("first")), ["n_shingles", "set_a", "set_b"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("first", "node").alias("node"))
    named = scratch.keep(named)
    scratch.drop(signed)
    scratch.drop(sets)
    named = named.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("label"))
    lowest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "label").select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one of each component of similar texts.

    All columns stay.  Which row stays for a component is not defined.  Null and
    wordless texts are similar to nothing and stay.
    """
    # Rows are told apart by a number of their own, as doc_id may be null or repeat.
    rows = Scratch(docs.sparkSession, "one-of-each").keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    first = classes.filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)
