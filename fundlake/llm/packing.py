"""Best-fit packing of tokenised documents into sequences of one length.

The packing is planned over the histogram of piece lengths, which has one row
for each possible length however many documents there are.  The plan says, for
ranges of equal pieces, which sequences they go to and where.  Documents then
take their places by joining on their rank within their length.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
TEXTS_AT_ONCE = 64

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}  # the vocabulary's only special token
_WORDS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class ByteTokenizer:
    """Token ids of texts under a byte-level vocabulary, given as a file of ranks.

    No token spans a word and the white space after it, so words are encoded
    once and remembered, up to ``remembered`` of them at a time.  A text of
    ``special`` becomes its id wherever it occurs.
    """

    def __init__(self, rank_file: str, special: dict[str, int] = SPECIAL, remembered: int = 200_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        encode, packed = self.encoding.encode_ordinary, []
        for text in texts:
            if any(token in text for token in self.special):
                packed.append(array("I", self.encoding.encode(text, allowed_special="all")).tobytes())
                continue
            # Cutting is safe at ASCII white space only where no other white space can adjoin it.
            words = [text] if _OTHER_SPACE.search(text) else _WORDS.findall(text)
            if len(words) == 1:
                packed.append(array("I", encode(text)).tobytes())
                continue
            known = self.known
            for word in set(words).difference(known):
                known[word] = array("I", encode(word)).tobytes()
            packed.append(b"".join(map(known.__getitem__, words)))
            if len(known) > self.remembered:
                self.known = {}
        return packed


@cache
def _tokenizer(rank_file: str) -> ByteTokenizer:
    return ByteTokenizer(rank_file)


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of each row's token ids, ``end_id`` added: one, or several of
    ``capacity`` tokens after a first one that may be shorter.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [x or "" for x in part.column(1).to_pylist()]
                rows = []
                for doc_id, packed in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids = np.append(np.frombuffer(packed, "<u4"), np.uint32(end_id))
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
                columns = zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch({name: pa.array(c, t) for (name, c), t in zip(columns, types)})
        tokenizer.known = {}  # the worker may go on with another job

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in
    the fullest sequence that still has room.

    Returns ``(length, first_rank, last_rank, first_sequence, offset)``: the
    pieces of that length with these ranks go to as many sequences in a row,
    each at the same offset.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of (first sequence, number)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, capacity + 1) if free[r]), None)
            if room is None:
                room, new = capacity, max(1, left // (capacity // length))
                free[room].append((opened, new))
                opened += new
            first, number = free[room].pop()
            placed = min(number, left)
            if placed < number:
                free[room].append((first + placed, number - placed))
            free[room - length].append((first, placed))
            plan.append((length, rank, rank + placed - 1, first, capacity - room))
            left, rank = left - placed, rank + placed
    return plan


def pack(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most
    ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, the place in the sequence; sequences have no
    gaps.  A null text counts as empty and holds ``end_id`` only.  Equal rows
    are packed one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "pack")
    pieces = scratch.keep(
        token_pieces(docs, rank_file, capacity, end_id).withColumn("row", F.monotonically_increasing_id())
    )
    full = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("bigint")}
    )

    # Ranks within a length are counted within blocks of rows, so no length has to fit one task.
    short = pieces.filter(F.col("length") < capacity).withColumn("block", F.shiftright("row", 33))
    blocks = short.groupBy("length", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    ranked = short.withColumn("number", F.row_number().over(Window.partitionBy("length", "block").orderBy("row")))
    ranked = ranked.join(blocks, ["length", "block"]).withColumn("rank", F.col("before") + F.col("number") - 1)

    counts = {r["length"]: r["count"] for r in short.groupBy("length").count().collect()}  # below capacity rows
    plan = best_fit_plan(counts, capacity)
    plan = spark.createDataFrame(
        plan, "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, offset bigint"
    )
    # The plan's size depends on the number of lengths alone, so it may be broadcast.
    placed = ranked.join(F.broadcast(plan), "length").filter("rank between first_rank and last_rank")
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + rank - first_rank"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(columns).unionByName(full.select(columns))
