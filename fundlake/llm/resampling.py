"""Importance resampling of documents towards the texts of a target collection.

Words, pairs and triples of words are hashed into buckets.  A bucket's gain is
the logarithm of how much more often the target holds it than the documents
do; a document weighs the sum of the gains of its features.  Adding a repeatable
random term to each weight and taking the highest sums draws documents without
replacement in proportion to their importance.

Texts are split and counted by Arrow kernels, a few megabytes at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.ordering import with_running_totals
from fundlake.llm.storage import Scratch
from fundlake.llm.words import chunks, utf8

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST = 3  # words in a feature
TABLE_BYTES = 64  # longer words extend a checksum byte by byte


def _crc_steps() -> np.ndarray:
    """For each number of appended bytes, what each byte of a CRC-32 turns into."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0xEDB88320), byte >> 1)
    steps = np.empty((TABLE_BYTES + 2, 4, 256), np.uint32)
    steps[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, len(steps)):
        steps[n] = (steps[n - 1] >> 8) ^ byte[steps[n - 1] & 0xFF]
    return steps


_STEPS = _crc_steps()


class Features(NamedTuple):
    """All features of one length in some texts: ``bucket[which]``, in the text ``row``."""

    row: np.ndarray
    which: np.ndarray
    bucket: np.ndarray  # of each distinct feature


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(codes).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _extended(crc: np.ndarray, word: np.ndarray, words: list[bytes], size: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Checksums of features to which a space and the given words are appended."""
    n = np.minimum(size[word], TABLE_BYTES) + 1
    moved = tail[word]
    for place in range(4):  # a CRC is linear, so its bytes move on independently
        moved = moved ^ _STEPS[n, place, (crc >> np.uint32(8 * place)) & np.uint32(0xFF)]
    for i in np.flatnonzero(size[word] > TABLE_BYTES):
        moved[i] = zlib.crc32(words[word[i]], int(crc[i]))
    return moved


def features(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, list[Features]]]:
    """Ranges of rows with their numbers of words and their features of each length."""
    _, offsets = utf8(column)
    for lo, hi in chunks(offsets, 4 << 20):
        # Taken, not sliced: ascii_lower misreads a large_string slice that starts inside its buffer.
        texts = pc.fill_null(column.cast(pa.large_string()).take(pa.array(range(lo, hi))), "")
        lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=NO_WORD)
        flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
        held = pc.not_equal(flat, "")  # a text that starts or ends between words
        encoded = flat.filter(held).dictionary_encode()
        row, word = row.filter(held).to_numpy().astype(np.int64), encoded.indices.to_numpy().astype(np.int64)
        words = [b" " + w.encode() for w in encoded.dictionary.to_pylist()]
        size = np.fromiter((len(w) - 1 for w in words), np.int64, len(words))
        tail = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        crc = np.fromiter((zlib.crc32(w[1:]) for w in words), np.uint32, len(words))
        found, which = [Features(row, word, crc % buckets)], word
        for n in range(2, LONGEST + 1):
            # A feature goes on with the next word if that belongs to the same text.
            starts = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :]) if len(row) >= n else np.empty(0, np.int64)
            runs = np.full(len(row), -1, np.int64)
            indices, codes = _distinct(which[starts] * (len(words) + 1) + word[starts + n - 1])
            before, last = codes // (len(words) + 1), codes % (len(words) + 1)
            crc = _extended(crc[before], last, words, size, tail)
            runs[starts] = indices
            found.append(Features(row[starts], indices, crc % buckets))
            which = runs
        yield lo, hi, np.bincount(row, minlength=hi - lo), found


def bucket_counts(texts: DataFrame, buckets: int = 10_000) -> DataFrame:
    """How many features of the column ``text`` fall into each bucket: ``(bucket, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in features(batch.column(0), buckets):
                for each in found:
                    times = np.bincount(each.which, minlength=len(each.bucket))
                    np.add.at(total, each.bucket, times)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents.

    One number for each bucket comes to the driver, whatever the size of the tables.
    """
    counts = []
    for texts in (docs, target):
        held = np.zeros(buckets, np.int64)
        for bucket, n in bucket_counts(texts, buckets).collect():
            held[bucket] = n
        counts.append(held.tolist())
    (ours, theirs), (total, target_total) = counts, map(sum, counts)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (target_total + buckets))))
        for s, t in zip(ours, theirs)
    ], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row; all 0 without words."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, n_words, found in features(batch.column(1), len(gains)):
                n, weight = np.zeros(hi - lo, np.int64), np.zeros(hi - lo, np.int64)
                for each in found:
                    n += np.bincount(each.row, minlength=hi - lo)
                    # Sums of whole numbers below 2**53, so exact in doubles.
                    gain = gains[each.bucket][each.which]
                    weight += np.bincount(each.row, gain, minlength=hi - lo).astype(np.int64)
                yield pa.record_batch(
                    [batch.column(0).slice(lo, hi - lo), *map(pa.array, (n_words.astype(np.int64), n, weight))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    return docs.select("doc_id", "text").mapInArrow(add_up, schema)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = 10_000
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, the likelier the more they resemble ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of
    ``docs``; ``rank`` counts the drawn ones from 1, by falling score, and is
    null for the others.  Null and empty texts have no features and weigh 0.
    The random term depends on the seed and ``doc_id`` alone, so rows with the
    same id share it; ties go to the smaller id.  Other columns are ignored.
    An empty ``target`` favours what is rare in the documents.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(draw)))
    weighed = weigh(docs, bucket_gains(docs, target, buckets)).withColumn("score", F.col("weight") + noise)
    order = [F.col("n_words") < least_words, F.desc("score"), F.col("doc_id")]
    placed = scratch.keep(with_running_totals(weighed, order, {"place": F.lit(1)}, scratch))
    eligible = placed.agg(F.count_if(F.col("n_words") >= least_words)).first()[0]
    rank = F.when(F.col("place") < percent * eligible // 100, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def drawn(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents that :func:`resample` draws, whole; ids should be unique."""
    chosen = resample(docs, target, **options).filter("rank is not null").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(docs.columns)
