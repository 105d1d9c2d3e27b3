"""Fingerprints of whole texts that add up: a homomorphic multiset hash.

A text is a multiset of short paragraphs.  Each paragraph hashes to a wide
vector, and the fingerprint is their sum modulo powers of two.  The sum does
not depend on order, and a paragraph is inserted or deleted by adding or
subtracting its vector.  The vector has 64 one-bit lanes, whose sums tell how
much two texts share, and four 32-bit lanes, which tell texts apart.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch

# A paragraph ends with a full stop or a line; longer ones are cut every 48 characters.
PARAGRAPH = r"[^.\n]{1,48}[.\n]*|[.\n]+"
PAIR = (1 << 32) + 1  # one bit in each half of a 64-bit sum
HALF = (1 << 32) - 1


def with_lanes(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint sums of column ``text`` as array ``name``; null counts as empty.

    First the number of paragraphs, then 32 sums of two one-bit lanes each, then
    four sums of 32-bit lanes.  Arrays of two texts may be added or subtracted
    element by element.
    """

    def total(part: Callable[[Column], Column]) -> Column:
        return F.aggregate("_hashes", F.lit(0).cast("bigint"), lambda a, h: a + part(h))

    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    bits = [total(lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(PAIR)) for k in range(32)]
    wide = [
        total(lambda h, seed=seed, s=s: F.shiftrightunsigned(F.xxhash64(h, F.lit(seed)), s).bitwiseAND(HALF))
        for seed in (1, 2) for s in (0, 32)
    ]
    hashed = rows.withColumn("_hashes", F.transform(paragraphs, lambda p: F.xxhash64(p)))
    return hashed.withColumn(name, F.array(F.size("_hashes").cast("bigint"), *bits, *wide)).drop("_hashes")


def fingerprint(sums: Column) -> Column:
    """The sums modulo 2^64 as one string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(sums, lambda s: F.lpad(F.hex(s), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """About the share of paragraphs two texts have in common, from 0 to 1.

    It is the cosine between the one-bit lanes, each counted as +1 or -1; 1 for
    equal fingerprints.  Null if either is null.
    """

    def signed(sums: Column) -> Column:
        n = F.element_at(sums, 1)
        halves = F.slice(sums, 2, 32)
        return F.concat(
            F.transform(halves, lambda s: (2 * s.bitwiseAND(HALF) - n).cast("double")),
            F.transform(halves, lambda s: (2 * F.shiftrightunsigned(s, 32) - n).cast("double")),
        )

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    x, y = signed(a), signed(b)
    size = F.sqrt(product(x, x) * product(y, y))
    cosine = F.when(size > 0, product(x, y) / size).otherwise(0.0)
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def next_documents(ids: DataFrame, scratch: Scratch) -> DataFrame:
    """``(doc_id, next_id)`` in ascending order, the last one followed by the first.

    ``ids`` has distinct ``doc_id``; ranges of them are ordered side by side.
    """
    ranges = scratch.keep(ids.select("doc_id").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    # One row for each range: a few for any number of documents.
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first"))
    after = F.lead("first").over(Window.orderBy("part"))
    start = F.min("first").over(Window.partitionBy())
    firsts = firsts.select("part", F.coalesce(after, start).alias("following"))
    return ranges.withColumn("inside", inside).join(firsts, "part").select(
        "doc_id", F.coalesce("inside", "following").alias("next_id")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last quarter replaced by as much of the start of the
    next document, in ascending ``doc_id``; after the last comes the first.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count
    as empty.  Of rows that repeat a ``doc_id`` each is returned, and the
    smallest text stands for them as a next document.  Rows without a ``doc_id``
    have no next document: their last quarter is only removed, and
    ``near_next`` is 0.
    """
    scratch = Scratch(docs.sparkSession, "multiset")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.filter("doc_id is not null")
    sizes = named.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n"))
    order = scratch.keep(next_documents(sizes, scratch).join(sizes, "doc_id"))

    # The start of each next document moves to the one before it.
    wanted = order.select(F.col("doc_id").alias("owner"), F.col("next_id").alias("doc_id"), F.expr("n div 4").alias("taken"))
    starts = named.join(wanted, "doc_id").select("owner", F.expr("substring(text, 1, cast(taken as int))").alias("start"))
    starts = starts.groupBy("owner").agg(F.min("start").alias("start"))
    paired = named.join(starts, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "start")
    paired = paired.unionByName(texts.filter("doc_id is null").withColumn("start", F.lit("")))

    edited = paired.withColumn("n_chars", F.char_length("text").cast("bigint")).withColumn(
        "edited", F.expr(
            "concat(substring(text, 1, cast(n_chars - n_chars div 4 as int)), substring(start, 1, cast(n_chars div 4 as int)))"
        )
    )
    summed = with_lanes(with_lanes(edited, "text", "sums"), "edited", "edited_sums").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sums", "edited_sums"
    )
    summed = scratch.keep(summed)
    following = order.join(
        summed.filter("doc_id is not null").groupBy(F.col("doc_id").alias("next_id")).agg(F.min("sums").alias("next_sums")),
        "next_id",
    ).select("doc_id", "next_sums")
    return summed.join(following, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("sums")).alias("fingerprint"),
        fingerprint(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        F.coalesce(likeness(F.col("sums"), F.col("next_sums")), F.lit(0.0)).alias("near_next"),
    )
