"""Shards of documents that lie close together in several dimensions at once.

Each dimension (language, source, size or any other column) is cut into ranges
that hold about equally many rows.  The ranges are coordinates on a Hilbert
curve, which visits neighbouring cells one after the other.  Documents sorted
along the curve and cut into runs of near equal size give shards whose files
each cover a small part of the dimensions, so that a filter on any of them
skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.ordering import with_running_totals
from fundlake.llm.storage import Scratch

DIMENSIONS = ("lang", "source", "size")


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a cell whose coordinates are below ``2 ** bits``.

    The curve runs through the halves of a cube in an order that turns from
    cube to cube.  Undoing these turns from the coarsest bit down leaves a
    Gray code, whose digits then make up the place.
    """
    n = len(coordinates)

    def turn(cell: Column, step: Column) -> Column:
        # The upper half of an axis mirrors the first axis; the lower one swaps the two.
        bit, axis = step["bit"], step["axis"]
        upper = F.get(cell, axis).bitwiseAND(bit) != 0
        swapped = F.get(cell, F.lit(0)).bitwiseXOR(F.get(cell, axis)).bitwiseAND(bit - 1)
        changes = F.when(upper, bit - 1).otherwise(swapped)
        return F.transform(
            cell, lambda x, i: F.when((i == 0) | ((i == axis) & ~upper), x.bitwiseXOR(changes)).otherwise(x)
        )

    def append(state: Column, bit: Column) -> Column:
        index, odd = state["index"], state["odd"]
        digit = F.lit(0).cast("bigint")
        for axis in range(n):
            digit = digit.bitwiseXOR(F.get(state["cell"], F.lit(axis)))
            index = index * 2 + F.getbit(digit, bit).cast("bigint").bitwiseXOR(odd)
        odd = odd.bitwiseXOR(F.getbit(digit, bit).cast("bigint"))
        return F.struct(state["cell"].alias("cell"), index.alias("index"), odd.alias("odd"))

    cell = F.array(*(c.cast("bigint") for c in coordinates))
    turns = [
        F.struct(F.lit(1 << bit).cast("bigint").alias("bit"), F.lit(axis).alias("axis"))
        for bit in range(bits - 1, 0, -1) for axis in range(n)
    ]
    if turns:
        cell = F.aggregate(F.array(*turns), cell, turn)
    zero = F.lit(0).cast("bigint")
    start = F.struct(cell.alias("cell"), zero.alias("index"), zero.alias("odd"))
    return F.aggregate(F.array(*map(F.lit, range(bits - 1, -1, -1))), start, append, lambda state: state["index"])


def _sortable(df: DataFrame, column: str) -> list[Column]:
    """A column as a text and a number, one of them null, which sort as the column does."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return [F.col(column).alias("word"), F.lit(None).cast("double").alias("number")]
    value = F.col(column)
    if isinstance(df.schema[column].dataType, T.DateType):
        value = value.cast("timestamp")
    return [F.lit(None).cast("string").alias("word"), value.cast("double").alias("number")]


def range_starts(facts: DataFrame, dimensions: tuple[str, ...], ranges: int, scratch: Scratch) -> dict[str, list]:
    """For each dimension, the smallest value and the number (from 1) of ranges with near equal row counts.

    Equal values share a range, so the ranges that a hot value fills up are left out after its first.
    """
    counts = None
    for name in dimensions:
        values = facts.filter(F.col(name).isNotNull()).groupBy(name).count()
        values = values.select(F.lit(name).alias("dimension"), *_sortable(values, name), "count")
        counts = values if counts is None else counts.unionByName(values)
    order = [F.col("dimension"), F.col("number"), F.col("word")]
    placed = scratch.keep(with_running_totals(counts, order, {"earlier": F.col("count")}, scratch))
    sizes = placed.groupBy("dimension").agg(F.min("earlier").alias("first"), F.sum("count").alias("total"))
    part = F.floor((F.col("earlier") - F.col("first")) * ranges / F.col("total"))
    starts = placed.join(F.broadcast(sizes), "dimension").groupBy("dimension", part.alias("part")).agg(
        F.min("word").alias("word"), F.min("number").alias("number")
    )
    found: dict[str, list] = {name: [] for name in dimensions}
    # At most ``ranges`` small rows for each dimension.
    for row in starts.orderBy("dimension", "part").collect():
        value = row["number"] if row["word"] is None else row["word"]
        found[row["dimension"]].append((value, int(row["part"]) + 1))
    return found


def _coordinate(df: DataFrame, name: str, starts: list) -> Column:
    """The number of the range that holds the value; 0 for null."""
    word, number = _sortable(df, name)
    value = word if isinstance(df.schema[name].dataType, T.StringType) else number
    held = F.lit(0)
    for start, part in starts:
        held = F.when(value >= F.lit(start), part).otherwise(held)
    return held


def assign_shards(
    docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = 4
) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it, along a Hilbert curve.

    Returns ``(doc_id, size, text_crc32, curve, shard, slot)``.  ``size`` is the
    text's bytes and 1 for the row; it may serve as a dimension, as may any
    column of text, numbers or dates.  A row goes to the shard that its middle
    byte falls into, so shards differ by less than the largest row.  Within a
    cell of the curve, equal texts lie side by side; ties go by ``doc_id``.

    A null text counts as empty.  Null values of a dimension come before all
    others.  Repeated rows each get a place.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        *(name for name in dimensions if name != "size"),
    )
    facts = scratch.keep(facts)
    starts = range_starts(facts, dimensions, (1 << bits) - 1, scratch)
    cell = [_coordinate(facts, name, starts[name]) for name in dimensions]
    placed = facts.select("doc_id", "size", "text_crc32", hilbert_index(cell, bits).alias("curve"))
    order = [F.col("curve"), F.col("text_crc32"), F.col("doc_id")]
    placed = with_running_totals(placed, order, {"bytes": F.col("size"), "rows": F.lit(1)}, scratch)
    placed = scratch.keep(placed)
    total = placed.agg(F.sum("size")).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"{shards} * (2 * bytes + size) div {2 * total}").cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows").alias("first"))  # one row for each shard
    placed = placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("rows") - F.col("first"))
    return placed.select("doc_id", "size", "text_crc32", "curve", "shard", "slot")


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the documents, whole, below ``path``: a folder for each shard, its files sorted along the curve.

    ``doc_id`` must tell the rows apart.  Other columns may have any name but
    ``shard``.
    """
    places = assign_shards(docs, **options).select(
        F.col("doc_id").alias("placed_id"), "shard", F.col("slot").alias("place_in_shard")
    )
    rows = docs.join(places, F.col("doc_id") == F.col("placed_id")).drop("placed_id")
    rows = rows.repartitionByRange("shard", "place_in_shard").sortWithinPartitions("shard", "place_in_shard")
    rows.drop("place_in_shard").write.partitionBy("shard").parquet(path)
