"""Telling which parts of an input changed since a job last ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``mark``: a checksum of each group's rows, whatever their order.

    Groups are combined before the shuffle, so a hot one costs no more than others.
    """
    nulls = F.concat_ws("", *(F.col(c).isNull().cast("string") for c in rows.columns))
    row = F.xxhash64(*rows.columns, nulls).cast("decimal(38,0)")
    return rows.groupBy(*keys).agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("mark"))


def changed(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that were added, removed or have another mark; nulls count as a value."""
    both = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
    marks = both.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == 0, F.col("mark"))).alias("old"),
        F.max(F.when(F.col("side") == 1, F.col("mark"))).alias("new"),
    )
    return marks.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*keys)
