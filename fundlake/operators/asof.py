"""Backward as-of join: each left row with the last right row at or before it.

Spark has no as-of join, and an inequality join would pair every left row with
the whole history before it.  Instead both sides are stacked and sorted once
per group: a running ``last(..., ignorenulls)`` over the sorted rows carries
the latest right row forward to each left key.  Left keys are made distinct
first, so a window partition holds at most one left row and one right row per
key value, however many left rows share a key; the many-to-one join back is
an equi-join that adaptive execution can broadcast or split when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    keys: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    right_on: str,
    values: Sequence[str],
    matched_on: str = "matched_on",
) -> DataFrame:
    """For each distinct ``by`` + ``on`` row of ``keys``, the ``values`` of the
    ``right`` row with the greatest ``right_on`` that is ``<= on``.

    ``right`` must hold at most one row per ``by`` + ``right_on``.  The result
    has one row per distinct key: ``by``, ``on``, ``matched_on`` (the matched
    ``right_on``) and ``values``; all null when nothing matches.
    """
    by = list(by)
    left_keys = keys.select(*by, on).distinct()
    # Only groups the left side asks for enter the sort: prices of
    # instruments nobody holds are dropped by a semi-join on the (small)
    # set of requested groups.
    right = right.join(left_keys.select(*by).distinct(), by, "left_semi")
    tagged_left = left_keys.select(
        *by,
        F.col(on).alias("_at"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(
            "struct<" + ",".join(
                [f"{matched_on}:{right.schema[right_on].dataType.simpleString()}"]
                + [f"{v}:{right.schema[v].dataType.simpleString()}" for v in values]
            ) + ">"
        ).alias("_hit"),
    )
    tagged_right = right.select(
        *by,
        F.col(right_on).alias("_at"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_on).alias(matched_on), *[F.col(v) for v in values]).alias("_hit"),
    )
    # Right rows sort before left rows of the same value: the match is inclusive.
    running = (
        Window.partitionBy(*by)
        .orderBy("_at", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = tagged_left.unionByName(tagged_right)
    matched = stacked.withColumn("_last", F.last("_hit", ignorenulls=True).over(running))
    return matched.filter(F.col("_side") == 1).select(
        *by,
        F.col("_at").alias(on),
        F.col("_last").getField(matched_on).alias(matched_on),
        *[F.col("_last").getField(v).alias(v) for v in values],
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    right_on: str,
    values: Sequence[str],
    matched_on: str = "matched_on",
) -> DataFrame:
    """Every ``left`` row with the latest ``right`` row at or before its ``on``
    value within the same ``by`` group; left rows are never dropped."""
    resolved = asof_lookup(left, right, by, on, right_on, values, matched_on)
    return left.join(resolved, [*by, on], "left")
