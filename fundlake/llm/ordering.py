"""Running totals over all rows of a table in one order, without one task seeing them all.

The rows are dealt to partitions by ranges of the order and written once.  The
totals of whole ranges (one small row for each) give every range its start;
within a range a window counts on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import Scratch


def with_running_totals(df: DataFrame, order: list[Column], amounts: dict[str, Column], scratch: Scratch) -> DataFrame:
    """``df`` with a column for each amount: its total over all rows before this one.

    ``order`` should tell rows apart by more than one hot value, since a range
    of equal keys stays in one task.  Rows equal in all keys follow each other
    in any order.  The column names ``range_of_rows`` and ``before_<amount>``
    must be free.
    """
    ranges = df.repartitionByRange(*order).withColumn("range_of_rows", F.spark_partition_id())
    ranges = scratch.keep(ranges)
    earlier = Window.orderBy("range_of_rows").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range_of_rows").agg(*(F.sum(value).alias(name) for name, value in amounts.items()))
    starts = starts.select(
        "range_of_rows", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in amounts)
    )
    within = Window.partitionBy("range_of_rows").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranges.select("*", *(F.coalesce(F.sum(value).over(within), F.lit(0)).alias(name) for name, value in amounts.items()))
    # One row for each range, so at most as many as there are shuffle partitions.
    joined = inner.join(F.broadcast(starts), "range_of_rows")
    totals = [(F.col(name) + F.col(f"before_{name}")).alias(name) for name in amounts]
    return joined.select(*df.columns, *totals)
