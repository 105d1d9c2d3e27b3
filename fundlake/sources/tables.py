"""Readers for the stored tables of a fundlake folder.

A folder holds one Parquet table per name: the landing area as two tables
(``report_files``, one row per delivered file, and ``report_lines``, the text
lines of those files), the stored positions (``holdings``) and the two price
feeds (``equity_prices``, ``bond_prices``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLE_NAMES = ("report_files", "report_lines", "holdings", "equity_prices", "bond_prices")
# Reference data: the currency of each instrument, exchange rates and share splits.
REFERENCE_TABLE_NAMES = ("instruments", "fx_rates", "splits")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_holdings(spark: SparkSession, folder: str, with_row_key: bool = False) -> DataFrame:
    """Stored positions.  ``with_row_key`` adds ``row_key``, a hash
    of the row's content and its number among identical rows.  It does not
    depend on how the table is stored, so a sample drawn by it is repeatable."""
    df = read_table(spark, folder, "holdings")
    if with_row_key:
        content = F.xxhash64(*df.columns, F.concat_ws("", *(F.col(c).isNull().cast("string") for c in df.columns)))
        same = Window.partitionBy("_content").orderBy("_content")
        df = df.withColumn("_content", content).withColumn("_copy", F.row_number().over(same))
        df = df.withColumn("row_key", F.xxhash64("_content", "_copy")).drop("_content", "_copy")
    return df


def register_views(spark: SparkSession, folder: str, names=TABLE_NAMES) -> None:
    """Expose the stored tables to SQL under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
