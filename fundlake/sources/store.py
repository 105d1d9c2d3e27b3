"""The stored positions table and report exports.

The positions table is kept by fund (``source``): replacing one fund writes only
that fund's rows, and readers see each fund whole, as it was or as it is now.

Exports are comma-separated text that reads back to the same values: nulls are
empty fields and empty strings are quoted, line breaks stay inside quotes,
times keep their microseconds, and nested values are written as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schema import POSITION_COLUMNS, POSITIONS_SCHEMA
from fundlake.sources.versions import VersionedTable

PARTITION_COLUMN = "source"

# CSV settings that keep values exactly as stored: no trimming, quoting where needed.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An empty field is null and a quoted empty one an empty string.  The reader tells
# them apart only if nulls have a text of their own, here one that no field holds.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0null", "emptyValue": "", "mode": "FAILFAST"}


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """The positions table at ``path`` with its declared schema (an empty table
    reads as zero typed rows)."""
    return spark.read.schema(POSITIONS_SCHEMA).parquet(path).select(*POSITION_COLUMNS)


def create_positions_table(spark: SparkSession, path: str) -> DataFrame:
    """Create (or replace) an empty, typed positions table."""
    empty = spark.createDataFrame([], POSITIONS_SCHEMA)
    empty.write.mode("overwrite").parquet(path)
    return read_positions(spark, path)


def append_positions(rows: DataFrame, path: str) -> None:
    """Append rows, keeping every duplicate."""
    rows.select(*POSITION_COLUMNS).hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def positions_table(spark: SparkSession, path: str) -> VersionedTable:
    """The positions table at ``path``, replaced fund by fund."""
    return VersionedTable(spark, path, POSITIONS_SCHEMA, (PARTITION_COLUMN,))


def replace_partitions(rows: DataFrame, path: str, partition_by: tuple[str, ...] = (PARTITION_COLUMN,)) -> None:
    """Replace exactly the partitions present in ``rows``; others are untouched."""
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _is_nested(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))


def write_csv(df: DataFrame, path: str, single_file: bool = False, date_format: str = "yyyy-MM-dd") -> None:
    """Write a report as CSV with a header, replacing an earlier export.

    ``single_file`` gathers the rows into one file for people to open; use it
    only for reports of bounded size.
    """
    out = df.select(*(F.to_json(df[f.name]).alias(f.name) if _is_nested(f) else df[f.name] for f in df.schema))
    out = out.coalesce(1) if single_file else out
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**CSV_OPTIONS).option("dateFormat", date_format).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read an export back with its declared schema."""
    flat = T.StructType([T.StructField(f.name, T.StringType()) if _is_nested(f) else f for f in schema])
    rows = spark.read.schema(flat).options(**CSV_READ_OPTIONS).option("dateFormat", date_format).csv(path)
    return rows.select(*(F.from_json(rows[f.name], f.dataType).alias(f.name) if _is_nested(f) else rows[f.name] for f in schema))


def export_positions_csv(rows: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write positions as CSV, one output per fund and report date.

    Every file holds all ten columns in table order; the folder layout
    ``fund=<source>/report_date=<date>`` names the output.
    """
    out = rows.select(
        *POSITION_COLUMNS,
        F.col("source").alias("fund"),
        F.date_format("data_date", "yyyy-MM-dd").alias("report_date"),
    )
    # Rebalancing gathers an output's rows in few files and still splits a large fund.
    (
        out.hint("rebalance", "fund", "report_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**CSV_OPTIONS)
        .option("dateFormat", date_format)
        .partitionBy("fund", "report_date")
        .csv(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``: the folder holds
    a data file or a partition folder.  A folder left by a failed write holds
    only hidden entries (``_temporary``) and does not count."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` read with ``schema``, or no rows when none was written yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def consolidate(frames) -> DataFrame:
    """Stack any number of position tables (for example one per fund) by
    column name; a column missing from one input is null there, and every
    duplicate row is kept."""
    frames = list(frames)
    if not frames:
        raise ValueError("consolidate needs at least one DataFrame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
