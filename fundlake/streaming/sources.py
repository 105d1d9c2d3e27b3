"""Streaming sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table: all part files of a table that is a folder, with
    new ones arriving as new micro-batches, or the one file that holds it."""
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory():
        return directory_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def directory_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
