"""Intermediate tables, written once to the cluster's shared folder.

A job that reads an intermediate result more than once writes it as Parquet
below ``spark.checkpoint.dir``: a lost executor then costs a re-read, never a
recomputation.  The folder belongs to one run and is removed when the Spark
application ends; ``drop`` removes a table earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import fresh_dir


class Scratch:
    """Intermediate tables of one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self.count = 0
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self.fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.fs.mkdirs(path)
        self.fs.deleteOnExit(path)
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def together(self, kept: list[DataFrame]) -> DataFrame:
        """The rows of several kept tables with the same columns, in one scan."""
        return self.spark.read.schema(kept[0].schema).parquet(*(self.paths[id(table)] for table in kept))

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that ``keep`` wrote and that nothing reads any more."""
        path = self.paths.pop(id(kept))
        self.fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(path), True)
