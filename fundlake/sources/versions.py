"""Tables that are replaced piece by piece without ever losing a readable copy.

New contents of some partitions are written to a folder that no reader uses.
A small list then says which folder holds each partition, and one marker file,
created last, makes the list valid.  Readers take the list with the highest
marker, so they see all partitions of a replacement or none, and never a
partition half replaced.  A job that stops before the marker leaves the table as
it was.

The partitions of a replacement share its files.  The number of files follows the
amount of data, so a table may have any number of small partitions.

A folder is written again once neither the valid list nor the one before it names
it.  Storage therefore stays bounded, and a reader may finish while the next
replacement is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE = "place"


class VersionedTable:
    """A Parquet table below ``path`` with ``schema``, replaced by values of ``keys``.

    Without keys it is replaced as a whole.  Keys hold no nulls.  One job writes
    at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, keys: tuple[str, ...] = ()):
        self.spark, self.path, self.keys = spark, path, keys
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._jvm = spark._jvm.org.apache.hadoop.fs
        self._markers = self._jvm.Path(f"{path}/_published")
        self._fs = self._markers.getFileSystem(spark._jsc.hadoopConfiguration())
        self._outdated: list[int] = []

    def published(self) -> list[int]:
        """Numbers of the published versions that are still listed."""
        if not self._fs.exists(self._markers):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(self._markers))

    def read(self) -> DataFrame:
        """All rows as of the latest published version."""
        versions = self.published()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        places = self._places(versions[-1])
        rows = self._rows(self._used(versions[-1:]))
        return rows.join(places, [*self.keys, PLACE], "left_semi").select(*self.schema.names)

    def replace(
        self, rows: DataFrame, version: int | None = None, emptied: DataFrame | None = None, whole: bool = False
    ) -> None:
        """Replace the partitions that ``rows`` has, and empty those of ``emptied`` that it lacks.

        ``whole`` empties all others too.  A numbered version that is published
        already, such as a batch that a stream repeats, changes nothing.
        """
        versions = self.published()
        if version is not None and versions and version <= versions[-1]:
            return
        place = self.write(rows)
        places = self._rows([place]).select(*self.keys, PLACE).distinct()
        if versions and self.keys and not whole:
            gone = places.select(*self.keys)
            if emptied is not None:
                gone = gone.unionByName(emptied.select(*self.keys))
            places = self._places(versions[-1]).join(gone, list(self.keys), "left_anti").unionByName(places)
        self._publish(places, (versions[-1] + 1 if versions else 0) if version is None else version)

    def write(self, rows: DataFrame) -> int:
        """Write new contents to a free folder, still unseen by readers, and return its number."""
        used = self._used(self.published()[-2:])
        place = next(n for n in range(len(used) + 1) if n not in used)
        if self.keys:
            rows = rows.hint("rebalance", *self.keys)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{PLACE}={place}")
        return place

    def _rows(self, places: list[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PLACE, T.IntegerType())])
        if not places:
            return self.spark.createDataFrame([], schema)
        folders = (f"{self.path}/{PLACE}={n}" for n in places)
        return self.spark.read.option("basePath", self.path).schema(schema).parquet(*folders)

    def _places(self, version: int) -> DataFrame:
        """Which folder holds each partition: a row for each."""
        fields = [self.schema[name] for name in self.keys] + [T.StructField(PLACE, T.IntegerType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(f"{self.path}/places/{version}")

    def _used(self, versions: list[int]) -> list[int]:
        # One number for each folder, never more than there are partitions.
        return sorted({row[0] for v in versions for row in self._places(v).select(PLACE).distinct().collect()})

    def _publish(self, places: DataFrame, version: int) -> None:
        places.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/places/{version}")
        self._fs.create(self._jvm.Path(self._markers, str(version)), True).close()
        # Lists that this object published and that no reader starts from any more.
        self._outdated.append(version)
        while len(self._outdated) > 2:
            old = self._outdated.pop(0)
            self._fs.delete(self._jvm.Path(self._markers, str(old)), False)
            self._fs.delete(self._jvm.Path(f"{self.path}/places/{old}"), True)
