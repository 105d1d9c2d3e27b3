"""Continuous ingest of landed report files.

Each micro-batch of delivered files is admitted, parsed and checked with the
same plan as the batch load (:mod:`fundlake.sources.reports`), its lines read
from the line table.  Positions and rejects are written to partitions named
by the batch id, replaced on replay, so a file is loaded exactly once across
failures and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundlake.schema import POSITION_COLUMNS, POSITIONS_SCHEMA
from fundlake.sources import store
from fundlake.sources.reports import parse_reports

BATCH_COLUMN = "batch_id"


def start_report_ingest(
    files: DataFrame,
    report_lines: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the file stream ``files`` (rows shaped like
    ``report_files``) into ``out_path/positions`` and ``out_path/rejected``.

    ``report_lines`` gives the line table and is called in every batch, so lines
    that land after the start are found."""

    def load(batch: DataFrame, batch_id: int) -> None:
        parse = parse_reports(batch, report_lines())
        tag = F.lit(batch_id).cast("long").alias(BATCH_COLUMN)
        store.replace_partitions(
            parse.positions().select(*POSITION_COLUMNS, tag), out_path + "/positions", (BATCH_COLUMN,)
        )
        store.replace_partitions(
            parse.rejected_files().select("*", tag), out_path + "/rejected", (BATCH_COLUMN,)
        )

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_positions(spark: SparkSession, out_path: str) -> DataFrame:
    """All positions appended so far."""
    schema = T.StructType(list(POSITIONS_SCHEMA.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return store.read_or_empty(spark, out_path + "/positions", schema).select(*POSITION_COLUMNS)
