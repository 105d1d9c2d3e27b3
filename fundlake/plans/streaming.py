"""Streaming jobs over the stored tables.

Each job streams the folder's tables (new files of the same name arrive as
new micro-batches), runs until the available input is processed, and
returns the maintained table.  Checkpoints live in a folder named for the job
and input, so running the job again resumes instead of reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import work_dir
from fundlake.sources.tables import read_table
from fundlake.streaming import ingest
from fundlake.streaming import prices as stream_prices
from fundlake.streaming import reconcile as stream_recon
from fundlake.streaming.sources import table_stream


def streaming_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously ingest landed report files; returns all positions appended."""
    base = work_dir(spark, "streaming_report_ingest", folder)
    files = table_stream(spark, folder, "report_files")
    query = ingest.start_report_ingest(files, lambda: read_table(spark, folder, "report_lines"), base, base + "/_checkpoint")
    query.awaitTermination()
    return ingest.ingested_positions(spark, base)


def streaming_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintain the daily reference price table."""
    base = work_dir(spark, "streaming_daily_prices", folder)
    query = stream_prices.start_daily_prices(
        table_stream(spark, folder, "equity_prices"),
        table_stream(spark, folder, "bond_prices"),
        base + "/daily",
        base + "/_checkpoint",
    )
    query.awaitTermination()
    return stream_prices.read_daily(spark, base + "/daily")


def streaming_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintain every instrument's latest reference price."""
    base = work_dir(spark, "streaming_latest_prices", folder)
    query = stream_prices.start_latest_prices(
        table_stream(spark, folder, "equity_prices"),
        table_stream(spark, folder, "bond_prices"),
        base + "/latest",
        base + "/_checkpoint",
    )
    query.awaitTermination()
    return stream_prices.read_latest(spark, base + "/latest")


def streaming_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the reconciliation of landed positions current as files and quotes stream in."""
    base = work_dir(spark, "streaming_reconciliation", folder)
    query = stream_recon.start_reconciliation(
        table_stream(spark, folder, "report_files"),
        table_stream(spark, folder, "equity_prices"),
        table_stream(spark, folder, "bond_prices"),
        lambda: read_table(spark, folder, "report_lines"),
        base,
        base + "/_checkpoint",
    )
    query.awaitTermination()
    return stream_recon.read_reconciliation(spark, base)
