"""Continuously maintained reference price tables.

* :func:`start_daily_prices` keeps the daily price table: a streaming
  aggregation per asset class, instrument and day whose state holds each
  day's winning quote and count, so a late row for an old day revises that
  day.  Updated days are merged into a table partitioned by month.
* :func:`start_latest_prices` keeps each instrument's latest daily price as a
  streaming maximum: a late row for an older day never displaces
  a newer day, a late row for the latest day can change its price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.operators.prices import DAY_KEYS, INSTRUMENT_KEYS, daily_prices
from fundlake.sources.prices import conform_prices
from fundlake.sources.versions import VersionedTable

DAILY_COLUMNS = ("financial_type", "symbol", "price_date", "price", "last_time", "n_quotes")
LATEST_COLUMNS = ("financial_type", "symbol", "price_date", "price")


DAILY_SCHEMA = (
    "financial_type string, symbol string, price_date date, price double, last_time timestamp_ntz, "
    "n_quotes bigint, price_month date"
)
LATEST_SCHEMA = "financial_type string, symbol string, price_date date, price double"


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """The daily price table, replaced month by month."""
    return VersionedTable(spark, path, DAILY_SCHEMA, ("price_month",))


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, mode: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_daily(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Merge updated days into the daily table: each touched month gets a new
    version with its untouched days and the updated ones."""
    updates = updates.select(*DAILY_COLUMNS).withColumn("price_month", F.trunc("price_date", "month"))
    kept = table.read().join(updates.select("price_month").distinct(), "price_month", "left_semi").join(
        updates.select(*DAY_KEYS), list(DAY_KEYS), "left_anti"
    )
    table.replace(kept.select(*updates.columns).unionByName(updates), batch_id)


def add_quotes(table: VersionedTable, days: DataFrame, batch_id: int) -> None:
    """Merge the daily prices of new quotes into the daily table.

    A day that is stored already keeps its winning quote unless a new one beats
    it, and counts both; quotes without an instrument or day are left out.
    """
    days = days.dropna(subset=list(DAY_KEYS)).select(*DAILY_COLUMNS).withColumn("price_month", F.trunc("price_date", "month"))
    stored = table.read().join(days.select("price_month").distinct(), "price_month", "left_semi")
    merged = stored.select(*days.columns).unionByName(days).groupBy(*DAY_KEYS, "price_month").agg(
        F.max(F.struct("last_time", "price")).alias("last"), F.sum("n_quotes").alias("n_quotes")
    )
    table.replace(merged.select(*DAY_KEYS, "last.price", "last.last_time", "n_quotes", "price_month"), batch_id)


def start_daily_prices(
    equity_stream: DataFrame,
    bond_stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the daily price table at ``path`` from the two feed streams."""
    table = daily_table(equity_stream.sparkSession, path)
    daily = daily_prices(conform_prices(equity_stream, bond_stream))
    return _start(daily, lambda batch, batch_id: merge_daily(table, batch, batch_id), checkpoint, available_now, "update")


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return daily_table(spark, path).read().select(*DAILY_COLUMNS)


def merge_latest(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Replace the updated instruments' rows of the latest-price table.

    One row per instrument: the table is small and gets a whole new version."""
    rows = updates.select(*LATEST_COLUMNS)
    kept = table.read().join(rows.select(*INSTRUMENT_KEYS), list(INSTRUMENT_KEYS), "left_anti")
    table.replace(kept.select(*LATEST_COLUMNS).unionByName(rows), batch_id)


def start_latest_prices(
    equity_stream: DataFrame,
    bond_stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the latest daily price of every instrument at ``path``."""
    table = VersionedTable(equity_stream.sparkSession, path, LATEST_SCHEMA)
    # The greatest quote by day, time and price; maxima combine before the shuffle.
    latest = (
        conform_prices(equity_stream, bond_stream)
        .groupBy(*INSTRUMENT_KEYS)
        .agg(F.max(F.struct("price_date", "price_time", "price")).alias("last"))
        .select(*INSTRUMENT_KEYS, "last.price_date", "last.price")
    )
    return _start(
        latest, lambda batch, batch_id: merge_latest(table, batch, batch_id), checkpoint, available_now, "update"
    )


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, LATEST_SCHEMA).read().select(*LATEST_COLUMNS)
