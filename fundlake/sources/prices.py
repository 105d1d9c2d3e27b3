"""Reference price feeds conformed into one long price table.

Feeds differ per asset class: equities carry a proper timestamp and a ticker,
bonds a text time and an ISIN.  Both are conformed to
``financial_type, symbol, price_date, price_time, price, received_at`` so a new
asset class is new data, not new code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.schema import EQUITIES, GOVERNMENT_BOND, PRICE_COLUMNS

# Bond times are accepted only as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
BOND_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_feed_time(text: Column) -> Column:
    """A feed's text time as a timestamp without zone, or null when the text is
    not one of the accepted shapes or not a real date and time."""
    return F.when(text.rlike(BOND_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def equity_rows(equity_prices: DataFrame) -> DataFrame:
    return equity_prices.select(
        F.lit(EQUITIES).alias("financial_type"),
        F.col("symbol"),
        F.to_date("price_time").alias("price_date"),
        F.col("price_time").cast("timestamp_ntz").alias("price_time"),
        F.col("price"),
        F.col("received_at"),
    )


def bond_rows(bond_prices: DataFrame) -> DataFrame:
    parsed = bond_prices.withColumn("_time", parse_feed_time(F.col("price_time")))
    return parsed.filter(F.col("_time").isNotNull()).select(
        F.lit(GOVERNMENT_BOND).alias("financial_type"),
        F.col("isin").alias("symbol"),
        F.to_date("_time").alias("price_date"),
        F.col("_time").alias("price_time"),
        F.col("price"),
        F.col("received_at"),
    )


def conform_prices(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """The long reference price table: every equity row and every bond row with
    a valid time.  Null and zero prices and repeated rows are kept; judging
    them is the job of the daily reduction and the quarantine report."""
    return equity_rows(equity_prices).unionByName(bond_rows(bond_prices)).select(*PRICE_COLUMNS)


def price_feed_quarantine(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Feed rows that cannot serve as a usable price, with the first reason
    that applies: ``bad_time``, ``null_price`` or ``non_positive``."""
    eq = equity_prices.select(
        F.lit("equity").alias("feed"),
        "symbol",
        F.lit(None).cast("string").alias("raw_time"),
        F.col("price_time").cast("timestamp_ntz").alias("price_time"),
        "price",
        "received_at",
    )
    bd = bond_prices.select(
        F.lit("bond").alias("feed"),
        F.col("isin").alias("symbol"),
        F.col("price_time").alias("raw_time"),
        parse_feed_time(F.col("price_time")).alias("price_time"),
        "price",
        "received_at",
    )
    rows = eq.unionByName(bd)
    reason = (
        F.when((F.col("feed") == "bond") & F.col("price_time").isNull(), F.lit("bad_time"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price") <= 0, F.lit("non_positive"))
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def late_price_rows(equity_prices: DataFrame, bond_prices: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Feed rows (with a valid time) that reached the feed more than
    ``max_delay_hours`` after the time they price."""
    eq = equity_rows(equity_prices).withColumn("feed", F.lit("equity"))
    bd = bond_rows(bond_prices).withColumn("feed", F.lit("bond"))
    rows = eq.unionByName(bd)
    # Difference of the zone-free timestamps, independent of the session zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("price_time"), F.col("received_at")) / F.lit(3_600_000_000.0)
    return (
        rows.withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > F.lit(float(max_delay_hours)))
        .select("feed", "symbol", "price_time", "received_at", "price", "delay_hours")
    )
