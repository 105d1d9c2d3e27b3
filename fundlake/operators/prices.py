"""Reference price operators: daily reduction, latest, opening and month-end prices.

All start from the long price table of :func:`fundlake.sources.prices.conform_prices`
and reduce it first to one row per asset class, instrument and day.  That
reduction is a partial aggregation, so a heavily quoted instrument is
combined map-side before any shuffle, and every later window holds at most one
row per instrument-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.asof import asof_lookup

DAY_KEYS = ("financial_type", "symbol", "price_date")
INSTRUMENT_KEYS = ("financial_type", "symbol")


def daily_prices(prices: DataFrame) -> DataFrame:
    """One reference price per asset class, instrument and day.

    The day's price is that of its latest quote; among quotes at that same
    time the highest price wins, a null price counting lowest.  A day whose
    winning price is null stays, priced with null.
    """
    # Struct order compares time first, then price; nulls sort lowest.
    return (
        prices.groupBy(*DAY_KEYS)
        .agg(
            F.max(F.struct("price_time", "price")).alias("_last"),
            F.count(F.lit(1)).alias("n_quotes"),
        )
        .select(
            *DAY_KEYS,
            F.col("_last.price").alias("price"),
            F.col("_last.price_time").alias("last_time"),
            "n_quotes",
        )
    )


def latest_prices(daily: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Latest daily price of every instrument on or before ``as_of``."""
    return (
        daily.filter(F.col("price_date") <= F.lit(as_of).cast("date"))
        .groupBy(*INSTRUMENT_KEYS)
        .agg(F.max(F.struct("price_date", "price")).alias("_l"))
        .select(*INSTRUMENT_KEYS, F.col("_l.price_date").alias("price_date"), F.col("_l.price").alias("price"))
    )


def month_open_prices(daily: DataFrame) -> DataFrame:
    """Opening price of each instrument in each calendar month: the price of the
    first priced day inside the month (never the previous month's close)."""
    return (
        daily.withColumn("date_month", F.trunc("price_date", "month"))
        .groupBy(*INSTRUMENT_KEYS, "date_month")
        .agg(F.min(F.struct("price_date", "price")).alias("_o"))
        .select(
            *INSTRUMENT_KEYS,
            "date_month",
            F.col("_o.price_date").alias("open_date"),
            F.col("_o.price").alias("open_price"),
        )
    )


def open_price_history(month_open: DataFrame) -> DataFrame:
    """Per instrument: number of months with an opening price and their sum."""
    return month_open.groupBy(*INSTRUMENT_KEYS).agg(
        F.count(F.lit(1)).alias("n_open_months"),
        F.sum("open_price").alias("sum_open_prices"),
    )


def month_end_price_panel(daily: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Price of every instrument at every month end from its first priced month
    through the month of ``last_day`` (null for an empty table), carried forward
    from the last priced day on or before the month end."""
    if last_day is None:
        last_day = dt.date(1970, 1, 1)
    last_month = dt.date(last_day.year, last_day.month, 1)
    spans = daily.groupBy(*INSTRUMENT_KEYS).agg(F.trunc(F.min("price_date"), "month").alias("_first"))
    months = F.sequence(F.col("_first"), F.lit(last_month), F.expr("interval 1 month"))
    grid = spans.filter(F.col("_first") <= F.lit(last_month)).select(
        *INSTRUMENT_KEYS, F.explode(months).alias("_month")
    ).select(*INSTRUMENT_KEYS, F.last_day("_month").alias("month_end"))
    found = asof_lookup(grid, daily, INSTRUMENT_KEYS, "month_end", "price_date", ["price"], matched_on="price_date")
    return found.select(
        *INSTRUMENT_KEYS,
        "month_end",
        "price_date",
        "price",
        F.datediff("month_end", "price_date").cast("int").alias("age_days"),
    )


def instrument_price_gaps(daily: DataFrame, max_gap: int = 5) -> DataFrame:
    """Consecutive price days of an instrument with more than ``max_gap``
    weekdays (Monday to Friday) strictly between them."""
    w = Window.partitionBy(*INSTRUMENT_KEYS).orderBy("price_date")
    pairs = daily.select(
        *INSTRUMENT_KEYS,
        F.col("price_date").alias("gap_start"),
        F.lead("price_date").over(w).alias("gap_end"),
    ).filter(F.col("gap_end").isNotNull())
    return pairs.withColumn("missing_weekdays", weekdays_between("gap_start", "gap_end")).filter(
        F.col("missing_weekdays") > max_gap
    )


def weekdays_between(start: str, end: str) -> F.Column:
    """Number of Monday-to-Friday dates strictly between two dates, in closed form."""
    # Count weekdays in [epoch Monday, d) for each bound and subtract.
    def before(d: F.Column) -> F.Column:
        days = F.datediff(d, F.lit("1970-01-05").cast("date"))  # a Monday
        weeks = F.floor(days / 7)
        rest = days - weeks * 7
        return weeks * 5 + F.least(rest, F.lit(5))

    start_c, end_c = F.col(start), F.col(end)
    return (before(end_c) - before(F.date_add(start_c, 1))).cast("int")
