"""Putting figures on one footing: share splits and currencies.

A price from before a split is per old share, a quantity after it in new ones.
Prices and amounts of funds that hold different markets are in different
currencies.  The functions here add the factor that makes them comparable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.performance import priced_class, return_rate
from fundlake.operators.prices import INSTRUMENT_KEYS
from fundlake.operators.reconcile import non_cash
from fundlake.schema import EQUITIES, RECONCILIATION_COLUMNS

BASE_CURRENCY = "USD"  # the currency in which rates are given


def with_split_factor(
    rows: DataFrame, splits: DataFrame, since: str, until: str, financial_type: str = "financial_type"
) -> DataFrame:
    """Add ``split_factor``: the product of old by new shares over the splits after ``since`` and up to ``until``.

    It is 1 without such a split, with a missing date, and for anything but
    equities.  A share splits a few times in its life, so its splits travel as
    one small array and no range join is needed.
    """
    ratio = F.col("old_shares") / F.col("new_shares")
    once = splits.dropDuplicates(["symbol", "ex_date"]).select("symbol", F.struct("ex_date", ratio.alias("ratio")).alias("split"))
    by_symbol = once.groupBy("symbol").agg(F.sort_array(F.collect_list("split")).alias("symbol_splits"))
    between = F.filter("symbol_splits", lambda s: (s["ex_date"] > F.col(since)) & (s["ex_date"] <= F.col(until)))
    factor = F.aggregate(between, F.lit(1.0), lambda product, s: product * s["ratio"])
    factor = F.when(F.col(financial_type) == EQUITIES, factor)
    return rows.join(by_symbol, "symbol", "left").withColumn("split_factor", F.coalesce(factor, F.lit(1.0))).drop("symbol_splits")


def split_adjusted(reconciled: DataFrame, splits: DataFrame) -> DataFrame:
    """The reconciliation with reference prices restated in the shares of the report date."""
    rows = with_split_factor(reconciled, splits, "ref_price_date", "data_date", "fin_type")
    adjusted = F.col("ref_price") * F.col("split_factor")
    return rows.select(
        *(c for c in RECONCILIATION_COLUMNS if c != "diff"), "split_factor", adjusted.alias("adj_ref_price"),
        (F.col("fund_price") - adjusted).alias("adj_diff"),
    )


def daily_rates(fx_rates: DataFrame, last_day: dt.date | None) -> DataFrame:
    """``(currency, day, usd_rate)`` for every day from a currency's first rate to ``last_day``.

    A day without a rate has that of the last day before it.
    """
    after = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(after, 1), F.greatest("rate_date", F.lit(last_day).cast("date")))
    spans = fx_rates.dropDuplicates(["currency", "rate_date"]).withColumn("until", until)
    return spans.select("currency", F.explode(F.sequence("rate_date", "until")).alias("day"), "usd_rate")


def with_rate(rows: DataFrame, rates: DataFrame, day: str, name: str, currency: str) -> DataFrame:
    """Add what one unit of the row's ``currency`` was worth on ``day`` in the given one; null if unknown."""
    own = rates.select("currency", F.col("day").alias(day), F.col("usd_rate").alias("own_rate"))
    rows = rows.join(own, ["currency", day], "left")
    rate = F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(F.col("own_rate"))
    if currency != BASE_CURRENCY:
        target = rates.filter(F.col("currency") == currency).select(F.col("day").alias(day), F.col("usd_rate").alias("target_rate"))
        rows = rows.join(target, day, "left")
        rate = rate / F.col("target_rate")
    return rows.withColumn(name, rate).drop("own_rate", "target_rate")


def comparable_returns(
    positions: DataFrame, month_open: DataFrame, instruments: DataFrame, rates: DataFrame, splits: DataFrame,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Monthly fund returns in one currency, with opening prices in the shares of the report date.

    ``rates`` comes from :func:`daily_rates`.  Positions without a currency or a
    rate on the report date enter no sum; ``n_unconverted`` counts them.
    """
    listed = instruments.dropDuplicates(list(INSTRUMENT_KEYS)).select(*INSTRUMENT_KEYS, "currency")
    opens = month_open.select(*INSTRUMENT_KEYS, "date_month", "open_date", "open_price")
    rows = non_cash(positions).withColumn("date_month", F.trunc("data_date", "month"))
    rows = rows.select("source", "data_date", "date_month", *INSTRUMENT_KEYS, "quantity", "realised_pl", "market_value")
    rows = rows.join(listed, list(INSTRUMENT_KEYS), "left").join(opens, [*INSTRUMENT_KEYS, "date_month"], "left")
    rows = with_split_factor(rows, splits, "open_date", "data_date")
    rows = with_rate(rows, rates, "data_date", "rate_end", currency)
    rows = with_rate(rows, rates, "open_date", "rate_start", currency)
    opening = F.col("quantity") * F.col("open_price") * F.col("split_factor") * F.col("rate_start")
    converted = F.col("rate_end").isNotNull()
    rows = rows.withColumn("opening", F.when(priced_class() & converted, opening))
    totals = rows.groupBy("source", "date_month").agg(
        F.sum(F.col("realised_pl") * F.col("rate_end")).alias("total_pl"),
        F.sum(F.col("market_value") * F.col("rate_end")).alias("fund_mv_end"),
        F.sum("opening").alias("fund_mv_start"),
        F.count_if(converted & F.col("opening").isNull()).alias("n_unpriced"),
        F.count_if(~converted).alias("n_unconverted"),
    )
    return totals.select(
        "source", "date_month", "total_pl", "fund_mv_end", "fund_mv_start", return_rate().alias("rate_of_return"),
        "n_unpriced", "n_unconverted",
    )
