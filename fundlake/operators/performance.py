"""Fund performance: monthly totals, rate of return, rankings.

Opening value uses the month's opening reference price of each instrument
(the first priced day inside the month) times the closing quantity.  Two
meanings are offered:

* ``same_month`` (:func:`fund_month_totals`): each position meets the opening
  price of its own report month, the documented meaning;
* ``all_months`` (:func:`fund_month_totals_all_months`): each position meets
  the opening price of every month of its instrument, so P/L and closing
  value count once per priced month.  It is evaluated from per-instrument
  pre-aggregates (months and summed opening prices), never by multiplying rows.

Returns are ``(end - start + realised P/L) / start x 100``, null when the
opening value is null or zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.prices import INSTRUMENT_KEYS, open_price_history
from fundlake.operators.reconcile import non_cash
from fundlake.schema import PRICED_CLASSES

TOTAL_COLUMNS = ("source", "date_month", "total_pl", "fund_mv_end", "fund_mv_start", "n_unpriced")


def priced_class() -> Column:
    """Whether reference prices exist for the position's asset class."""
    return F.col("financial_type").isin(list(PRICED_CLASSES))


def opening_price_lookup(positions: DataFrame, month_open: DataFrame) -> DataFrame:
    """Each non-cash position with its instrument's opening price for the
    report month and the size of its opening-price history."""
    rows = non_cash(positions).withColumn("date_month", F.trunc("data_date", "month"))
    opens = month_open.select(*INSTRUMENT_KEYS, "date_month", "open_date", "open_price")
    history = open_price_history(month_open)
    return (
        rows.join(opens, [*INSTRUMENT_KEYS, "date_month"], "left")
        .join(history, list(INSTRUMENT_KEYS), "left")
        .select(
            "source",
            "data_date",
            "financial_type",
            "symbol",
            "open_date",
            "open_price",
            F.coalesce("n_open_months", F.lit(0)).cast("bigint").alias("n_open_months"),
            "sum_open_prices",
        )
    )


def fund_month_totals(positions: DataFrame, month_open: DataFrame) -> DataFrame:
    """Per fund and month: realised P/L, closing value, opening value at the
    same month's opening prices, and how many rows had no opening term."""
    rows = non_cash(positions).withColumn("date_month", F.trunc("data_date", "month"))
    opens = month_open.select(*INSTRUMENT_KEYS, "date_month", "open_price")
    joined = rows.join(opens, [*INSTRUMENT_KEYS, "date_month"], "left")
    term = F.when(priced_class(), F.col("quantity") * F.col("open_price"))
    return (
        joined.withColumn("_term", term)
        .groupBy("source", "date_month")
        .agg(
            F.sum("realised_pl").alias("total_pl"),
            F.sum("market_value").alias("fund_mv_end"),
            F.sum("_term").alias("fund_mv_start"),
            F.count(F.when(F.col("_term").isNull(), 1)).alias("n_unpriced"),
        )
    )


def fund_month_totals_all_months(positions: DataFrame, month_open: DataFrame) -> DataFrame:
    """Totals where each position meets the opening price of every month of its
    instrument: with ``k`` such months and their price sum ``S``, P/L and
    closing value count ``max(k, 1)`` times and the opening term is
    ``quantity x S``."""
    rows = non_cash(positions).withColumn("date_month", F.trunc("data_date", "month"))
    history = open_price_history(month_open)
    joined = rows.join(history, list(INSTRUMENT_KEYS), "left")
    k = F.when(priced_class(), F.coalesce("n_open_months", F.lit(0))).otherwise(F.lit(0))
    weight = F.greatest(k, F.lit(1))
    term = F.when(k >= 1, F.col("quantity") * F.col("sum_open_prices"))
    return (
        joined.withColumn("_k", k)
        .groupBy("source", "date_month")
        .agg(
            F.sum(weight * F.col("realised_pl")).alias("total_pl"),
            F.sum(weight * F.col("market_value")).alias("fund_mv_end"),
            F.sum(term).alias("fund_mv_start"),
            F.count(F.when(F.col("_k") == 0, 1)).alias("n_unpriced"),
        )
    )


def return_rate() -> Column:
    """The rate of return of a row of totals, in percent; null for a null or zero opening value."""
    start = F.col("fund_mv_start")
    gain = F.col("fund_mv_end") - start + F.col("total_pl")
    return F.when(start != 0, gain / start * 100)


def rate_of_return(totals: DataFrame) -> DataFrame:
    """Add ``rate_of_return`` in percent; null for a null or zero opening value."""
    return totals.select(
        "source", "date_month", "total_pl", "fund_mv_end", "fund_mv_start",
        return_rate().alias("rate_of_return"), "n_unpriced",
    )


def _ranking_key() -> Column:
    """Order: highest return first, null returns last, ties by fund name."""
    return F.struct(
        F.col("rate_of_return").isNull().alias("_null"),
        (-F.col("rate_of_return")).alias("_neg"),
        F.col("source").alias("_src"),
    )


def best_funds(returns: DataFrame) -> DataFrame:
    """The best fund of each month (exactly one, even on ties), by month.

    A grouped ``min`` over the ranking key: partial aggregation per partition,
    one row per month after the shuffle.
    """
    return (
        returns.groupBy("date_month")
        .agg(F.min(F.struct(_ranking_key().alias("_k"), F.col("rate_of_return"))).alias("_best"))
        .select(
            "date_month",
            F.col("_best._k._src").alias("fund_name"),
            F.col("_best.rate_of_return").alias("rate_of_return"),
        )
        .orderBy("date_month")
    )


def _rank_window() -> Window:
    return Window.partitionBy("date_month").orderBy(
        F.col("rate_of_return").desc_nulls_last(), F.col("source").asc()
    )


def top_k_funds(returns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best funds of each month with their rank (1 = best)."""
    ranked = returns.withColumn("rank", F.row_number().over(_rank_window()))
    return ranked.filter(F.col("rank") <= k).select(
        "date_month", F.col("rank").cast("int"), "source", "rate_of_return"
    )


def fund_rank_per_month(returns: DataFrame) -> DataFrame:
    """Every fund's rank within its month and the month's number of funds."""
    month = Window.partitionBy("date_month")
    return returns.select(
        "source",
        "date_month",
        "rate_of_return",
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        F.count(F.lit(1)).over(month).alias("n_funds"),
    )


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Chain-linked cumulative return of each fund up to each month, in percent.

    Months with a null return are skipped; the window holds one row per
    fund-month, so it stays small whatever the fund's number of positions.
    """
    running = (
        Window.partitionBy("source")
        .orderBy("date_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    growth = F.product(1 + F.col("rate_of_return") / 100).over(running)
    used = F.count("rate_of_return").over(running)
    return returns.select(
        "source",
        "date_month",
        "rate_of_return",
        F.when(used > 0, (growth - 1) * 100).otherwise(F.lit(0.0)).alias("cum_return"),
        used.alias("n_months_used"),
    )


def return_contributions(positions: DataFrame, month_open: DataFrame) -> DataFrame:
    """What each instrument adds to its fund's monthly return, in percentage points.

    The contributions of a fund and month add up to its rate of return; they
    are null where that is null.
    """
    rows = non_cash(positions).withColumn("date_month", F.trunc("data_date", "month"))
    opens = month_open.select(*INSTRUMENT_KEYS, "date_month", "open_price")
    term = F.when(priced_class(), F.col("quantity") * F.col("open_price"))
    parts = rows.join(opens, [*INSTRUMENT_KEYS, "date_month"], "left").groupBy("source", "date_month", *INSTRUMENT_KEYS).agg(
        F.sum("realised_pl").alias("total_pl"), F.sum("market_value").alias("mv_end"), F.sum(term).alias("mv_start")
    )
    fund = Window.partitionBy("source", "date_month")  # one row for each instrument
    totals = {"fund_pl": "total_pl", "fund_mv_end": "mv_end", "fund_mv_start": "mv_start"}
    parts = parts.withColumns({name: F.sum(part).over(fund) for name, part in totals.items()})
    gain = F.coalesce("mv_end", F.lit(0)) - F.coalesce("mv_start", F.lit(0)) + F.coalesce("total_pl", F.lit(0))
    known = (F.col("fund_mv_start") != 0) & F.col("fund_mv_end").isNotNull() & F.col("fund_pl").isNotNull()
    return parts.select(
        "source", "date_month", *INSTRUMENT_KEYS, "total_pl", "mv_end", "mv_start",
        F.when(known, gain / F.col("fund_mv_start") * 100).alias("contribution"),
    )


def fund_turnover(positions: DataFrame, month_open: DataFrame) -> DataFrame:
    """The share of each fund's book bought or sold since its previous monthly report.

    A month's last report counts.  Quantities of both reports are valued at the
    month's opening prices; ``n_unvalued`` counts instruments without a price or
    with only null quantities in a report.
    """
    rows = non_cash(positions).distinct()
    reports = rows.groupBy("source", F.trunc("data_date", "month").alias("date_month")).agg(F.max("data_date").alias("now"))
    history = Window.partitionBy("source").orderBy("date_month")  # one row for each month
    reports = reports.withColumns({"prev_month": F.lag("date_month").over(history), "before": F.lag("now").over(history)})
    reports = reports.filter("prev_month is not null")
    held = rows.groupBy("source", "data_date", *INSTRUMENT_KEYS).agg(F.sum("quantity").alias("quantity"))
    sides = []
    for date, amount in (("now", F.col("quantity")), ("before", -F.col("quantity"))):
        side = reports.select("source", "date_month", "prev_month", F.col(date).alias("data_date"))
        earlier = F.when(F.lit(date == "before"), F.col("quantity"))
        sides.append(held.join(side, ["source", "data_date"]).withColumns({"change": amount, "earlier": earlier}))
    keys = ["source", "date_month", "prev_month", *INSTRUMENT_KEYS]
    moved = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.sum("change").alias("change"), F.coalesce(F.sum("earlier"), F.lit(0.0)).alias("earlier"),
        F.count_if(F.col("quantity").isNull()).alias("unknown"),
    )
    opens = month_open.select(*INSTRUMENT_KEYS, "date_month", "open_price")
    moved = moved.join(opens, [*INSTRUMENT_KEYS, "date_month"], "left")
    price = F.when(F.col("unknown") == 0, F.col("open_price"))
    value = F.col("change") * price
    totals = moved.groupBy("source", "date_month", "prev_month").agg(
        F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0.0)).alias("bought"),
        F.coalesce(F.sum(F.when(value < 0, -value)), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.col("earlier") * price), F.lit(0.0)).alias("book_value"),
        F.count_if(price.isNull()).alias("n_unvalued"),
    )
    turnover = F.when(F.col("book_value") != 0, (F.col("bought") + F.col("sold")) / F.col("book_value"))
    return totals.select("source", "date_month", "prev_month", "bought", "sold", "book_value", turnover.alias("turnover"), "n_unvalued")
