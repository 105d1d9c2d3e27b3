"""Portfolio views over the stored positions: mix, exposure, top holdings,
changes between reports and point-in-time portfolios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.reconcile import non_cash
from fundlake.schema import POSITION_COLUMNS

REPORT_KEYS = ("source", "data_date")


def asset_class_mix(positions: DataFrame) -> DataFrame:
    """Market value per fund, report date and asset class (null is a class of
    its own), with each class's share of the fund's total on that date."""
    by_class = positions.groupBy(*REPORT_KEYS, "financial_type").agg(
        F.sum("market_value").alias("market_value"), F.count(F.lit(1)).alias("n_rows")
    )
    # The window spans the few classes of one report, not its positions.
    total = F.sum("market_value").over(Window.partitionBy(*REPORT_KEYS))
    return by_class.withColumn("_total", total).select(
        *REPORT_KEYS,
        "financial_type",
        "market_value",
        "n_rows",
        F.when(F.col("_total") != 0, F.col("market_value") / F.col("_total")).alias("share"),
    )


def instrument_exposure(positions: DataFrame) -> DataFrame:
    """Per instrument and report date: funds holding it, rows, total quantity and value."""
    return non_cash(positions).groupBy("financial_type", "symbol", "data_date").agg(
        F.count_distinct("source").alias("n_funds"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("market_value").alias("total_market_value"),
    )


def top_holdings(positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest non-cash positions of each fund and date, weighted by
    the fund's total market value on that date (cash included)."""
    totals = positions.groupBy(*REPORT_KEYS).agg(F.sum("market_value").alias("_total"))
    w = Window.partitionBy(*REPORT_KEYS).orderBy(F.col("market_value").desc(), F.col("symbol").asc())
    # row_number <= k lets Spark keep only k rows per group before the shuffle.
    top = non_cash(positions).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, list(REPORT_KEYS), "left").select(
        *REPORT_KEYS,
        F.col("rank").cast("int"),
        "financial_type",
        "symbol",
        "market_value",
        F.when(F.col("_total") != 0, F.col("market_value") / F.col("_total")).alias("weight"),
    )


def position_changes(positions: DataFrame) -> DataFrame:
    """Instruments opened, closed, resized or unchanged between each fund's
    consecutive report dates (exact duplicate rows counted once).

    Each fund-date-instrument quantity is emitted twice: as the current side
    of its own date and as the previous side of the fund's next date.  One
    grouped aggregation then pairs the two sides, with no outer join.
    """
    keys = ["financial_type", "symbol"]
    rows = non_cash(positions).select(*POSITION_COLUMNS).distinct()
    qty = rows.groupBy("source", "data_date", *keys).agg(F.sum("quantity").alias("quantity"))
    # Consecutive report dates: one small row per fund and date.
    by_fund = Window.partitionBy("source").orderBy("data_date")
    dates = (
        rows.select("source", "data_date")
        .distinct()
        .select(
            "source",
            "data_date",
            F.lag("data_date").over(by_fund).alias("prev_date"),
            F.lead("data_date").over(by_fund).alias("next_date"),
        )
    )
    linked = qty.join(dates, ["source", "data_date"])
    current = linked.filter(F.col("prev_date").isNotNull()).select(
        "source", "data_date", "prev_date", *keys,
        F.lit(True).alias("_cur"), F.col("quantity").alias("_q"), F.lit(None).cast("double").alias("_pq"),
    )
    previous = linked.filter(F.col("next_date").isNotNull()).select(
        "source", F.col("next_date").alias("data_date"), F.col("data_date").alias("prev_date"), *keys,
        F.lit(False).alias("_cur"), F.lit(None).cast("double").alias("_q"), F.col("quantity").alias("_pq"),
    )
    paired = current.unionByName(previous).groupBy("source", "data_date", "prev_date", *keys).agg(
        F.max(F.col("_cur").cast("int")).alias("_has_cur"),
        F.max((~F.col("_cur")).cast("int")).alias("_has_prev"),
        F.max("_q").alias("quantity"),
        F.max("_pq").alias("prev_quantity"),
    )
    cur, prev = F.col("_has_cur") == 1, F.col("_has_prev") == 1
    change = (
        F.when(~prev, F.lit("opened"))
        .when(~cur, F.lit("closed"))
        .when(F.col("quantity").eqNullSafe(F.col("prev_quantity")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    q_now = F.when(cur, F.col("quantity")).otherwise(F.lit(0.0))
    q_before = F.when(prev, F.col("prev_quantity")).otherwise(F.lit(0.0))
    return paired.select(
        "source",
        "data_date",
        "prev_date",
        *keys,
        "prev_quantity",
        "quantity",
        (q_now - q_before).alias("delta"),
        change.alias("change"),
    )


def positions_as_of(positions: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Each fund's latest stored report on or before ``as_of``, every row of it."""
    cutoff = F.lit(as_of).cast("date")
    latest = (
        positions.filter(F.col("data_date") <= cutoff)
        .groupBy("source")
        .agg(F.max("data_date").alias("data_date"))
    )
    return positions.join(latest, ["source", "data_date"], "left_semi").select(*POSITION_COLUMNS)


def approx_distinct_holders(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct funds that ever held each instrument
    (HyperLogLog++ sketches merged across partitions)."""
    return non_cash(positions).groupBy("financial_type", "symbol").agg(
        F.approx_count_distinct("source", rsd).alias("approx_funds")
    )


def most_held_instruments(positions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` instruments held most often across funds and report dates.

    Counts are combined map-side before the shuffle and only the top ``k``
    reach the final task, so the result is exact at the cost of an estimate.
    """
    counts = non_cash(positions).groupBy("financial_type", "symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), "financial_type", "symbol").limit(k)


def fund_concentration(positions: DataFrame, top: int = 10) -> DataFrame:
    """Per fund and report date, how concentrated the non-cash book is.

    ``hhi`` is the Herfindahl index of market-value weights (sum of squared
    weights, 1 for a single holding); ``top_share`` is the weight of the
    ``top`` largest positions.  Weights use non-cash market value only; both
    are null when that total is zero or null.
    """
    rows = non_cash(positions).filter(F.col("market_value").isNotNull()).select(*REPORT_KEYS, "symbol", "market_value")
    totals = rows.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("market_value").alias("_total"),
        F.sum(F.col("market_value") * F.col("market_value")).alias("_squares"),
    )
    # The rank limit is applied before the shuffle, so a report sends few rows from each task.
    ranked = Window.partitionBy(*REPORT_KEYS).orderBy(F.col("market_value").desc(), F.col("symbol").asc())
    largest = rows.withColumn("_rank", F.row_number().over(ranked)).filter(F.col("_rank") <= top)
    largest = largest.groupBy(*REPORT_KEYS).agg(F.sum("market_value").alias("_largest"))
    same = [totals[c].eqNullSafe(largest[c]) for c in REPORT_KEYS]
    total = F.when(F.col("_total") != 0, F.col("_total"))
    return totals.join(largest, same).select(
        *(totals[c] for c in REPORT_KEYS), "n_positions",
        (F.col("_squares") / (total * total)).alias("hhi"), (F.col("_largest") / total).alias("top_share"),
    )


def fund_nav_history(positions: DataFrame) -> DataFrame:
    """Each fund's net asset value (all market value, cash included) on each
    report date, its cash share, and the change from the fund's previous report.

    The per-report totals are aggregated first, so the window over a fund's
    report dates holds one row per date.
    """
    cash = F.col("financial_type") == "CASH"
    reports = positions.groupBy(*REPORT_KEYS).agg(
        F.sum("market_value").alias("nav"),
        F.sum(F.when(cash, F.col("market_value"))).alias("_cash"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    by_fund = Window.partitionBy("source").orderBy("data_date")
    prev = F.lag("nav").over(by_fund)
    return reports.select(
        *REPORT_KEYS,
        "nav",
        F.when(F.col("nav") != 0, F.coalesce(F.col("_cash"), F.lit(0.0)) / F.col("nav")).alias("cash_share"),
        "n_rows",
        F.lag("data_date").over(by_fund).alias("prev_date"),
        (F.col("nav") - prev).alias("nav_change"),
        F.when(prev != 0, (F.col("nav") - prev) / prev * 100).alias("nav_change_pct"),
    )


def cross_fund_price_dispersion(positions: DataFrame) -> DataFrame:
    """Instruments priced by two or more funds on the same date, with the spread."""
    rows = non_cash(positions).filter(F.col("price").isNotNull())
    stats = rows.groupBy("financial_type", "symbol", "data_date").agg(
        F.count_distinct("source").alias("n_funds"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    spread = F.when(
        F.col("min_price") > 0, (F.col("max_price") - F.col("min_price")) / F.col("min_price") * 100
    )
    return stats.filter(F.col("n_funds") >= 2).withColumn("spread_pct", spread)
