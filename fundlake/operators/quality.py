"""Data-quality checks on the stored positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.schema import CASH, EQUITIES, GOVERNMENT_BOND, POSITION_COLUMNS

KNOWN_CLASSES = (EQUITIES, GOVERNMENT_BOND, CASH)


def missing_monthly_reports(positions: DataFrame) -> DataFrame:
    """Months inside each fund's reporting span with no stored report.

    Expands one small row per fund into its months and anti-joins the months
    present; the positions are reduced to distinct fund-months first.
    """
    present = positions.select("source", F.trunc("data_date", "month").alias("date_month")).distinct()
    spans = present.groupBy("source").agg(
        F.min("date_month").alias("_first"), F.max("date_month").alias("_last")
    )
    months = spans.select(
        "source", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("date_month")
    )
    return months.join(present, ["source", "date_month"], "left_anti")


def fund_coverage(positions: DataFrame) -> DataFrame:
    """Per fund: first and last report date, report dates, missing months, rows."""
    non_cash_row = F.col("financial_type").isNotNull() & (F.col("financial_type") != CASH)
    stats = positions.groupBy("source").agg(
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
        F.count_distinct("data_date").alias("n_report_dates"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(non_cash_row, 1)).alias("n_non_cash"),
    )
    missing = missing_monthly_reports(positions).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_missing_months")
    )
    return stats.join(missing, "source", "left").select(
        "source",
        "first_date",
        "last_date",
        "n_report_dates",
        F.coalesce("n_missing_months", F.lit(0)).cast("bigint").alias("n_missing_months"),
        "n_rows",
        "n_non_cash",
    )


def duplicate_positions(positions: DataFrame) -> DataFrame:
    """Instruments reported more than once by a fund on one date, with how many
    distinct rows the repeats hold (nulls equal to nulls)."""
    keys = ["source", "data_date", "financial_type", "symbol"]
    rest = [c for c in POSITION_COLUMNS if c not in keys]
    # Two partial aggregations: identical rows first, then the instrument.
    copies = positions.groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_rows") >= 2)
    )


def report_date_check(positions: DataFrame) -> DataFrame:
    """Stored reports dated other than the last day of their month."""
    return (
        positions.groupBy("source", "data_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("month_end", F.last_day("data_date"))
        .filter(F.col("data_date") != F.col("month_end"))
        .select(
            "source",
            "data_date",
            "month_end",
            F.datediff("month_end", "data_date").cast("int").alias("days_short"),
            "n_rows",
        )
    )


def unknown_asset_classes(positions: DataFrame) -> DataFrame:
    """Positions whose class is null or not exactly a known class, per fund and class."""
    unknown = F.col("financial_type").isNull() | ~F.col("financial_type").isin(list(KNOWN_CLASSES))
    return positions.filter(unknown).groupBy("source", "financial_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
    )


def bond_price_per_100_check(positions: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Government bonds whose market value is not price times quantity over 100.

    ``factor`` is the market value over price times quantity; ``scaling`` is
    ``unit`` where that is 1, else ``other``.
    """
    product = F.col("price") * F.col("quantity")

    def differs(expected: F.Column) -> F.Column:
        return F.abs(F.col("market_value") - expected) > rel_tol * F.abs(expected)

    return positions.filter((F.col("financial_type") == "Government Bond") & differs(product / 100)).select(
        "source", "data_date", "symbol", "price", "quantity", "market_value", (product / 100).alias("expected"),
        F.when(product != 0, F.col("market_value") / product).alias("factor"),
        F.when(differs(product), "other").otherwise("unit").alias("scaling"),
    )
