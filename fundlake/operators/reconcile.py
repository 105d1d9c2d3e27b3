"""Price reconciliation: each holding against the last known reference price.

A position is priced from the daily reference price of its own asset class
and instrument (exact match, case and spaces count) on the latest day at or
before its report date, with no age limit.  Cash and rows without a class are
not reconciled; other unknown classes are reported unpriced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.asof import asof_join, asof_lookup
from fundlake.operators.prices import INSTRUMENT_KEYS
from fundlake.schema import CASH, PRICED_CLASSES, RECONCILIATION_COLUMNS


def non_cash(positions: DataFrame, classes: Sequence[str] | None = None) -> DataFrame:
    """Positions that are not cash (a null class is left out too), optionally
    only the given classes, compared exactly."""
    cond = F.col("financial_type").isNotNull() & (F.col("financial_type") != CASH)
    if classes:
        cond = cond & F.col("financial_type").isin(list(classes))
    return positions.filter(cond)


def asof_prices(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Every position with ``matched_date`` and ``matched_price``: the latest
    daily price of its class and symbol on or before ``data_date``."""
    priced = daily.select(*INSTRUMENT_KEYS, "price_date", F.col("price").alias("matched_price"))
    return asof_join(
        positions, priced, INSTRUMENT_KEYS, "data_date", "price_date", ["matched_price"], matched_on="matched_date"
    )


def exact_prices(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Positions of a priced class with the reference price of exactly their report date."""
    rows = positions.filter(F.col("financial_type").isin(list(PRICED_CLASSES)))
    day = daily.select(
        *INSTRUMENT_KEYS,
        F.col("price_date").alias("data_date"),
        F.col("price").alias("exact_price"),
        F.lit(True).alias("has_exact"),
    )
    return rows.join(day, [*INSTRUMENT_KEYS, "data_date"], "left").select(
        "source",
        "data_date",
        "financial_type",
        "symbol",
        F.coalesce("has_exact", F.lit(False)).alias("has_exact"),
        "exact_price",
    )


def reconcile_prices(
    positions: DataFrame,
    daily: DataFrame,
    funds: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    ordered: bool = True,
) -> DataFrame:
    """The reconciliation report: one row per non-cash position.

    ``ref_price_date`` / ``ref_price`` are the last daily reference price on
    or before the report date; ``diff`` is fund price minus reference price,
    signed and unrounded.  ``funds`` restricts the report to named funds (the
    filter reaches the positions scan).  ``keep`` carries extra position
    columns through.  ``ordered`` sorts the report by class descending, then
    date, fund and symbol.
    """
    rows = non_cash(positions)
    if funds is not None:
        rows = rows.filter(F.col("source").isin(list(funds)))
    rows = rows.select("source", "data_date", "financial_type", "symbol", "price", *keep)
    priced = daily.select(*INSTRUMENT_KEYS, "price_date", F.col("price").alias("ref_price"))
    found = asof_lookup(rows, priced, INSTRUMENT_KEYS, "data_date", "price_date", ["ref_price"], matched_on="ref_price_date")
    report = rows.join(found, [*INSTRUMENT_KEYS, "data_date"], "left").select(
        "source",
        "data_date",
        "symbol",
        F.col("financial_type").alias("fin_type"),
        "ref_price_date",
        "ref_price",
        F.col("price").alias("fund_price"),
        (F.col("price") - F.col("ref_price")).alias("diff"),
        *keep,
    )
    if ordered:
        report = report.orderBy(F.desc("fin_type"), "data_date", "source", "symbol")
    return report


def stale_reference_prices(recon: DataFrame, max_age_days: int = 5) -> DataFrame:
    """Reconciled rows whose reference price is more than ``max_age_days`` old."""
    age = F.datediff("data_date", "ref_price_date").cast("int")
    return (
        recon.filter(F.col("ref_price_date").isNotNull())
        .withColumn("age_days", age)
        .filter(F.col("age_days") > max_age_days)
        .select(*RECONCILIATION_COLUMNS, "age_days")
    )


def unpriced_positions(recon: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconciled rows with no reference price, and why: ``unknown_class``,
    ``never_priced`` or ``not_yet_priced`` (all prices after the report date)."""
    known = daily.select(F.col("financial_type").alias("fin_type"), "symbol").distinct().withColumn(
        "_known", F.lit(True)
    )
    rows = recon.filter(F.col("ref_price_date").isNull()).join(known, ["fin_type", "symbol"], "left")
    reason = (
        F.when(~F.col("fin_type").isin(list(PRICED_CLASSES)), F.lit("unknown_class"))
        .when(F.col("_known").isNull(), F.lit("never_priced"))
        .otherwise(F.lit("not_yet_priced"))
    )
    return rows.select("source", "data_date", "fin_type", "symbol", "fund_price", reason.alias("reason"))


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Per fund and report date: counts priced exactly, from an earlier day or
    not at all, number of breaks, and the size of the breaks."""
    abs_diff = F.abs("diff")
    return recon.groupBy("source", "data_date").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(F.col("ref_price_date") == F.col("data_date"), 1)).alias("n_exact"),
        F.count(F.when(F.col("ref_price_date") < F.col("data_date"), 1)).alias("n_earlier"),
        F.count(F.when(F.col("ref_price_date").isNull(), 1)).alias("n_unpriced"),
        F.count(F.when(F.col("diff") != 0, 1)).alias("n_breaks"),
        F.sum(abs_diff).alias("sum_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def large_price_breaks(recon: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Reconciled rows whose break exceeds ``threshold_pct`` percent of the reference price."""
    pct = F.col("diff") / F.col("ref_price") * 100
    return (
        recon.filter(F.col("diff").isNotNull() & (F.col("ref_price") != 0))
        .filter(F.abs(F.col("diff")) / F.abs(F.col("ref_price")) * 100 > F.lit(float(threshold_pct)))
        .select(*RECONCILIATION_COLUMNS, pct.alias("break_pct"))
    )


def break_history(recon: DataFrame) -> DataFrame:
    """Each reconciled row with the same fund's break on the same instrument
    at the previous report date where it held it, and the change.

    Exact duplicate rows are reduced first, so the window over a fund's
    instrument holds one row per report date.
    """
    keys = ["source", "fin_type", "symbol"]
    per_date = recon.groupBy(*keys, "data_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("diff").alias("diff"),
        F.max("diff").alias("_max_diff"),
    )
    w = Window.partitionBy(*keys).orderBy("data_date")
    return per_date.select(
        *keys,
        "data_date",
        "n_rows",
        "diff",
        F.lag("data_date").over(w).alias("prev_date"),
        F.lag("diff").over(w).alias("prev_diff"),
        (F.col("diff") - F.lag("diff").over(w)).alias("diff_change"),
        (F.col("diff") != F.col("_max_diff")).alias("diff_varies"),
    )


def break_quantiles(recon: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fund: approximate median, 90th and 99th percentile of absolute breaks.

    ``percentile_approx`` keeps a bounded sketch per fund, merged across
    partitions, and always returns one of the observed values.
    """
    q = F.percentile_approx(F.abs("diff"), [0.5, 0.9, 0.99], accuracy)
    return (
        recon.filter(F.col("diff").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "source",
            "n_values",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, row_key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's stable identity ``row_key`` and the seed,
    so the same seed over the same input keeps the same rows, whatever the
    partitioning or task order.  No shuffle is needed.
    """
    u = (F.xxhash64(F.col(row_key), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return df.filter(u < F.lit(float(fraction)))
