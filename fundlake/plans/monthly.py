"""The monthly run: load reports and prices, then write both reports.

The run keeps its tables between months, with a fingerprint of every report
file, of every fund's stored positions and of every instrument's quotes.  The
next run works only on what depends on a changed one:

* a corrected, new or withdrawn file, or changed stored positions: the fund;
* changed quotes: the funds that hold the instrument.

The fingerprints are stored last.  A run that stops before that leaves the old
ones, so the next run does the same funds again and ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.performance import best_funds, fund_month_totals, rate_of_return
from fundlake.operators.prices import INSTRUMENT_KEYS, daily_prices, month_open_prices
from fundlake.operators.reconcile import non_cash, reconcile_prices
from fundlake.schema import POSITION_COLUMNS
from fundlake.session import ensure_checkpoint_dir, work_dir
from fundlake.sources import store
from fundlake.sources.fingerprints import changed, fingerprints
from fundlake.sources.landing import admitted_files
from fundlake.sources.prices import conform_prices
from fundlake.sources.reports import parse_reports
from fundlake.sources.tables import TABLE_NAMES, read_table
from fundlake.sources.versions import VersionedTable

REJECTED_SCHEMA = "file_id bigint, file_name string, source string, data_date date, reason string, n_bad_lines bigint"
RECONCILIATION_SCHEMA = (
    "source string, data_date date, symbol string, fin_type string, ref_price_date date, ref_price double, "
    "fund_price double, diff double"
)
RETURNS_SCHEMA = (
    "source string, date_month date, total_pl double, fund_mv_end double, fund_mv_start double, "
    "rate_of_return double, n_unpriced bigint"
)


def monthly_reporting_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly run; returns each month's best fund and how its positions reconciled."""
    tables = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    return run_month(spark, work_dir(spark, "monthly_reporting_run", folder), **tables)


def run_month(
    spark: SparkSession, base: str, report_files: DataFrame, report_lines: DataFrame, holdings: DataFrame,
    equity_prices: DataFrame, bond_prices: DataFrame,
) -> DataFrame:
    """Bring the tables and reports below ``base`` up to date with the inputs.

    Writes the tables ``positions``, ``prices``, ``rejected_files``,
    ``reconciliation`` and ``returns``, and the reports
    ``recon_query_result.csv`` and ``fund_performance_query_result.csv``.
    """
    ensure_checkpoint_dir(spark)
    positions = store.positions_table(spark, f"{base}/positions")
    rejected = VersionedTable(spark, f"{base}/rejected_files", REJECTED_SCHEMA, ("source",))
    reconciliation = VersionedTable(spark, f"{base}/reconciliation", RECONCILIATION_SCHEMA, ("source",))
    returns = VersionedTable(spark, f"{base}/returns", RETURNS_SCHEMA)
    quotes = conform_prices(equity_prices, bond_prices)
    prices = VersionedTable(spark, f"{base}/prices", quotes.schema, ("financial_type",))

    # One row for each file, fund and instrument.
    manifest = admitted_files(report_files).drop("repeated").checkpoint()
    lines = fingerprints(report_lines, ["file_id"]).withColumnRenamed("mark", "lines")
    current = {
        "files": fingerprints(manifest.join(lines, "file_id", "left"), ["source", "file_id"]),
        "stored": fingerprints(holdings, ["source"]),
        "quotes": fingerprints(quotes, list(INSTRUMENT_KEYS)),
    }
    marks, differing = {}, {}
    for name, now in current.items():
        now = now.checkpoint()
        marks[name] = VersionedTable(spark, f"{base}/marks/{name}", now.schema), now
        differing[name] = changed(marks[name][0].read(), now, [c for c in now.columns if c != "mark"]).checkpoint()

    funds = differing["files"].select("source").union(differing["stored"]).distinct().checkpoint()
    if not funds.isEmpty():
        due_files = manifest.join(funds, "source", "left_semi").select("file_id")
        parse = parse_reports(report_files.join(due_files, "file_id", "left_semi"), report_lines).materialized()
        unseen = funds.join(manifest, "source", "left_anti")
        rows = holdings.join(unseen, "source", "left_semi").select(*POSITION_COLUMNS)
        positions.replace(rows.unionByName(parse.positions()), emptied=funds)
        rejected.replace(parse.rejected_files(), emptied=funds)

    instruments = differing["quotes"]
    if not instruments.isEmpty():
        classes = instruments.select("financial_type").distinct()
        prices.replace(quotes.join(classes, "financial_type", "left_semi"), emptied=classes)

    holders = positions.read().join(instruments, list(INSTRUMENT_KEYS), "left_semi").select("source")
    due = funds.union(holders).distinct().checkpoint()
    if not due.isEmpty():
        held = positions.read().join(due, "source", "left_semi")
        wanted = non_cash(held).select(*INSTRUMENT_KEYS).distinct()
        daily = daily_prices(prices.read().join(wanted, list(INSTRUMENT_KEYS), "left_semi")).checkpoint()
        reconciliation.replace(reconcile_prices(held, daily, ordered=False), emptied=due)
        fresh = rate_of_return(fund_month_totals(held, month_open_prices(daily)))
        returns.replace(returns.read().join(due, "source", "left_anti").unionByName(fresh))
        report = reconciliation.read().orderBy(F.desc("fin_type"), "data_date", "source", "symbol")
        store.write_csv(report, f"{base}/recon_query_result.csv")
        store.write_csv(best_funds(returns.read()), f"{base}/fund_performance_query_result.csv", single_file=True)
    for table, now in marks.values():
        table.replace(now)

    by_month = reconciliation.read().groupBy(F.trunc("data_date", "month").alias("date_month")).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(F.col("ref_price_date").isNull()).alias("n_unpriced"),
        F.count_if(F.col("diff") != 0).alias("n_breaks"),
    )
    return best_funds(returns.read()).join(by_month, "date_month")
