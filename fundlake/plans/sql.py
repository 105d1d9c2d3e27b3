"""Ad hoc read-only SQL reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans import context
from fundlake.session import work_dir
from fundlake.sources.store import read_csv, write_csv
from fundlake.sources.tables import read_table

# Views every report can use.
CORE_VIEWS = ("positions", "prices", "daily_prices", "equity_prices", "bond_prices")

# A report people run often: each fund's positions by asset class, with how
# much of it the reference prices cover.
DEFAULT_REPORT = """
SELECT p.source, p.financial_type, count(*) AS n_positions,
       sum(p.market_value) AS market_value,
       count(d.price) AS n_priced_on_report_date
FROM positions p
LEFT JOIN daily_prices d
  ON d.financial_type = p.financial_type AND d.symbol = p.symbol AND d.price_date = p.data_date
GROUP BY p.source, p.financial_type
"""


def register_report_views(spark: SparkSession, folder: str, fund_views: bool = True) -> list[str]:
    """Register the core views and, optionally, one view per fund named
    ``fund_<source>``.  Fund names are data, so they are prefixed and can
    never replace a core view; names with other characters than letters, digits
    and ``_`` are written in backquotes in SQL.  Returns the registered names."""
    positions = context.holdings(spark, folder)
    views = {
        "positions": positions,
        "prices": context.prices(spark, folder),
        "daily_prices": context.daily(spark, folder),
        "equity_prices": read_table(spark, folder, "equity_prices"),
        "bond_prices": read_table(spark, folder, "bond_prices"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    names = list(views)
    if fund_views:
        # One small row per fund.
        for row in positions.select("source").distinct().collect():
            source = row["source"]
            if source:
                view = f"fund_{source}"
                quoted = view.replace("`", "``")
                positions.filter(F.col("source") == source).createOrReplaceTempView(f"`{quoted}`")
                names.append(view)
    return names


def run_report(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run one read-only query.  The text is first described, which fails for
    anything that is not a query (DDL, DML, commands), so nothing runs that
    could change a table."""
    text = sql_text.strip().rstrip(";")
    spark.sql(f"DESCRIBE QUERY {text}")
    return spark.sql(text)


# Rows and market value of every stored report.
REPORT_SIZES_SQL = """
SELECT source, data_date, count(*) AS n_rows, sum(market_value) AS market_value
FROM positions
GROUP BY source, data_date
ORDER BY source, data_date
"""


def sql_report_export(
    spark: SparkSession, folder: str, name: str = "report_sizes", text: str = REPORT_SIZES_SQL
) -> DataFrame:
    """Run a user's query and export its result as ``<name>_result.csv``.

    The query sees ``positions``, ``equity_prices`` and ``bond_prices``, and each
    fund's positions under the fund's own name.  An earlier export of the name is
    replaced.  Returns the file read back.
    """
    positions = context.holdings(spark, folder)
    views = {name: read_table(spark, folder, name) for name in ("equity_prices", "bond_prices")} | {"positions": positions}
    # Only funds that the text names need a view.
    named = positions.select("source").distinct().filter(F.contains(F.lit(text.lower()), F.lower("source")))
    for row in named.collect():
        if row["source"].lower() not in views:
            quoted = row["source"].replace("`", "``")
            positions.filter(F.col("source") == row["source"]).createOrReplaceTempView(f"`{quoted}`")
    for view, rows in views.items():
        rows.createOrReplaceTempView(view)
    result = run_report(spark, text)
    path = f"{work_dir(spark, 'sql_reports', folder)}/{name}_result.csv"
    write_csv(result, path)
    return read_csv(spark, path, result.schema)


def sql_report(spark: SparkSession, folder: str, sql_text: str = DEFAULT_REPORT) -> DataFrame:
    """Run a user's read-only SQL over positions, per-fund views and prices."""
    register_report_views(spark, folder)
    return run_report(spark, sql_text)
