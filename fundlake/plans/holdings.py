"""Jobs over the stored positions: portfolio views and data-quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import holdings as ops
from fundlake.operators import quality
from fundlake.operators.identity import resolve_identities
from fundlake.operators.reconcile import non_cash
from fundlake.plans import context
from fundlake.schema import CASH


def _h(spark: SparkSession, folder: str) -> DataFrame:
    return context.holdings(spark, folder)


def non_cash_positions(spark: SparkSession, folder: str, classes: Sequence[str] = ()) -> DataFrame:
    """Stored positions that are not cash, optionally only some classes."""
    return non_cash(_h(spark, folder), classes)


def asset_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's market value by asset class per report date, with shares."""
    return ops.asset_class_mix(_h(spark, folder))


def instrument_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-fund exposure per instrument and report date."""
    return ops.instrument_exposure(_h(spark, folder))


def top_holdings_per_fund(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest non-cash positions of each fund and report date."""
    return ops.top_holdings(_h(spark, folder), k)


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments opened, closed or resized between consecutive reports."""
    return ops.position_changes(_h(spark, folder))


def positions_as_of(spark: SparkSession, folder: str, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Each fund's latest stored portfolio on or before a date."""
    return ops.positions_as_of(_h(spark, folder), as_of)


def missing_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Months inside each fund's history with no stored report."""
    return quality.missing_monthly_reports(_h(spark, folder))


def fund_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's reporting span, dates, missing months and rows."""
    return quality.fund_coverage(_h(spark, folder))


def duplicate_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments reported more than once by a fund on one date."""
    return quality.duplicate_positions(_h(spark, folder))


def report_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reports not dated on the calendar month end."""
    return quality.report_date_check(_h(spark, folder))


def bond_price_per_100_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bonds whose market value is not price times quantity over 100, with the scale used instead."""
    return quality.bond_price_per_100_check(_h(spark, folder))


def unknown_asset_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose asset class is not priced or cash."""
    return quality.unknown_asset_classes(_h(spark, folder))


def approx_distinct_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct funds that held each instrument."""
    return ops.approx_distinct_holders(_h(spark, folder))


def approx_top_held_instruments(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` instruments held most often."""
    return ops.most_held_instruments(_h(spark, folder), k)


def cross_fund_price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments several funds price differently on the same date."""
    return ops.cross_fund_price_dispersion(_h(spark, folder))


def fund_concentration(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per fund and report date: Herfindahl index and top-10 share of the non-cash book."""
    return ops.fund_concentration(_h(spark, folder), top)


def fund_nav_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's net asset value per report date, cash share and change since the previous report."""
    return ops.fund_nav_history(_h(spark, folder))


def instrument_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers grouped into instrument identities by the links positions make."""
    cols = ["financial_type", "symbol", "inst_id"]
    stored = _h(spark, folder).select(*cols)
    landed = context.reports(spark, folder).positions().select(*cols)
    rows = stored.unionByName(landed)
    rows = rows.filter(F.col("financial_type").isNull() | (F.col("financial_type") != CASH))
    return resolve_identities(rows)


# Reference SQL (DuckDB dialect) for the jobs above, written independently of
# the Spark plans; tests compare the two.

_NON_CASH = "financial_type IS NOT NULL AND financial_type <> 'CASH'"

NON_CASH_POSITIONS_SQL = f"SELECT * FROM holdings WHERE {_NON_CASH}"

ASSET_CLASS_MIX_SQL = """SELECT source, data_date, financial_type, market_value, n_rows,
       market_value / nullif(sum(market_value) OVER (PARTITION BY source, data_date), 0) AS share
FROM (SELECT source, data_date, financial_type, sum(market_value) AS market_value, count(*) AS n_rows
      FROM holdings GROUP BY ALL)"""

INSTRUMENT_EXPOSURE_SQL = f"""SELECT financial_type, symbol, data_date, count(DISTINCT source) AS n_funds,
       count(*) AS n_rows, sum(quantity) AS total_quantity, sum(market_value) AS total_market_value
FROM holdings WHERE {_NON_CASH} GROUP BY financial_type, symbol, data_date"""

TOP_HOLDINGS_PER_FUND_SQL = f"""WITH totals AS (
  SELECT source, data_date, sum(market_value) AS total FROM holdings GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, data_date ORDER BY market_value DESC, symbol) AS rn
  FROM holdings WHERE {_NON_CASH}
)
SELECT r.source, r.data_date, CAST(r.rn AS INTEGER) AS rank, r.financial_type, r.symbol, r.market_value,
       r.market_value / nullif(t.total, 0) AS weight
FROM ranked r JOIN totals t USING (source, data_date) WHERE r.rn <= 10"""

POSITION_CHANGES_SQL = f"""WITH rows AS (SELECT DISTINCT * FROM holdings WHERE {_NON_CASH}),
q AS (SELECT source, data_date, financial_type, symbol, sum(quantity) AS quantity FROM rows GROUP BY ALL),
dates AS (
  SELECT source, data_date, lag(data_date) OVER (PARTITION BY source ORDER BY data_date) AS prev_date
  FROM (SELECT DISTINCT source, data_date FROM rows)
), steps AS (SELECT * FROM dates WHERE prev_date IS NOT NULL),
keys AS (
  SELECT s.source, s.data_date, s.prev_date, q.financial_type, q.symbol
  FROM steps s JOIN q ON q.source = s.source AND q.data_date IN (s.data_date, s.prev_date)
  GROUP BY ALL
)
SELECT k.source, k.data_date, k.prev_date, k.financial_type, k.symbol,
       p.quantity AS prev_quantity, c.quantity AS quantity,
       CASE WHEN c.symbol IS NULL THEN 0 ELSE c.quantity END
         - CASE WHEN p.symbol IS NULL THEN 0 ELSE p.quantity END AS delta,
       CASE WHEN p.symbol IS NULL THEN 'opened' WHEN c.symbol IS NULL THEN 'closed'
            WHEN c.quantity IS NOT DISTINCT FROM p.quantity THEN 'unchanged' ELSE 'changed' END AS change
FROM keys k
LEFT JOIN q c ON c.source = k.source AND c.data_date = k.data_date
  AND c.financial_type = k.financial_type AND c.symbol = k.symbol
LEFT JOIN q p ON p.source = k.source AND p.data_date = k.prev_date
  AND p.financial_type = k.financial_type AND p.symbol = k.symbol"""

POSITIONS_AS_OF_SQL = """SELECT h.* FROM holdings h JOIN (
  SELECT source, max(data_date) AS d FROM holdings WHERE data_date <= DATE '2024-12-31' GROUP BY source
) l ON h.source = l.source AND h.data_date = l.d"""

_MONTHS_CTE = """present AS (SELECT DISTINCT source, CAST(date_trunc('month', data_date) AS DATE) AS date_month FROM holdings),
spans AS (SELECT source, min(date_month) AS f, max(date_month) AS l FROM present GROUP BY source),
missing AS (
  SELECT source, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS date_month FROM spans
  EXCEPT SELECT source, date_month FROM present
)"""

MISSING_MONTHLY_REPORTS_SQL = f"WITH {_MONTHS_CTE} SELECT * FROM missing"

FUND_COVERAGE_SQL = f"""WITH {_MONTHS_CTE}
SELECT h.source, min(data_date) AS first_date, max(data_date) AS last_date,
       count(DISTINCT data_date) AS n_report_dates,
       coalesce((SELECT count(*) FROM missing m WHERE m.source = h.source), 0) AS n_missing_months,
       count(*) AS n_rows, count(*) FILTER (WHERE {_NON_CASH}) AS n_non_cash
FROM holdings h GROUP BY h.source"""

DUPLICATE_POSITIONS_SQL = """SELECT source, data_date, financial_type, symbol, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM holdings x
          WHERE x.source = h.source AND x.data_date = h.data_date
            AND x.financial_type IS NOT DISTINCT FROM h.financial_type AND x.symbol = h.symbol)) AS n_distinct
FROM holdings h GROUP BY source, data_date, financial_type, symbol HAVING count(*) >= 2"""

REPORT_DATE_CHECK_SQL = """SELECT source, data_date, last_day(data_date) AS month_end,
       CAST(last_day(data_date) - data_date AS INTEGER) AS days_short, count(*) AS n_rows
FROM holdings GROUP BY source, data_date HAVING data_date <> last_day(data_date)"""

UNKNOWN_ASSET_CLASSES_SQL = """SELECT source, financial_type, count(*) AS n_rows, min(data_date) AS first_date,
       max(data_date) AS last_date
FROM holdings WHERE financial_type IS NULL OR financial_type NOT IN ('Equities', 'Government Bond', 'CASH')
GROUP BY source, financial_type"""

CROSS_FUND_PRICE_DISPERSION_SQL = f"""SELECT financial_type, symbol, data_date, count(DISTINCT source) AS n_funds,
       min(price) AS min_price, max(price) AS max_price,
       CASE WHEN min(price) > 0 THEN (max(price) - min(price)) / min(price) * 100 END AS spread_pct
FROM holdings WHERE {_NON_CASH} AND price IS NOT NULL
GROUP BY financial_type, symbol, data_date HAVING count(DISTINCT source) >= 2"""

FUND_CONCENTRATION_SQL = f"""WITH rows AS (
  SELECT source, data_date, symbol, market_value,
         market_value / nullif(sum(market_value) OVER (PARTITION BY source, data_date), 0) AS w,
         row_number() OVER (PARTITION BY source, data_date ORDER BY market_value DESC, symbol) AS rn
  FROM holdings WHERE {_NON_CASH} AND market_value IS NOT NULL
)
SELECT source, data_date, count(*) AS n_positions, sum(w * w) AS hhi,
       sum(CASE WHEN rn <= 10 THEN w END) AS top_share
FROM rows GROUP BY source, data_date"""

FUND_NAV_HISTORY_SQL = """WITH r AS (
  SELECT source, data_date, sum(market_value) AS nav,
         sum(market_value) FILTER (WHERE financial_type = 'CASH') AS cash, count(*) AS n_rows
  FROM holdings GROUP BY source, data_date
)
SELECT source, data_date, nav, coalesce(cash, 0) / nullif(nav, 0) AS cash_share, n_rows,
       lag(data_date) OVER w AS prev_date, nav - lag(nav) OVER w AS nav_change,
       (nav - lag(nav) OVER w) / nullif(lag(nav) OVER w, 0) * 100 AS nav_change_pct
FROM r WINDOW w AS (PARTITION BY source ORDER BY data_date)"""

BOND_PRICE_PER_100_CHECK_SQL = """
SELECT source, data_date, symbol, price, quantity, market_value, price * quantity / 100 AS expected,
       market_value / nullif(price * quantity, 0) AS factor,
       CASE WHEN abs(market_value - price * quantity) <= 1e-9 * abs(price * quantity) THEN 'unit' ELSE 'other' END AS scaling
FROM holdings
WHERE financial_type = 'Government Bond' AND abs(market_value - price * quantity / 100) > 1e-9 * abs(price * quantity / 100)"""
