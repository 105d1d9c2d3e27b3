"""Fund performance jobs: totals, returns, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import comparable
from fundlake.operators import performance as ops
from fundlake.plans import context
from fundlake.plans.prices import PRICES_CTE
from fundlake.sources.tables import read_table


def fund_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per fund and month: P/L, closing value, opening value, unpriced rows."""
    return ops.fund_month_totals(context.holdings(spark, folder), context.month_open(spark, folder))


def fund_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rate of return of every fund, same-month opening prices."""
    return ops.rate_of_return(fund_month_totals(spark, folder))


def fund_returns_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fund returns where each position meets every month's opening price."""
    totals = ops.fund_month_totals_all_months(context.holdings(spark, folder), context.month_open(spark, folder))
    return ops.rate_of_return(totals)


def best_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Best-performing fund of each month."""
    return ops.best_funds(fund_returns(spark, folder))


def best_fund_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Best fund of each month under the every-month opening-price meaning."""
    return ops.best_funds(fund_returns_all_months(spark, folder))


def top_k_funds(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best funds of each month."""
    return ops.top_k_funds(fund_returns(spark, folder), k)


def fund_rank_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every fund ranked within each month."""
    return ops.fund_rank_per_month(fund_returns(spark, folder))


def opening_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cash positions with their month's opening price and opening-price history."""
    return ops.opening_price_lookup(context.holdings(spark, folder), context.month_open(spark, folder))


def cumulative_fund_return(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-linked cumulative return of each fund to date."""
    return ops.cumulative_returns(fund_returns(spark, folder))


def return_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """How much each instrument contributed to its fund's monthly return."""
    return ops.return_contributions(context.holdings(spark, folder), context.month_open(spark, folder))


def fund_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each fund's book bought or sold since its previous monthly report."""
    return ops.fund_turnover(context.holdings(spark, folder), context.month_open(spark, folder))


def comparable_fund_returns(spark: SparkSession, folder: str, currency: str = "USD") -> DataFrame:
    """Monthly fund returns in one currency, adjusted for share splits."""
    positions = context.holdings(spark, folder)
    last_day = positions.agg(F.last_day(F.max("data_date"))).first()[0]
    rates = comparable.daily_rates(read_table(spark, folder, "fx_rates"), last_day)
    return comparable.comparable_returns(
        positions, context.month_open(spark, folder), read_table(spark, folder, "instruments"), rates,
        read_table(spark, folder, "splits"), currency,
    )


# Reference SQL (DuckDB dialect), written independently of the Spark plans:
# the all-months meaning is stated as the plain fan-out join it describes.

_TOTALS_CTE = f"""{PRICES_CTE}, pos AS (
  SELECT *, CAST(date_trunc('month', data_date) AS DATE) AS date_month FROM holdings
  WHERE financial_type IS NOT NULL AND financial_type <> 'CASH'
), totals AS (
  SELECT p.source, p.date_month, sum(p.realised_pl) AS total_pl, sum(p.market_value) AS fund_mv_end,
         sum(p.quantity * o.open_price) AS fund_mv_start,
         count(*) FILTER (WHERE p.quantity IS NULL OR o.open_price IS NULL) AS n_unpriced
  FROM pos p LEFT JOIN month_open o
    ON p.financial_type = o.financial_type AND p.symbol = o.symbol AND p.date_month = o.date_month
  GROUP BY p.source, p.date_month
), returns AS (
  SELECT source, date_month, total_pl, fund_mv_end, fund_mv_start,
         (fund_mv_end - fund_mv_start + total_pl) / nullif(fund_mv_start, 0) * 100 AS rate_of_return,
         n_unpriced
  FROM totals
), pos_id AS (
  SELECT *, row_number() OVER () AS rid FROM pos
), fanout AS (
  SELECT p.rid, p.source, p.date_month, p.realised_pl, p.market_value, p.quantity, o.open_price,
         o.symbol IS NOT NULL AS matched
  FROM pos_id p LEFT JOIN month_open o ON p.financial_type = o.financial_type AND p.symbol = o.symbol
), returns_all AS (
  SELECT source, date_month, total_pl, fund_mv_end, fund_mv_start,
         (fund_mv_end - fund_mv_start + total_pl) / nullif(fund_mv_start, 0) * 100 AS rate_of_return,
         n_unpriced
  FROM (
    SELECT source, date_month, sum(realised_pl) AS total_pl, sum(market_value) AS fund_mv_end,
           sum(quantity * open_price) AS fund_mv_start,
           count(DISTINCT rid) FILTER (WHERE NOT matched) AS n_unpriced
    FROM fanout GROUP BY source, date_month)
)"""

FUND_MONTH_TOTALS_SQL = f"WITH {_TOTALS_CTE} SELECT * FROM totals"

FUND_RETURNS_SQL = f"WITH {_TOTALS_CTE} SELECT * FROM returns"

FUND_RETURNS_ALL_MONTHS_SQL = f"WITH {_TOTALS_CTE} SELECT * FROM returns_all"

_BEST = """SELECT date_month, source AS fund_name, rate_of_return FROM (
  SELECT *, row_number() OVER (PARTITION BY date_month ORDER BY rate_of_return DESC NULLS LAST, source) AS rn
  FROM {src}) WHERE rn = 1 ORDER BY date_month"""

BEST_FUND_SQL = f"WITH {_TOTALS_CTE} " + _BEST.format(src="returns")

BEST_FUND_ALL_MONTHS_SQL = f"WITH {_TOTALS_CTE} " + _BEST.format(src="returns_all")

TOP_K_FUNDS_SQL = f"""WITH {_TOTALS_CTE}
SELECT date_month, CAST(rn AS INTEGER) AS rank, source, rate_of_return FROM (
  SELECT *, row_number() OVER (PARTITION BY date_month ORDER BY rate_of_return DESC NULLS LAST, source) AS rn
  FROM returns) WHERE rn <= 3"""

FUND_RANK_PER_MONTH_SQL = f"""WITH {_TOTALS_CTE}
SELECT source, date_month, rate_of_return,
       CAST(row_number() OVER (PARTITION BY date_month ORDER BY rate_of_return DESC NULLS LAST, source) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY date_month) AS n_funds
FROM returns"""

OPENING_PRICE_LOOKUP_SQL = f"""WITH {_TOTALS_CTE},
hist AS (SELECT financial_type, symbol, count(*) AS n, sum(open_price) AS s FROM month_open GROUP BY 1, 2)
SELECT p.source, p.data_date, p.financial_type, p.symbol, o.open_date, o.open_price,
       coalesce(h.n, 0) AS n_open_months, h.s AS sum_open_prices
FROM pos p
LEFT JOIN month_open o ON p.financial_type = o.financial_type AND p.symbol = o.symbol AND p.date_month = o.date_month
LEFT JOIN hist h ON p.financial_type = h.financial_type AND p.symbol = h.symbol"""

CUMULATIVE_FUND_RETURN_SQL = f"""WITH {_TOTALS_CTE}
SELECT r.source, r.date_month, r.rate_of_return,
       coalesce((SELECT (product(1 + x.rate_of_return / 100) - 1) * 100 FROM returns x
                 WHERE x.source = r.source AND x.date_month <= r.date_month AND x.rate_of_return IS NOT NULL), 0)
         AS cum_return,
       (SELECT count(x.rate_of_return) FROM returns x WHERE x.source = r.source AND x.date_month <= r.date_month)
         AS n_months_used
FROM returns r"""


RETURN_CONTRIBUTIONS_SQL = f"""WITH {_TOTALS_CTE}
SELECT p.source, p.date_month, p.financial_type, p.symbol, sum(p.realised_pl) AS total_pl,
       sum(p.market_value) AS mv_end, sum(p.quantity * o.open_price) AS mv_start,
       CASE WHEN any_value(r.rate_of_return) IS NOT NULL THEN
         (coalesce(sum(p.market_value), 0) - coalesce(sum(p.quantity * o.open_price), 0) + coalesce(sum(p.realised_pl), 0))
         / any_value(r.fund_mv_start) * 100 END AS contribution
FROM pos p
JOIN returns r ON p.source = r.source AND p.date_month = r.date_month
LEFT JOIN month_open o ON p.financial_type = o.financial_type AND p.symbol = o.symbol AND p.date_month = o.date_month
GROUP BY p.source, p.date_month, p.financial_type, p.symbol"""

FUND_TURNOVER_SQL = f"""WITH {_TOTALS_CTE},
once AS (SELECT DISTINCT * FROM pos),
reports AS (SELECT source, date_month, max(data_date) AS day FROM once GROUP BY ALL),
pairs AS (
  SELECT r.source, r.date_month, r.day, (
    SELECT max(e.date_month) FROM reports e WHERE e.source = r.source AND e.date_month < r.date_month) AS prev_month
  FROM reports r),
held AS (SELECT source, data_date, financial_type, symbol, sum(quantity) AS q FROM once GROUP BY ALL),
now_held AS (
  SELECT p.source, p.date_month, h.financial_type, h.symbol, h.q, true AS here
  FROM pairs p JOIN held h ON h.source = p.source AND h.data_date = p.day WHERE p.prev_month IS NOT NULL),
old_held AS (
  SELECT p.source, p.date_month, h.financial_type, h.symbol, h.q, true AS here
  FROM pairs p JOIN reports e ON e.source = p.source AND e.date_month = p.prev_month
  JOIN held h ON h.source = p.source AND h.data_date = e.day),
moved AS (
  SELECT source, date_month, financial_type, symbol,
         CASE WHEN n.here THEN n.q ELSE 0 END AS q_now, CASE WHEN b.here THEN b.q ELSE 0 END AS q_old
  FROM now_held n FULL JOIN old_held b USING (source, date_month, financial_type, symbol)),
valued AS (
  SELECT m.*, o.open_price AS price, (m.q_now - m.q_old) * o.open_price AS change
  FROM moved m LEFT JOIN month_open o USING (financial_type, symbol, date_month)),
totals_moved AS (
  SELECT source, date_month, coalesce(sum(change) FILTER (WHERE change > 0), 0) AS bought,
         coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS sold,
         coalesce(sum(q_old * price) FILTER (WHERE change IS NOT NULL), 0) AS book_value,
         count(*) FILTER (WHERE change IS NULL) AS n_unvalued
  FROM valued GROUP BY ALL)
SELECT t.source, t.date_month, p.prev_month, bought, sold, book_value,
       (bought + sold) / nullif(book_value, 0) AS turnover, n_unvalued
FROM totals_moved t JOIN pairs p USING (source, date_month)"""

COMPARABLE_FUND_RETURNS_SQL = f"""WITH {_TOTALS_CTE},
listed AS (SELECT DISTINCT financial_type, symbol, currency FROM instruments),
rates AS (
  SELECT DISTINCT rate_date, currency, usd_rate FROM fx_rates
  UNION ALL SELECT DATE '0001-01-01', 'USD', 1.0),
split AS (SELECT DISTINCT symbol, ex_date, old_shares, new_shares FROM splits),
opened AS (
  SELECT p.*, o.open_date, o.open_price, l.currency FROM pos_id p
  LEFT JOIN listed l ON l.financial_type = p.financial_type AND l.symbol = p.symbol
  LEFT JOIN month_open o ON p.financial_type = o.financial_type AND p.symbol = o.symbol AND p.date_month = o.date_month),
factors AS (
  SELECT p.rid, product(s.old_shares / s.new_shares) AS factor FROM opened p JOIN split s
    ON s.symbol = p.symbol AND s.ex_date > p.open_date AND s.ex_date <= p.data_date AND p.financial_type = 'Equities'
  GROUP BY p.rid),
rated AS (
  SELECT p.*, e.usd_rate AS rate_end, b.usd_rate AS rate_start,
         p.quantity * p.open_price * coalesce(f.factor, 1) * b.usd_rate AS term
  FROM opened p
  ASOF LEFT JOIN rates e ON e.currency = p.currency AND e.rate_date <= p.data_date
  ASOF LEFT JOIN rates b ON b.currency = p.currency AND b.rate_date <= p.open_date
  LEFT JOIN factors f ON f.rid = p.rid),
summed AS (
  SELECT source, date_month, sum(realised_pl * rate_end) AS total_pl, sum(market_value * rate_end) AS fund_mv_end,
         sum(term) FILTER (WHERE rate_end IS NOT NULL) AS fund_mv_start,
         count(*) FILTER (WHERE rate_end IS NOT NULL AND term IS NULL) AS n_unpriced,
         count(*) FILTER (WHERE rate_end IS NULL) AS n_unconverted
  FROM rated GROUP BY source, date_month)
SELECT source, date_month, total_pl, fund_mv_end, fund_mv_start,
       (fund_mv_end - fund_mv_start + total_pl) / nullif(fund_mv_start, 0) * 100 AS rate_of_return,
       n_unpriced, n_unconverted
FROM summed"""
