"""Reconciliation jobs: holdings against reference prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import reconcile as ops
from fundlake.operators.comparable import split_adjusted
from fundlake.operators.pit import reconcile_as_known
from fundlake.plans import context
from fundlake.plans.prices import PRICES_CTE
from fundlake.sources.tables import read_table


def price_reconciliation(spark: SparkSession, folder: str, funds: Sequence[str] | None = None) -> DataFrame:
    """Every non-cash position with its last reference price and the break."""
    return ops.reconcile_prices(context.holdings(spark, folder), context.daily(spark, folder), funds=funds)


def price_reconciliation_one_fund(spark: SparkSession, folder: str, fund: str | None = None) -> DataFrame:
    """The reconciliation of one fund (by default the fund with the most rows)."""
    if fund is None:
        fund = largest_fund(spark, folder)
    return price_reconciliation(spark, folder, funds=[fund])


def largest_fund(spark: SparkSession, folder: str) -> str:
    """The fund with the most stored rows (ties to the smallest name)."""
    row = (
        context.holdings(spark, folder)
        .groupBy("source")
        .count()
        .orderBy(F.desc("count"), "source")
        .first()
    )
    return row["source"] if row else ""


def exact_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Priced-class positions with the reference price of exactly their report date."""
    return ops.exact_prices(context.holdings(spark, folder), context.daily(spark, folder))


def asof_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every position with the last reference price on or before its report date."""
    found = ops.asof_prices(context.holdings(spark, folder), context.daily(spark, folder))
    return found.select(
        "source", "data_date", "financial_type", "symbol", "matched_date", "matched_price"
    )


def _recon(spark: SparkSession, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    holdings = context.holdings(spark, folder, with_row_key="row_key" in keep)
    return ops.reconcile_prices(holdings, context.daily(spark, folder), keep=keep, ordered=False)


def split_adjusted_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation with reference prices from before a share split restated in new shares."""
    return split_adjusted(_recon(spark, folder), read_table(spark, folder, "splits"))


def stale_reference_prices(spark: SparkSession, folder: str, max_age_days: int = 5) -> DataFrame:
    """Reconciled positions priced from a reference price older than allowed."""
    return ops.stale_reference_prices(_recon(spark, folder), max_age_days)


def unpriced_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cash positions no reference price covers, with the reason."""
    return ops.unpriced_positions(_recon(spark, folder), context.daily(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fund and report date: how positions were priced and how large the breaks are."""
    return ops.reconciliation_summary(_recon(spark, folder))


def large_price_breaks(spark: SparkSession, folder: str, threshold_pct: float = 1.0) -> DataFrame:
    """Reconciled positions whose break exceeds a relative threshold."""
    return ops.large_price_breaks(_recon(spark, folder), threshold_pct)


def reconciliation_break_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's price break per instrument and report date, beside the previous one."""
    return ops.break_history(_recon(spark, folder))


def price_break_by_source_of_price(spark: SparkSession, folder: str, max_age_days: int = 5) -> DataFrame:
    """Breaks per fund and asset class by how old the reference price was."""
    age = F.datediff("data_date", "ref_price_date")
    size = F.abs("diff")
    percent = F.when(F.col("ref_price") != 0, size / F.abs("ref_price") * 100)
    origin = F.when(age == 0, "exact").when(age > max_age_days, "stale").otherwise("earlier")
    return (
        _recon(spark, folder).filter("ref_price_date is not null")
        .groupBy("source", "fin_type", origin.alias("price_origin"))
        .agg(
            F.count("*").alias("n_positions"), F.count_if(F.col("diff") != 0).alias("n_breaks"),
            F.sum(size).alias("sum_abs_diff"), F.max(size).alias("max_abs_diff"), F.avg(percent).alias("mean_break_pct"),
        )
    )


def report_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows of the ordered reconciliation report."""
    return price_reconciliation(spark, folder).limit(n)


def approx_break_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute breaks per fund."""
    return ops.break_quantiles(_recon(spark, folder))


def sampled_reconciliation(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable random sample of the reconciliation for spot checks."""
    recon = _recon(spark, folder, keep=["row_key"])
    return ops.sample_rows(recon, fraction, seed, "row_key").drop("row_key")


# Reference SQL (DuckDB dialect), written independently of the Spark plans:
# DuckDB's native ASOF JOIN against the sort-and-carry-forward plan above.

_RECON_CTE = f"""{PRICES_CTE}, recon AS (
  SELECT h.source, h.data_date, h.symbol, h.financial_type AS fin_type,
         d.price_date AS ref_price_date, d.price AS ref_price, h.price AS fund_price,
         h.price - d.price AS diff
  FROM (SELECT * FROM holdings WHERE financial_type IS NOT NULL AND financial_type <> 'CASH') h
  ASOF LEFT JOIN daily d
    ON h.financial_type = d.financial_type AND h.symbol = d.symbol AND h.data_date >= d.price_date
)"""

PRICE_RECONCILIATION_SQL = f"""WITH {_RECON_CTE}
SELECT * FROM recon ORDER BY fin_type DESC, data_date, source, symbol"""

PRICE_RECONCILIATION_ONE_FUND_SQL = f"""WITH {_RECON_CTE},
biggest AS (SELECT source FROM holdings GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
SELECT * FROM recon WHERE source = (SELECT source FROM biggest)
ORDER BY fin_type DESC, data_date, source, symbol"""

EXACT_PRICE_LOOKUP_SQL = f"""WITH {PRICES_CTE}
SELECT h.source, h.data_date, h.financial_type, h.symbol, d.price_date IS NOT NULL AS has_exact,
       d.price AS exact_price
FROM holdings h LEFT JOIN daily d
  ON h.financial_type = d.financial_type AND h.symbol = d.symbol AND h.data_date = d.price_date
WHERE h.financial_type IN ('Equities', 'Government Bond')"""

ASOF_PRICE_LOOKUP_SQL = f"""WITH {PRICES_CTE}
SELECT h.source, h.data_date, h.financial_type, h.symbol, d.price_date AS matched_date, d.price AS matched_price
FROM holdings h ASOF LEFT JOIN daily d
  ON h.financial_type = d.financial_type AND h.symbol = d.symbol AND h.data_date >= d.price_date"""

STALE_REFERENCE_PRICES_SQL = f"""WITH {_RECON_CTE}
SELECT *, CAST(data_date - ref_price_date AS INTEGER) AS age_days FROM recon
WHERE ref_price_date IS NOT NULL AND data_date - ref_price_date > 5"""

UNPRICED_POSITIONS_SQL = f"""WITH {_RECON_CTE}
SELECT source, data_date, fin_type, symbol, fund_price,
       CASE WHEN fin_type NOT IN ('Equities', 'Government Bond') THEN 'unknown_class'
            WHEN NOT EXISTS (SELECT 1 FROM daily d WHERE d.financial_type = r.fin_type AND d.symbol = r.symbol)
              THEN 'never_priced'
            ELSE 'not_yet_priced' END AS reason
FROM recon r WHERE ref_price_date IS NULL"""

RECONCILIATION_SUMMARY_SQL = f"""WITH {_RECON_CTE}
SELECT source, data_date, count(*) AS n_positions,
       count(*) FILTER (WHERE ref_price_date = data_date) AS n_exact,
       count(*) FILTER (WHERE ref_price_date < data_date) AS n_earlier,
       count(*) FILTER (WHERE ref_price_date IS NULL) AS n_unpriced,
       count(*) FILTER (WHERE diff IS NOT NULL AND diff <> 0) AS n_breaks,
       sum(abs(diff)) AS sum_abs_diff, max(abs(diff)) AS max_abs_diff
FROM recon GROUP BY source, data_date"""

RECONCILIATION_BREAK_HISTORY_SQL = f"""WITH {_RECON_CTE},
per_date AS (
  SELECT source, fin_type, symbol, data_date, count(*) AS n_rows, min(diff) AS diff, max(diff) AS max_diff
  FROM recon GROUP BY ALL
)
SELECT source, fin_type, symbol, data_date, n_rows, diff,
       lag(data_date) OVER w AS prev_date, lag(diff) OVER w AS prev_diff, diff - lag(diff) OVER w AS diff_change,
       diff <> max_diff AS diff_varies
FROM per_date WINDOW w AS (PARTITION BY source, fin_type, symbol ORDER BY data_date)"""

LARGE_PRICE_BREAKS_SQL = f"""WITH {_RECON_CTE}
SELECT *, diff / ref_price * 100 AS break_pct FROM recon
WHERE diff IS NOT NULL AND ref_price <> 0 AND abs(diff) / abs(ref_price) * 100 > 1.0"""


def point_in_time_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each landed position against the prices known when its report arrived."""
    parse = context.reports(spark, folder)
    rows = parse.positions_with_file().join(
        parse.manifest_ok.select("file_id", F.col("arrived_at").alias("known_at")), "file_id"
    )
    return reconcile_as_known(rows, context.prices(spark, folder))

PRICE_BREAK_BY_SOURCE_OF_PRICE_SQL = f"""WITH {_RECON_CTE}
SELECT source, fin_type,
       CASE WHEN ref_price_date = data_date THEN 'exact' WHEN data_date - ref_price_date > 5 THEN 'stale' ELSE 'earlier' END AS price_origin,
       count(*) AS n_positions, count(*) FILTER (diff <> 0) AS n_breaks, sum(abs(diff)) AS sum_abs_diff,
       max(abs(diff)) AS max_abs_diff, avg(abs(diff) / abs(ref_price) * 100) FILTER (ref_price <> 0) AS mean_break_pct
FROM recon WHERE ref_price_date IS NOT NULL GROUP BY ALL"""


SPLIT_ADJUSTED_RECONCILIATION_SQL = f"""
WITH recon AS (SELECT *, row_number() OVER () AS rid FROM ({PRICE_RECONCILIATION_SQL})),
factors AS (
  SELECT r.rid, product(s.old_shares / s.new_shares) AS factor
  FROM recon r JOIN (SELECT DISTINCT * FROM splits) s
    ON s.symbol = r.symbol AND s.ex_date > r.ref_price_date AND s.ex_date <= r.data_date AND r.fin_type = 'Equities'
  GROUP BY r.rid)
SELECT r.source, r.data_date, r.symbol, r.fin_type, r.ref_price_date, r.ref_price, r.fund_price,
       coalesce(f.factor, 1) AS split_factor, r.ref_price * coalesce(f.factor, 1) AS adj_ref_price,
       r.fund_price - r.ref_price * coalesce(f.factor, 1) AS adj_diff
FROM recon r LEFT JOIN factors f ON f.rid = r.rid"""
