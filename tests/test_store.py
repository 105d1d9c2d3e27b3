"""Laws of the jobs that write: appends keep duplicates, refreshes replace
only seen funds, reruns and restarts change nothing, exports read back."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from fundlake.operators.performance import fund_month_totals, rate_of_return
from fundlake.plans import context, performance, reconciliation, store
from fundlake.sources import store as table_store

from .conftest import table_folder


def bag(df):
    return collections.Counter(tuple((x is None, str(x)) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return table_folder("odd")


def test_seen_fund_with_only_rejected_files_ends_empty(spark, folder):
    parse = context.reports(spark, folder)
    loaded = {r["source"] for r in parse.positions().select("source").distinct().collect()}
    seen = {r["source"] for r in parse.manifest_ok.select("source").distinct().collect()}
    got = store.idempotent_refresh(spark, folder)
    present = {r["source"] for r in got.select("source").distinct().collect()}
    assert not ((seen - loaded) & present)


def test_upsert_report_months(spark, folder):
    got = store.upsert_report_months(spark, folder)
    parse = context.reports(spark, folder)
    accepted = parse.manifest_ok.join(parse.rejected_files().select("file_id"), "file_id", "left_anti")
    winners = accepted.groupBy("source", "data_date").agg(
        F.max(F.struct("arrived_at", "file_id")).getField("file_id").alias("file_id")
    )
    new_rows = parse.positions_with_file().join(winners.select("file_id"), "file_id", "left_semi").drop("file_id")
    old = context.holdings(spark, folder).join(winners.select("source", "data_date"), ["source", "data_date"], "left_anti")
    want = old.select(*new_rows.columns).unionByName(new_rows)
    assert bag(got) == bag(want)
    assert bag(store.upsert_report_months(spark, folder)) == bag(want)


def test_report_exports_read_back_equal(spark, folder):
    assert bag(store.reconciliation_report_export(spark, folder)) == bag(
        reconciliation.price_reconciliation(spark, folder)
    )
    assert store.best_fund_report_export(spark, folder).collect() == performance.best_fund(spark, folder).collect()


def test_incremental_returns_equal_full_recompute(spark, folder):
    got = store.incremental_fund_returns(spark, folder)
    merged = store.upsert_report_months(spark, folder)
    full = rate_of_return(fund_month_totals(merged, context.month_open(spark, folder)))
    assert sorted(got.columns) == sorted(full.columns)
    a = {(r["source"], r["date_month"]): r for r in got.collect()}
    b = {(r["source"], r["date_month"]): r for r in full.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("total_pl", "fund_mv_end", "fund_mv_start", "rate_of_return", "n_unpriced"):
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9), (k, c)


def test_consolidate_stacks_by_name(spark):
    from fundlake.sources.store import consolidate

    a = spark.createDataFrame([("x", 1.0)], "symbol string, price double")
    b = spark.createDataFrame([(2.0, "y", "z")], "price double, symbol string, inst_id string")
    rows = sorted(tuple(r) for r in consolidate([a, b, a]).select("symbol", "price", "inst_id").collect())
    assert rows == [("x", 1.0, None), ("x", 1.0, None), ("y", 2.0, "z")]


def test_exports_keep_every_value(spark, tmp_path):
    """Made-up rows with what comma-separated text loses most easily."""
    query = """
        SELECT * FROM VALUES
          (1, '', timestamp_ntz '2024-01-31 10:11:12.123456', array('a', 'b,"'), 0.1D, date '2024-01-31'),
          (2, 'two\nlines', timestamp_ntz '2024-01-31 00:00:00', array(), double('NaN'), null),
          (3, 'back\rhere', null, null, double('Infinity'), date '0999-12-31'),
          (4, null, null, array(null), null, null),
          (5, ' a, "b" \r\n', null, null, -1e-300D, null)
        AS t(id, note, at, parts, x, day)"""
    rows = spark.sql(query)
    table_store.write_csv(rows, str(tmp_path / "export.csv"))
    assert bag(table_store.read_csv(spark, str(tmp_path / "export.csv"), rows.schema)) == bag(rows)


def test_restatements_end_with_the_merge(spark, folder):
    from fundlake.operators.restatements import restatements
    from fundlake.sources.refresh import merged_rows, winning_files

    parse = context.reports(spark, folder).materialized()
    winners = {(r["source"], r["data_date"]) for r in winning_files(parse).collect()}
    sides = []
    for rows in (context.holdings(spark, folder), merged_rows(parse)):
        sums = collections.defaultdict(lambda: [None, None])
        for r in {tuple(r): r for r in rows.collect()}.values():
            held = sums[r["source"], r["data_date"], r["financial_type"], r["symbol"]]
            for i, amount in enumerate((r["quantity"], r["market_value"])):
                held[i] = amount if held[i] is None else held[i] + (amount or 0)
        sides.append({k: v for k, v in sums.items() if k[:2] in winners})
    stored, landed = sides
    dates = {k[:2] for k in stored}
    want = {k: "removed" for k in stored.keys() - landed.keys()}
    want |= {k: "added" for k in landed.keys() - stored.keys() if k[:2] in dates}
    for k in stored.keys() & landed.keys():
        if any((a is None) != (b is None) or (a is not None and abs(a - b) > 1e-9 * max(abs(a), abs(b)))
               for a, b in zip(stored[k], landed[k])):
            want[k] = "revised"
    found = store.report_restatements(spark, folder).collect()
    assert {tuple(r)[:4]: r["change"] for r in found} == want and len(found) == len(want) > 0
    merged = store.upsert_report_months(spark, folder)
    assert restatements(merged, merged_rows(parse), winning_files(parse)).isEmpty()
