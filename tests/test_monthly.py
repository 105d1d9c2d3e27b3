"""A monthly run over changed inputs ends like a first run over them, and redoes only what depends on the change."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from fundlake.plans import monthly, performance, reconciliation, store
from fundlake.sources.store import positions_table, read_csv
from fundlake.sources.tables import TABLE_NAMES, read_table

from .conftest import table_folder


def bag(df):
    return collections.Counter(tuple(f"{x:.9g}" if isinstance(x, float) else str(x) for x in r) for r in df.collect())


def outputs(spark, base, result):
    recon = read_csv(spark, f"{base}/recon_query_result.csv", store.RECONCILIATION_EXPORT_SCHEMA)
    best = read_csv(spark, f"{base}/fund_performance_query_result.csv", store.BEST_FUND_EXPORT_SCHEMA)
    return [bag(result), bag(positions_table(spark, f"{base}/positions").read()), bag(recon), bag(best)]


def test_changed_inputs_end_like_a_first_run(spark, tmp_path, monkeypatch):
    folder = table_folder("odd")
    tables = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    kept, fresh = str(tmp_path / "kept"), str(tmp_path / "fresh")
    first = outputs(spark, kept, monthly.run_month(spark, kept, **tables))
    refreshed = store.idempotent_refresh(spark, folder)
    assert first[1] == bag(refreshed) and sum(first[0].values()) > 0

    # The same reports come out of the plain jobs over the refreshed positions.
    joined = str(tmp_path / "tables")
    refreshed.write.parquet(f"{joined}/holdings.parquet")
    for name in ("equity_prices", "bond_prices"):
        tables[name].write.parquet(f"{joined}/{name}.parquet")
    assert first[2] == bag(reconciliation.price_reconciliation(spark, joined))
    assert first[3] == bag(performance.best_fund(spark, joined))

    # One file is withdrawn, one corrected, one fund loses all its files, one instrument's quotes change.
    files = monthly.admitted_files(tables["report_files"]).orderBy("file_id").select("file_id", "source").collect()
    gone = {files[0]["file_id"]} | {r["file_id"] for r in files if r["source"] == files[-1]["source"]}
    corrected = next(r["file_id"] for r in files if r["file_id"] not in gone)
    symbol = tables["equity_prices"].agg(F.min("symbol")).first()[0]
    changed = tables | {
        "report_files": tables["report_files"].filter(~F.col("file_id").isin(*gone)),
        "report_lines": tables["report_lines"].filter((F.col("file_id") != corrected) | (F.col("line_no") != 2)),
        "equity_prices": tables["equity_prices"].withColumn("price", F.when(F.col("symbol") == symbol, 1.5).otherwise(F.col("price"))),
    }
    parsed = []
    parse = monthly.parse_reports
    monkeypatch.setattr(monthly, "parse_reports", lambda f, lines: parsed.append(f.count()) or parse(f, lines))
    again = outputs(spark, kept, monthly.run_month(spark, kept, **changed))
    # Without a change no file is parsed.
    assert outputs(spark, kept, monthly.run_month(spark, kept, **changed)) == again and len(parsed) == 1
    assert parsed[0] < len(files) - len(gone)
    assert again == outputs(spark, fresh, monthly.run_month(spark, fresh, **changed)) and again != first
