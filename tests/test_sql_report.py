"""Ad hoc SQL reports run queries over the registered views and refuse anything else."""

from __future__ import annotations

import pytest

from fundlake.plans import sql

from .conftest import table_folder


def test_report_runs_over_views(spark):
    folder = table_folder("sf0.001")
    df = sql.sql_report(spark, folder, "SELECT source, count(*) AS n FROM positions GROUP BY source;")
    total = spark.read.parquet(f"{folder}/holdings.parquet").count()
    assert sum(r["n"] for r in df.collect()) == total
    names = sql.register_report_views(spark, folder)
    fund_views = [n for n in names if n.startswith("fund_")]
    assert fund_views
    assert set(sql.CORE_VIEWS) <= set(names)
    one = fund_views[0]
    n = spark.sql(f"SELECT count(*) FROM {one}").first()[0]
    assert n == spark.sql(f"SELECT count(*) FROM positions WHERE source = '{one[len('fund_'):]}'").first()[0]


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW positions", "CREATE TABLE t AS SELECT 1", "INSERT INTO t VALUES (1)", "SET spark.sql.ansi.enabled=false"],
)
def test_non_queries_are_refused(spark, statement):
    sql.register_report_views(spark, table_folder("sf0.001"), fund_views=False)
    with pytest.raises(Exception):
        sql.run_report(spark, statement)
    assert spark.catalog.tableExists("positions")


def test_export_runs_any_query_and_replaces_the_earlier_file(spark):
    folder = table_folder("sf0.001")
    sizes = sql.sql_report_export(spark, folder)
    assert sum(r["n_rows"] for r in sizes.collect()) == spark.read.parquet(f"{folder}/holdings.parquet").count()
    fund = sizes.first()["source"]
    text = f"SELECT symbol, price, ' a \"b\", ' AS note FROM `{fund}` ORDER BY price, symbol"
    for query in (text, text + " LIMIT 3"):
        exported = sql.sql_report_export(spark, folder, "own", query).collect()
        assert exported == spark.sql(query).collect()
    with pytest.raises(Exception):
        sql.sql_report_export(spark, folder, "own", "DROP VIEW positions")
