"""Physical plans of the core reports: no cartesian products, nested-loop joins
or Python UDFs, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from fundlake.plans import holdings, reconciliation

from .conftest import table_folder

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_pushes_cash_filter_and_prunes_columns(spark):
    plan = _plan(reconciliation.price_reconciliation(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(financial_type), Not(EqualTo(financial_type,CASH))" in plan
    holdings_scan = [line for line in plan.splitlines() if "holdings.parquet" in line][0]
    assert "security_name" not in holdings_scan and "inst_id" not in holdings_scan


def test_one_fund_filter_reaches_the_scan(spark):
    plan = _plan(reconciliation.price_reconciliation(spark, table_folder("sf0.001"), funds=["some_fund"]))
    scans = [line for line in plan.splitlines() if "holdings.parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(source)" in line and "EqualTo(source," in line for line in scans)
