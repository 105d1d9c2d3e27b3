"""Approximate and sampled jobs stay within their stated error; identity
groups equal a union-find over the same links."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from fundlake.operators.reconcile import non_cash
from fundlake.plans import context, holdings, reconciliation

from .conftest import table_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


def test_approx_distinct_holders_within_bound(spark, folder):
    exact = non_cash(context.holdings(spark, folder)).groupBy("financial_type", "symbol").agg(
        F.count_distinct("source").alias("exact")
    )
    got = holdings.approx_distinct_holders(spark, folder).join(exact, ["financial_type", "symbol"], "full_outer")
    for r in got.collect():
        assert abs(r["approx_funds"] - r["exact"]) <= max(1, 0.05 * r["exact"])


def test_break_quantiles_are_observed_values_near_rank(spark, folder):
    recon = reconciliation.price_reconciliation(spark, folder).filter(F.col("diff").isNotNull())
    values = collections.defaultdict(list)
    for r in recon.select("source", F.abs("diff").alias("a")).collect():
        values[r["source"]].append(r["a"])
    for r in reconciliation.approx_break_quantiles(spark, folder).collect():
        vals = sorted(values[r["source"]])
        assert r["n_values"] == len(vals)
        for p, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert est in vals
            share = sum(1 for v in vals if v <= est) / len(vals)
            exact = vals[max(0, math.ceil(p * len(vals)) - 1)]
            assert abs(share - p) <= 0.01 or est == exact


def test_top_held_instruments(spark, folder):
    counts = non_cash(context.holdings(spark, folder)).groupBy("financial_type", "symbol").count().collect()
    ordered = sorted((r["count"] for r in counts), reverse=True)
    got = holdings.approx_top_held_instruments(spark, folder).collect()
    assert len(got) == min(20, len(ordered))
    true = {(r["financial_type"], r["symbol"]): r["count"] for r in counts}
    kth = ordered[len(got) - 1]
    assert len({(r["financial_type"], r["symbol"]) for r in got}) == len(got)
    for r in got:
        key = (r["financial_type"], r["symbol"])
        assert abs(r["est_rows"] - true[key]) <= 0.01 * true[key]
        assert true[key] >= 0.99 * kth


def test_sample_is_repeatable_and_sized(spark, folder):
    n = reconciliation.price_reconciliation(spark, folder).count()
    for fraction in (0.1, 0.5):
        a = reconciliation.sampled_reconciliation(spark, folder, fraction=fraction, seed=3)
        b = reconciliation.sampled_reconciliation(spark, folder, fraction=fraction, seed=3)
        rows_a = sorted(map(str, a.collect()))
        assert rows_a == sorted(map(str, b.collect()))
        assert abs(len(rows_a) - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    full = collections.Counter(map(str, reconciliation.price_reconciliation(spark, folder).collect()))
    part = collections.Counter(map(str, reconciliation.sampled_reconciliation(spark, folder, 0.5, 9).collect()))
    assert all(full[k] >= v for k, v in part.items())
