"""Exact results on a hand-sized portfolio (made-up funds, tickers and prices)."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.operators.performance import (
    best_funds,
    fund_month_totals,
    fund_month_totals_all_months,
    rate_of_return,
)
from fundlake.operators.prices import daily_prices, month_open_prices
from fundlake.operators.reconcile import reconcile_prices
from fundlake.schema import POSITIONS_SCHEMA

D = dt.date
EQ, GB = "Equities", "Government Bond"
BOND = "XS0000000001"

PRICES = [
    (EQ, "EQA", D(2024, 1, 2), 10.0), (EQ, "EQA", D(2024, 1, 31), 11.0), (EQ, "EQA", D(2024, 2, 1), 12.0),
    (EQ, "EQA", D(2024, 2, 27), 12.5), (EQ, "EQA", D(2024, 3, 1), 14.0),
    (EQ, "EQB", D(2024, 1, 3), 20.0), (EQ, "EQB", D(2024, 2, 2), 25.0),
    (GB, BOND, D(2024, 1, 2), 100.0), (GB, BOND, D(2024, 1, 30), 100.5),
]

JAN, FEB = D(2024, 1, 31), D(2024, 2, 29)
POSITIONS = [
    (JAN, EQ, "EQA", "A", None, 11.0, 10.0, 5.0, 110.0, "alpha"),
    (JAN, GB, BOND, "B", BOND, 101.0, 2.0, 0.0, 202.0, "alpha"),
    (JAN, "CASH", "USDCURR", "C", None, None, None, None, 500.0, "alpha"),
    (FEB, EQ, "EQA", "A", None, 13.0, 10.0, 0.0, 130.0, "alpha"),
    (JAN, EQ, "EQB", "B", None, 21.0, 5.0, 1.0, 105.0, "beta"),
    (FEB, EQ, "EQB", "B", None, 25.0, 5.0, 0.0, 125.0, "beta"),
    (FEB, EQ, "EQZ", "Z", None, 4.0, 10.0, 0.0, 40.0, "beta"),
    (FEB, "Option", "OPT1", "O", None, 3.0, 1.0, 0.0, 3.0, "gamma"),
]


@pytest.fixture(scope="module")
def frames(spark):
    prices = spark.createDataFrame(
        [(ft, s, d, dt.datetime.combine(d, dt.time(16)), p, dt.datetime.combine(d, dt.time(17))) for ft, s, d, p in PRICES],
        "financial_type string, symbol string, price_date date, price_time timestamp_ntz, price double, "
        "received_at timestamp_ntz",
    )
    return spark.createDataFrame(POSITIONS, POSITIONS_SCHEMA), daily_prices(prices)


def test_reconciliation_values(frames):
    positions, daily = frames
    got = [(r["source"], r["data_date"], r["symbol"], r["ref_price"], r["diff"]) for r in reconcile_prices(positions, daily).collect()]
    assert got == [
        ("gamma", FEB, "OPT1", None, None),
        ("alpha", JAN, BOND, 100.5, 0.5),
        ("alpha", JAN, "EQA", 11.0, 0.0),
        ("beta", JAN, "EQB", 20.0, 1.0),
        ("alpha", FEB, "EQA", 12.5, 0.5),
        ("beta", FEB, "EQB", 25.0, 0.0),
        ("beta", FEB, "EQZ", None, None),
    ]


def _returns(df):
    return {(r["source"], r["date_month"].month): (r["fund_mv_start"], r["fund_mv_end"], r["total_pl"], r["rate_of_return"])
            for r in df.collect()}


def test_same_month_and_all_months_returns(frames):
    positions, daily = frames
    opens = month_open_prices(daily)
    same = _returns(rate_of_return(fund_month_totals(positions, opens)))
    every = _returns(rate_of_return(fund_month_totals_all_months(positions, opens)))
    expect_same = {("alpha", 1): (300, 312, 5, 5.6667), ("beta", 1): (100, 105, 1, 6.0),
                   ("alpha", 2): (120, 130, 0, 8.3333), ("beta", 2): (125, 165, 0, 32.0)}
    expect_every = {("alpha", 1): (560, 532, 15, -2.3214), ("beta", 1): (225, 210, 2, -5.7778),
                    ("alpha", 2): (360, 390, 0, 8.3333), ("beta", 2): (225, 290, 0, 28.8889)}
    for got, want in ((same, expect_same), (every, expect_every)):
        for key, (start, end, pl, ror) in want.items():
            g = got[key]
            assert g[:3] == pytest.approx((start, end, pl))
            assert g[3] == pytest.approx(ror, abs=1e-4)
        assert got[("gamma", 2)][0] is None and got[("gamma", 2)][3] is None
    best_same = {r["date_month"].month: r["fund_name"] for r in best_funds(rate_of_return(fund_month_totals(positions, opens))).collect()}
    best_every = {
        r["date_month"].month: r["fund_name"]
        for r in best_funds(rate_of_return(fund_month_totals_all_months(positions, opens))).collect()
    }
    assert best_same == {1: "beta", 2: "beta"}
    assert best_every == {1: "alpha", 2: "beta"}
