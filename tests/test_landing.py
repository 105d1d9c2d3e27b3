"""The landing-area jobs against a plain-Python statement of the report rules."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.functions.naming import date_from_name, fund_from_name, snake_case

from . import plain_parse


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))

# The date shapes and, for each, whether month or day comes first if both are possible.
WRITTEN = ("%Y-%m-%d", "%m-%d-%Y", "%d-%m-%Y", "%m_%d_%Y", "%d_%m_%Y", "%Y%m%d")

# Made-up fund texts, one for each rule of snake case.
FUND_TEXTS = {
    "Osprey": "osprey",
    "north sea income": "north_sea_income",
    "Tidal-Wave": "tidal_wave",
    "BlueKite": "blue_kite",
    "R&D Ventures": "rd_ventures",
    "series7Growth": "series7_growth",
    "Été  Capital": "été_capital",
    "!?": None,
}


def dated_names():
    """File names of every fund text with every date shape, and what they must give."""
    days = (dt.date(2021, 11, 30), dt.date(2024, 2, 29), dt.date(2022, 5, 17))
    for number, (text, fund) in enumerate(FUND_TEXTS.items()):
        for shape in WRITTEN:
            day = days[number % len(days)]
            yield f"{text}.{day.strftime(shape)}{' rev 2' * (number % 2)}.csv", fund, day


# One made-up name for each remaining rule.
SPECIAL_NAMES = [
    ("Osprey.04-07-2022.csv", "osprey", dt.date(2022, 4, 7)),  # month first where both orders are dates
    ("Osprey.2023-02-30.csv", "osprey", None),  # no such day
    ("Osprey.2023-02-30 20230228.csv", "osprey", dt.date(2023, 2, 28)),  # a valid date of a later shape counts
    ("Osprey.20230228 2023-03-31.csv", "osprey", dt.date(2023, 3, 31)),  # shapes in order, not places
    ("Osprey.csv", "osprey", None),
    ("20230228", None, dt.date(2023, 2, 28)),  # nothing before a dot
]


def test_fund_and_date_from_names(spark):
    names = [*dated_names(), *SPECIAL_NAMES]
    df = spark.createDataFrame([(n,) for n, _, _ in names], "file_name string")
    got = df.select("file_name", fund_from_name("file_name").alias("f"), date_from_name("file_name").alias("d"))
    result = {r["file_name"]: (r["f"], r["d"]) for r in got.collect()}
    for name, fund, date in names:
        assert result[name] == (fund, date), name
        assert (plain_parse.fund(name), plain_parse.date(name)) == (fund, date), name


def test_snake_case_headers(spark):
    cases = {"REALISED P/L": "realised_pl", "Financial Type": "financial_type", "DATA_DATE": "data_date",
             "Market-Value": "market_value", "ISIN": "isin", "camelCase2X": "camel_case2_x"}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["s"] for r in df.select("raw", snake_case("raw").alias("s")).collect()}
    assert got == cases
