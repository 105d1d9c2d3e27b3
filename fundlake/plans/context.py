"""Shared inputs of the jobs, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.prices import daily_prices, month_open_prices
from fundlake.sources.prices import conform_prices
from fundlake.sources.reports import ReportParse, parse_reports
from fundlake.sources.tables import read_holdings, read_table


def holdings(spark: SparkSession, folder: str, with_row_key: bool = False) -> DataFrame:
    return read_holdings(spark, folder, with_row_key)


def prices(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed long price table of the folder's two feeds."""
    return conform_prices(read_table(spark, folder, "equity_prices"), read_table(spark, folder, "bond_prices"))


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_prices(prices(spark, folder))


def month_open(spark: SparkSession, folder: str) -> DataFrame:
    return month_open_prices(daily(spark, folder))


def reports(spark: SparkSession, folder: str) -> ReportParse:
    """The parse of the folder's landing area."""
    return parse_reports(read_table(spark, folder, "report_files"), read_table(spark, folder, "report_lines"))
