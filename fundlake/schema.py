"""Column names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Asset classes as written in the reports; matching is exact (case and spaces count).
EQUITIES = "Equities"
GOVERNMENT_BOND = "Government Bond"
CASH = "CASH"
PRICED_CLASSES = (EQUITIES, GOVERNMENT_BOND)

# The ten columns of the consolidated positions table, in stored order.
POSITION_COLUMNS = (
    "data_date",
    "financial_type",
    "symbol",
    "security_name",
    "inst_id",
    "price",
    "quantity",
    "realised_pl",
    "market_value",
    "source",
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("data_date", T.DateType()),
        T.StructField("financial_type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("inst_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("realised_pl", T.DoubleType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)

# Report columns (after snake case) that every loadable report must carry.
REQUIRED_REPORT_COLUMNS = (
    "financial_type",
    "symbol",
    "security_name",
    "price",
    "quantity",
    "realised_pl",
    "market_value",
)
NUMERIC_REPORT_COLUMNS = ("price", "quantity", "realised_pl", "market_value")
STRING_REPORT_COLUMNS = ("financial_type", "symbol", "security_name")

# Long reference price table produced from the feeds.
PRICE_COLUMNS = ("financial_type", "symbol", "price_date", "price_time", "price", "received_at")

# Reconciliation report columns, in report order.
RECONCILIATION_COLUMNS = (
    "source",
    "data_date",
    "symbol",
    "fin_type",
    "ref_price_date",
    "ref_price",
    "fund_price",
    "diff",
)
