"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from fundlake.sources.tables import REFERENCE_TABLE_NAMES, TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fundlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.environ.get("CHECKPOINT_DIR") or tempfile.mkdtemp(prefix="fundlake-tests-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES + REFERENCE_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    # Floats are rounded for sorting only; the comparison itself uses a tolerance.
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, duck_rel, ordered: bool = False) -> None:
    """Assert a Spark DataFrame and a DuckDB result hold the same rows."""
    s_cols = spark_df.columns
    d_cols = [d[0] for d in duck_rel.description]
    assert s_cols == d_cols, (s_cols, d_cols)
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (i, a, b)
