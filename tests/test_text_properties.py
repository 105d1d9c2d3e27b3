"""Property tests: the JVM-side text expressions agree with plain Python rules
on random strings (batched, one Spark job per example)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions.csvtext import split_fields
from fundlake.functions.naming import snake_case

from . import plain_parse

csv_lines = st.lists(st.text(alphabet='ab ,"', max_size=30), min_size=1, max_size=40)
names = st.lists(
    st.text(alphabet="aBcZ09 -_+/. éß()&", max_size=25), min_size=1, max_size=40
)


@settings(max_examples=12, deadline=None)
@given(lines=csv_lines)
def test_split_matches_left_to_right_quote_toggle(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_fields(F.col("s")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == plain_parse.split(s), s


@settings(max_examples=12, deadline=None)
@given(texts=names)
def test_snake_case_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["x"] for r in df.select("i", snake_case("s").alias("x")).collect()}
    for i, s in enumerate(texts):
        assert got[i] == plain_parse.snake(s), s
