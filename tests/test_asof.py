"""The as-of join keeps every left row, never looks ahead, and equals a brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.operators.asof import asof_join

BASE = dt.date(2024, 1, 1)

left_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 30)), min_size=0, max_size=25
)
right_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 30), st.one_of(st.none(), st.floats(0, 100))),
    min_size=0,
    max_size=25,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(left=left_rows, right=right_rows)
def test_asof_matches_brute_force(spark, left, right):
    ldf = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(days=d)) for i, (k, d) in enumerate(left)], "id int, k string, d date"
    )
    rdf = spark.createDataFrame(
        [(k, BASE + dt.timedelta(days=d), p) for k, d, p in right], "k string, pd date, p double"
    )
    got = asof_join(ldf, rdf, ["k"], "d", "pd", ["p"], matched_on="m").repartition(3)
    rows = {r["id"]: (r["m"], r["p"]) for r in got.collect()}
    assert len(rows) == len(left) == got.count()
    for i, (k, d) in enumerate(left):
        day = BASE + dt.timedelta(days=d)
        cands = [(BASE + dt.timedelta(days=rd), p) for rk, rd, p in right if rk == k and BASE + dt.timedelta(days=rd) <= day]
        want = max(cands, key=lambda c: c[0]) if cands else (None, None)
        assert rows[i] == want
        assert rows[i][0] is None or rows[i][0] <= day
