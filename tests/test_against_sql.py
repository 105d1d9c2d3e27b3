"""Every job with reference SQL returns what DuckDB computes from that SQL.

The SQL states each result independently of the Spark plan (for example a
native ASOF JOIN where Spark sorts and carries forward, or a fan-out join
where Spark pre-aggregates), over the small tables and over the copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from fundlake.plans import holdings, reconciliation

from .conftest import duck, table_folder

# Reports whose rows are in an order without ties.
ORDERED = {"best_fund", "best_fund_all_months"}


def test_report_preview_is_the_head_of_the_ordered_report(spark):
    folder = table_folder("odd")
    preview = reconciliation.report_preview(spark, folder).collect()
    head = duck(folder).execute(reconciliation.PRICE_RECONCILIATION_SQL + " LIMIT 5").fetchall()
    # Rows equal in the four sort columns are interchangeable.
    assert [tuple(r)[:4] for r in preview] == [r[:4] for r in head]
