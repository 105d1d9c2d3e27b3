"""Versioned tables keep the old rows until the new ones are complete; long
identifier chains end in one group; samples do not depend on storage."""

from __future__ import annotations

from fundlake.operators.identity import resolve_identities
from fundlake.sources.versions import VersionedTable


def test_readers_see_only_published_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k int, v string", ("k",))

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v string")

    def read():
        return sorted(tuple(r) for r in table.read().select("k", "v").collect())

    assert read() == []
    table.replace(rows((1, "a"), (2, "b")), 0)
    table.write(rows((2, "half")))  # a job that stops before publishing
    assert read() == [(1, "a"), (2, "b")]
    table.replace(rows((2, "c"), (2, "d")), 1)
    table.replace(rows((1, "again")), 1)  # a replay of a published version changes nothing
    assert read() == [(1, "a"), (2, "c"), (2, "d")]
    during = table.read()  # a reader that starts before a replacement and ends after it
    table.replace(rows((3, "e")), emptied=rows((1, "")))
    assert read() == [(2, "c"), (2, "d"), (3, "e")]
    assert sorted(map(tuple, during.collect())) == [(1, "a"), (2, "c"), (2, "d")]
    for i in range(5):
        table.replace(rows((4, str(i))))
    assert read() == [(2, "c"), (2, "d"), (3, "e"), (4, "4")]
    folders = [p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("place=")]
    assert len(folders) <= 5 and len(table.published()) <= 2
    table.replace(rows((1, "only")), whole=True)
    assert read() == [(1, "only")]


def test_chain_of_identifiers_is_one_group(spark):
    # Made-up identifiers; each row links two neighbours, in an order that travels badly.
    names = [f"id{(i * 131) % 300:03d}" for i in range(300)]
    links = spark.createDataFrame(list(zip(names, names[1:])) + [("alone", None)], "symbol string, inst_id string")
    groups = {(r["group_id"], r["group_size"]) for r in resolve_identities(links).collect()}
    assert groups == {("id000", 300), ("alone", 1)}


def test_many_small_partitions_share_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "k string, day date, v bigint", ("k", "day"))
    rows = spark.range(3000).selectExpr("concat('k', id % 50) k", "date_add(date'2020-01-31', cast(id div 50 as int)) day", "id v")
    table.replace(rows)
    table.replace(rows.filter("v < 10").withColumn("v", -rows["v"]), emptied=rows.filter("v >= 2990"))
    assert sorted(r["v"] for r in table.read().collect()) == [*range(-9, 1), *range(10, 2990)]
    assert len(list((tmp_path / "t").rglob("*.parquet"))) < 50
