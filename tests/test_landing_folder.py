"""Reading a real folder of delivered files gives the landing tables, and the
parse of those tables gives the positions the files hold."""

from __future__ import annotations

import os

from fundlake.sources.landing import file_manifest, read_landing_folder
from fundlake.functions.naming import shapes_of
from fundlake.plans.store import load_report_folder
from fundlake.sources.reports import parse_reports
from fundlake.sources.store import positions_table

# Made-up fund reports for the test; names and numbers are invented.
GOOD = (
    "FINANCIAL TYPE,SYMBOL,SECURITY NAME,ISIN,PRICE,QUANTITY,REALISED P/L,MARKET VALUE\r\n"
    'Equities,AAA,"Alpha, Inc.",,10.5,2,1.25,21\r\n'
    "Government Bond,XS0000000009,Bond 1% 2030 ,XS0000000009,99.5,3,0,298.5\r\n"
    "CASH,USDCURR,Cash,,,,,100\r\n"
)
REORDERED = (
    "SYMBOL,FINANCIAL TYPE,SECURITY NAME,SEDOL,QUANTITY,PRICE,MARKET VALUE,REALISED P/L\n"
    "BBB,Equities,Beta Corp,,4,5,20,-1\n"
    "\n"
)
BAD = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,ISIN,PRICE,QUANTITY,REALISED P/L,MARKET VALUE\nEquities,CCC,Gamma,,n/a,1,0,1\n"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_real_folder_round_trip(spark, tmp_path):
    root = str(tmp_path / "in")
    _write(f"{root}/Fund One.31-01-2024 holdings.csv", GOOD)
    _write(f"{root}/Fund-Two.2024-02-29.CSV", REORDERED)
    _write(f"{root}/Fund Three.20240331.csv", BAD)
    _write(f"{root}/notes.txt", "not a report\n")
    _write(f"{root}/archive/Fund One.31-01-2024 holdings.csv", GOOD)
    files, lines = read_landing_folder(spark, root)
    manifest = {r["file_name"]: r for r in file_manifest(files).collect()}
    assert set(manifest) == {"Fund One.31-01-2024 holdings.csv", "Fund-Two.2024-02-29.CSV", "Fund Three.20240331.csv"}
    assert manifest["Fund-Two.2024-02-29.CSV"]["source"] == "fund_two"
    parse = parse_reports(files, lines)
    rows = sorted((r["source"], r["symbol"], r["security_name"], r["price"], r["quantity"]) for r in parse.positions().collect())
    assert rows == [
        ("fund_one", "AAA", "Alpha, Inc.", 10.5, 2.0),
        ("fund_one", "USDCURR", "Cash", None, None),
        ("fund_one", "XS0000000009", "Bond 1% 2030 ", 99.5, 3.0),
        ("fund_two", "BBB", "Beta Corp", 5.0, 4.0),
    ]
    rejects = [(r["source"], r["reason"], r["n_bad_lines"]) for r in parse.rejected_files().collect()]
    assert rejects == [("fund_three", "bad_lines", 1)]


def test_folder_load_with_own_date_shape(spark, tmp_path):
    """A caller's date shape finds the first of two dates; other funds stay."""
    root, table = str(tmp_path / "reports"), str(tmp_path / "positions")
    _write(f"{root}/Kelp.20240131 sent 2024-02-05.csv", GOOD)
    _write(f"{root}/Reed.20240131.csv", BAD)
    rejected = load_report_folder(spark, root, table, date_shapes=[(r"\.(\d{8})", ["yyyyMMdd"])])
    assert [(r["source"], r["reason"]) for r in rejected.collect()] == [("reed", "bad_lines")]
    _write(f"{root}/Kelp.20240131 sent 2024-02-05.csv", REORDERED)
    os.rename(f"{root}/Reed.20240131.csv", f"{root}/Moss.20240229.csv")
    _write(f"{root}/Moss.20240229.csv", GOOD)
    load_report_folder(spark, root, table, date_shapes=[(r"\.(\d{8})", ["yyyyMMdd"])])
    rows = {(r["source"], str(r["data_date"]), r["symbol"]) for r in positions_table(spark, table).read().collect()}
    assert rows == {("kelp", "2024-01-31", "BBB"), *(("moss", "2024-02-29", s) for s in ("AAA", "USDCURR", "XS0000000009"))}


def test_number_before_a_second_carriage_return_is_bad(spark, tmp_path):
    _write(f"{tmp_path}/in/Kelp.20240131.csv", GOOD.replace("2,1.25,21\r\n", "2,1.25,21\r\r\n"))
    parse = parse_reports(*read_landing_folder(spark, f"{tmp_path}/in"))
    assert [r["n_bad_lines"] for r in parse.rejected_files().collect()] == [1]


def test_any_file_name_loads(spark, tmp_path):
    names = ["_Kelp.20240131.csv", ".Reed.20240131.csv", "Moss 100%.20240131.csv", "Fern+Ivy.2024-01-31 a b.csv", "%41sh.20240131.csv"]
    root = str(tmp_path / "the in+box")
    for name in names:
        _write(f"{root}/{name}", REORDERED)
    files, lines = read_landing_folder(spark, root)
    assert {r["file_name"] for r in files.collect()} == set(names)
    assert lines.select("file_id").distinct().count() == len(names)
    rejected = load_report_folder(spark, root, str(tmp_path / "t"), date_shapes=shapes_of([r"(\d{8})", r"(\d{4}-\d{2}-\d{2})"]))
    assert rejected.count() == 0
    rows = positions_table(spark, str(tmp_path / "t")).read().select("source", "data_date").collect()
    # A name that starts with a dot has no fund text before its first dot.
    assert {r["source"] for r in rows} == {"_kelp", "moss_100", "fern_ivy", "41sh"}
    assert {str(r["data_date"]) for r in rows} == {"2024-01-31"}
