"""A plain-Python statement of the report rules, to check the Spark parse against.

It reads the small test tables into memory, so it is only for tests.
"""

from __future__ import annotations

import datetime as dt
import re

import duckdb

REQUIRED = ("financial_type", "symbol", "security_name", "price", "quantity", "realised_pl", "market_value")
NUMERIC = ("price", "quantity", "realised_pl", "market_value")
DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def snake(text: str) -> str:
    kept = "".join(ch for ch in text if ch.isalnum() or ch == "_" or ch.isspace() or ch == "-")
    joined = re.sub(r"[\s-]+", "_", kept)
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", joined).lower()


def fund(name: str):
    if "." not in name or name.startswith("."):
        return None
    s = snake(name.split(".", 1)[0])
    return s or None


def _try(fmt: str, text: str):
    try:
        d = dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None
    return d


def date(name: str):
    shapes = [
        (r"\d{4}-\d{2}-\d{2}", ["%Y-%m-%d"]),
        (r"\d{2}-\d{2}-\d{4}", ["%m-%d-%Y", "%d-%m-%Y"]),
        (r"\d{2}_\d{2}_\d{4}", ["%m_%d_%Y", "%d_%m_%Y"]),
        (r"\d{8}", ["%Y%m%d"]),
    ]
    for pattern, fmts in shapes:
        m = re.search(pattern, name, flags=re.ASCII)
        if not m:
            continue
        for fmt in fmts:
            d = _try(fmt, m.group(0))
            if d:
                return d
    return None


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(field: str, empty_as_null: bool = True):
    if field == "" and empty_as_null:
        return None
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        return field[1:-1].replace('""', '"')
    return field


def parse(folder: str):
    """Return (admitted files, positions with file_id, rejects, quarantined lines)."""
    con = duckdb.connect()
    files = con.execute(
        f"SELECT file_id, folder, file_name, arrived_at FROM '{folder}/report_files.parquet'"
    ).fetchall()
    lines: dict[int, dict[int, str]] = {}
    for fid, no, text in con.execute(f"SELECT file_id, line_no, line FROM '{folder}/report_lines.parquet'").fetchall():
        lines.setdefault(fid, {})[no] = text
    admitted = []
    for fid, folder_name, name, arrived in files:
        if folder_name != "in" or not name.lower().endswith(".csv"):
            continue
        src, d = fund(name), date(name)
        if d is not None and src is not None:
            admitted.append((fid, name, src, d, arrived))
    positions, rejects, quarantine = [], [], []
    for fid, name, src, d, _arrived in admitted:
        flines = {n: (t[:-1] if t.endswith("\r") else t) for n, t in lines.get(fid, {}).items()}
        non_empty = [n for n, t in flines.items() if t != ""]
        if not non_empty:
            rejects.append((fid, name, src, d, "empty", 0))
            continue
        header = [snake(unquote(f, False)) for f in split(flines.get(1, ""))]
        if not all(c in header for c in REQUIRED):
            rejects.append((fid, name, src, d, "bad_header", 0))
            continue
        rows, bad = [], 0
        for n in sorted(flines):
            if n == 1 or flines[n] == "":
                continue
            raw = split(flines[n])
            vals = [unquote(f) for f in raw]
            reason = None
            if len(raw) != len(header):
                reason = "field_count"
            else:
                for c in NUMERIC:
                    v = vals[header.index(c)]
                    if v is not None and not DECIMAL.match(v):
                        reason = "not_a_number"
                        break
            if reason:
                bad += 1
                quarantine.append((fid, n, lines[fid][n], reason))
                continue
            get = {c: vals[header.index(c)] for c in header[::-1]}
            inst = get.get("isin") if get.get("isin") is not None else get.get("sedol")
            rows.append(
                (
                    fid, d, get["financial_type"], get["symbol"], get["security_name"], inst,
                    *[None if get[c] is None else float(get[c]) for c in NUMERIC], src,
                )
            )
        if bad:
            rejects.append((fid, name, src, d, "bad_lines", bad))
        else:
            positions.extend(rows)
    return admitted, positions, rejects, quarantine
