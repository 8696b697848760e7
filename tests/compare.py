"""Result comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ratings", "catalog_lines", "people", "readings", "purchases", "book_lines",
          "adjacency", "name_lines", "points", "rating_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((n[0], round(n[1], 6)) if n[0] == "f" else n for n in row)


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False,
              rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), with a relative float tolerance."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: repr(_key(r)))
        b = sorted(b, key=lambda r: repr(_key(r)))
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs: {x} != {y}"
    return True, ""
