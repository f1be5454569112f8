"""Run a DuckDB statement over a tables folder and compare with a DataFrame."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else None)
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "isoformat"):
        return ("t", str(v)[:19])
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return v


def _key(row):
    return tuple(repr(x) if not (isinstance(x, tuple) and x and x[0] == "f") else repr(round(x[1], 6))
                 for x in row)


def assert_same(df, sql_result, rel: float = 1e-9, ordered: bool = False):
    """Equal columns, row count and values; doubles within ``rel``."""
    left_cols = df.columns
    right_cols, right_rows = sql_result
    assert left_cols == right_cols, (left_cols, right_cols)
    left = [tuple(_norm(v) for v in r) for r in df.collect()]
    right = [tuple(_norm(v) for v in r) for r in right_rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for a, b in zip(left, right):
        for x, y, col in zip(a, b, left_cols):
            if isinstance(x, tuple) and x and x[0] == "f" and isinstance(y, tuple) and y[0] == "f":
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-12), (col, a, b)
            elif isinstance(x, tuple) and x and x[0] == "f" and isinstance(y, (int,)):
                assert math.isclose(x[1], y, rel_tol=rel), (col, a, b)
            else:
                assert x == y, (col, a, b)
