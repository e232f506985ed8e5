"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from haulkpi.sources import TABLE_NAMES


def duck(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Same column names and the same multiset of rows (floats within tolerance)."""
    cols, expected = duck(sql, folder)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert len(got_rows) == len(expected), f"{len(got_rows)} rows != {len(expected)}"
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got_rows, expected):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: {a!r} != {b!r}\nrow {g}\nexpected {e}"
    return len(got_rows)
