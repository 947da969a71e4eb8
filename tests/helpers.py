"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
        return False
    return a == b


def assert_rows_equal(actual, expected, ordered=False, tol=1e-9):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i} widths differ: {a} vs {e}"
        for x, y in zip(a, e):
            assert _close(x, y, tol), f"row {i} differs:\n  spark  {a}\n  duckdb {e}"


def assert_matches_sql(df, sql, data_dir, ordered=False, tol=1e-9):
    con = duck_connect(data_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], \
        f"columns differ: {df.columns} vs {rel.columns}"
    assert_rows_equal([tuple(r) for r in df.collect()], rel.fetchall(), ordered, tol)
