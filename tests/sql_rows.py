"""Reference SQL over the stored tables in DuckDB, and comparison of its rows with Spark's."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from loamlens.schemas import TABLES


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a) == str(b)
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_matches_sql(sdf, con, sql: str, tol: float = 1e-9):
    """The Spark result equals the SQL result as a multiset of rows."""
    columns = sdf.columns
    got = [tuple(_norm(v) for v in r) for r in sdf.select(columns).collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in want_cols] == [c.lower() for c in columns], (want_cols, columns)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))

    def key(r):
        return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in r)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_same(a, b, tol) for a, b in zip(g, w)), (g, w)
