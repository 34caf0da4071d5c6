"""Result comparison helpers: multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _split(row):
    exact, approx = [], []
    for v in row:
        n = _norm(v)
        if isinstance(n, float):
            approx.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(approx)


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t[0])


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-12, label=""):
    a = sorted((_split(r) for r in actual), key=_key)
    e = sorted((_split(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x[0] == y[0], f"{label}: {x} != {y}"
        for p, q in zip(x[1], y[1]):
            assert math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol), f"{label}: {x} != {y}"


def duckdb_rows(folder: str, sql: str, tables=("pageview_lines", "hourly_files", "follow_edges")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
