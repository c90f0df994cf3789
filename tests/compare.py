"""Comparing a Spark result with a DuckDB result, rows in any order."""

from __future__ import annotations

import math

import duckdb

TABLES = ["patients", "admissions", "observations", "readings", "doses", "visits", "quality", "predictions", "variables"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 5) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str) -> None:
    res = con.sql(sql)
    assert list(res.columns) == df.columns
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in row) for row in res.fetchall()), key=_key)
    assert len(got) == len(exp)
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b)]
    assert not bad, bad[:3]


def assert_rows(df, rows, columns=None) -> None:
    """Compare a DataFrame with expected rows (as tuples), in any order."""
    cols = columns or df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in row) for row in rows), key=_key)
    assert len(got) == len(exp), (got, exp)
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b)]
    assert not bad, bad[:3]
