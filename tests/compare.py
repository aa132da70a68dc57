"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import math

import duckdb

TABLES = ("bank_registry", "registry_pages", "employer_ratings", "employer_ratings_alt", "complaint_extracts")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sortable(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return str(tuple(_sortable(y) for y in x))
    return str(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    cols, expected = duck(root, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = rows_of(spark_df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _close(g, e), (g, e)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
