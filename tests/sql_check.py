"""Compare a Spark result with a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, naive_is_local: bool = True):
    if isinstance(v, dt.datetime):
        # Spark returns instants as naive times of the Python process's zone
        # (astimezone() reads a naive value that way); DuckDB's naive
        # timestamps are UTC wall-clock times.
        if v.tzinfo is None and not naive_is_local:
            return v
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, naive_is_local) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, naive_is_local)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, root: str, sql: str):
    """The Spark DataFrame and the SQL give the same bag of rows and columns."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, naive_is_local=False) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark row {g} != SQL row {w}"
