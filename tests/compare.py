"""Helpers to compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from stockwise.sources.tables import TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return float(f"{v:.10g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return names, [tuple(norm(r[i]) for i in idx) for r in data]


def assert_same(df, con, sql):
    cols, got = rows_of_spark(df)
    names, want = rows_of_sql(con, sql, cols)
    assert sorted(names) == sorted(cols), (names, cols)
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        missing = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}\nonly spark: {extra}\nonly sql: {missing}")
