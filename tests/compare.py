"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from ourives.sources.schemas import SOURCE_TABLES


def duck(folder: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(sorted(norm(x) for x in v)) if v and not isinstance(v[0], (list, tuple)) else tuple(v)
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, float_tol=1e-6):
    cols = df.columns
    dcols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    a = Counter(rows_of_spark(df))
    b = Counter(rows_of_duck(con, sql))
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
                             f"only spark: {only_a}\nonly duckdb: {only_b}")
