"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def _sort_key(row):
    return repr(tuple(_norm(v, 1) if isinstance(v, float) else v for v in row))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(v, 12) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(data_dir, sql):
    con = duck(data_dir)
    return sorted((tuple(_norm(v, 12) for v in r) for r in con.sql(sql).fetchall()), key=_sort_key)


def assert_same(df, data_dir, sql, rel=1e-7):
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not diff, diff[:5]
