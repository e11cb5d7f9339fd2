"""Comparing a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import math
import os
from collections import Counter

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``folder``, named after the file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, float_digits: int = 6, sort_lists: bool = True):
    """A hashable, order-insensitive (for lists) normal form of a collected value."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(norm(x, float_digits, sort_lists) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, float_digits, sort_lists) for x in tuple(v))
    if isinstance(v, (list, tuple)):
        items = [norm(x, float_digits, sort_lists) for x in v]
        if sort_lists:
            items = sorted(items, key=repr)
        return tuple(items)
    return v


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def spark_rows(df, **kw) -> Counter:
    return Counter(tuple(norm(x, **kw) for x in r) for r in df.collect())


def duck_rows(con, sql: str, **kw) -> Counter:
    return Counter(tuple(norm(x, **kw) for x in r) for r in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )


def assert_same(df, con, sql: str, **kw) -> None:
    a, b = spark_rows(df, **kw), duck_rows(con, sql, **kw)
    assert a == b, diff(a, b)
