"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = [
    "match_rows",
    "season_files",
    "match_documents",
    "event_documents",
    "competition_seasons",
]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{scale_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def _close(a, b, rel=1e-9):
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    return a == b


def _sort_key(row):
    return tuple((x[0], str(x[1:])) for x in row)


def rows_equal(spark_rows, duck_rows, ordered: bool = False):
    """Multiset equality of two row lists, numbers within 1e-9 relative."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} vs sql {b}"
    return True, ""


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    ok, why = rows_equal(df.collect(), con.execute(sql).fetchall(), ordered)
    assert ok, why
