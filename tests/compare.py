"""Helpers to compare a Spark result with the same query in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["day_logs", "uploads", "members", "csv_exports", "workout_kinds", "events"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), digits)
    return value


def rows_of_spark(df, digits=9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql, digits=9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=9):
    ours = rows_of_spark(df, digits)
    theirs = rows_of_duckdb(con, sql, digits)
    missing = theirs - ours
    extra = ours - theirs
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} only in Spark, e.g. {list(extra)[:3]}"
    )
