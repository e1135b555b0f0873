"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("song_files", "listen_events", "load_runs")


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    mine = spark_rows(df)
    theirs = duckdb_rows(data_dir, sql)
    only_mine = mine - theirs
    only_theirs = theirs - mine
    assert not only_mine and not only_theirs, (
        f"{sum(only_mine.values())} rows only in Spark, e.g. {list(only_mine)[:3]}; "
        f"{sum(only_theirs.values())} only in SQL, e.g. {list(only_theirs)[:3]}"
    )
