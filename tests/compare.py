"""Order-insensitive comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["movie_files", "movie_bronze", "tracker_raw", "tracker_bronze", "tracker_users"]


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    """A hashable, precision-tolerant form of a result value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.6g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df: DataFrame) -> list:
    return [norm(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list:
    return [norm(r) for r in con.execute(sql).fetchall()]


def diff(left: list, right: list, limit: int = 3) -> str:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return (f"{len(left)} vs {len(right)} rows; only in Spark: {only_left}; "
            f"only in expected: {only_right}")
