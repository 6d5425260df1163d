"""Builders for small, hand-made input rows (all values are made up for tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BRONZE_DDL = (
    "datasource STRING, ingesttime TIMESTAMP, movies STRUCT<Budget: DOUBLE, Id: BIGINT, "
    "OriginalLanguage: STRING, Overview: STRING, Price: DOUBLE, Revenue: DOUBLE, "
    "RunTime: BIGINT, Title: STRING, genres: ARRAY<STRUCT<id: BIGINT, name: STRING>>>, "
    "status STRING")
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def movie(id=1, title="Example", runtime=95, budget=2_500_000.0, revenue=9_000_000.0,
          price=4.5, language="en", overview="Invented.", genres=((1, "Drama"),)):
    """One payload as a tuple in field order."""
    g = None if genres is None else [(i, n) for i, n in genres]
    return (budget, id, language, overview, price, revenue, runtime, title, g)


def bronze(spark: SparkSession, rows) -> DataFrame:
    """Bronze rows from (payload, status) or (payload, status, ingesttime) tuples."""
    data = []
    for r in rows:
        payload, status = r[0], r[1]
        at = r[2] if len(r) > 2 else T0
        data.append(("test.source", at, payload, status))
    return spark.createDataFrame(data, BRONZE_DDL)


def tracker_bronze(spark: SparkSession, rows) -> DataFrame:
    """Tracker bronze from (value, status) or (value, status, ingesttime) tuples."""
    data = []
    for r in rows:
        at = r[2] if len(r) > 2 else T0
        data.append(("test.source", at, r[1], r[0], at.date()))
    return spark.createDataFrame(
        data, "datasource STRING, ingesttime TIMESTAMP, status STRING, value STRING, "
              "p_ingestdate DATE")


def event(device, steps=100, time="2026-01-01 10:00:00", name="Someone"):
    """An event text with the device field as given (a str, an int, or None)."""
    import json

    body = {"time": time, "name": name, "steps": steps, "day": 1, "month": 1, "hour": 10}
    if device is not ...:
        body["device_id"] = device
    return json.dumps(body)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Store DataFrames as ``<folder>/<name>.parquet`` like the input tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
