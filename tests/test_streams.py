"""Streams restart from their checkpoints without losing or doubling rows.

All documents and events here, including the cut-off ones, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from refinery.plans.tracker_model import usable_events
from refinery.streaming.streams import (
    StreamTarget,
    ingest_movie_stream,
    read_latest_totals,
    silver_movie_stream,
    stream_files_table,
    stream_landing_texts,
    upsert_daily_steps,
)
from tests.rows import bronze, event, movie, tracker_bronze

FILES_DDL = "file_path STRING, modified_at TIMESTAMP, body STRING"
DOC = '{"movie": [{"Id": %d, "Title": "T", "RunTime": 90, "Extra": 1}, {"Id": %d}]}'


def _target(root: str, name: str) -> StreamTarget:
    return StreamTarget(f"{root}/{name}", f"{root}/_checkpoints/{name}")


def test_movie_file_stream_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="movie-stream-")
    landing = f"{root}/landing"
    first = spark.createDataFrame([("a/movie_1.json", None, DOC % (1, 2)),
                                   ("a/other.json", None, DOC % (8, 9))], FILES_DDL)
    first.coalesce(1).write.mode("append").parquet(landing)
    target = _target(root, "bronze")
    ingest_movie_stream(stream_files_table(spark, landing, FILES_DDL), target, "src")
    second = spark.createDataFrame([("b/movie_2.json", None, DOC % (3, 4)),
                                    ("b/movie_3.json", None, "{cut")], FILES_DDL)
    second.coalesce(1).write.mode("append").parquet(landing)
    # A restart with the same checkpoint picks up only the new file.
    ingest_movie_stream(stream_files_table(spark, landing, FILES_DDL), target, "src")
    rows = spark.read.parquet(target.output).collect()
    assert sorted(r.movies.Id for r in rows) == [1, 2, 3, 4]
    assert {r.status for r in rows} == {"new"}
    assert "Extra" not in rows[0].movies.asDict()


def test_movie_silver_stream_keeps_one_row_per_payload_across_batches(spark):
    root = tempfile.mkdtemp(prefix="movie-silver-stream-")
    source = f"{root}/bronze"
    a, b = movie(1, runtime=-7), movie(2, runtime=None)
    bronze(spark, [(a, "new"), (b, "new")]).coalesce(1).write.mode("append").parquet(source)
    schema = spark.read.parquet(source).schema
    target = _target(root, "silver")
    silver_movie_stream(stream_files_table(spark, source, schema), target)
    bronze(spark, [(a, "new"), (movie(3), "loaded")]).coalesce(1).write.mode("append").parquet(source)
    silver_movie_stream(stream_files_table(spark, source, schema), target)
    rows = spark.read.parquet(target.output).collect()
    assert [(r.movie_id, r.RunTime) for r in rows] == [(1, 7)]


def test_daily_steps_stream_matches_batch_totals(spark):
    root = tempfile.mkdtemp(prefix="steps-stream-")
    source = f"{root}/bronze"
    day = dt.datetime(2026, 1, 5, 9)
    first = [(event("1", steps=5, time="2026-01-05 08:00:00"), "new", day),
             (event("1", steps=7, time="2026-01-05 09:00:00"), "loaded", day)]
    late = [(event("1", steps=5, time="2026-01-05 08:00:00"), "new", day),  # re-sent copy
            (event("1", steps=3, time="2026-01-02 08:00:00"), "new", day),  # days late
            (event("u-1"), "new", day), ("{cut", "new", day)]
    tracker_bronze(spark, first).coalesce(1).write.mode("append").parquet(source)
    schema = spark.read.parquet(source).schema
    target = _target(root, "daily")
    upsert_daily_steps(stream_files_table(spark, source, schema), target)
    tracker_bronze(spark, late).coalesce(1).write.mode("append").parquet(source)
    upsert_daily_steps(stream_files_table(spark, source, schema), target)
    got = {(r.device_id, r.event_date): (r.events, r.total_steps)
           for r in read_latest_totals(spark, target.output).collect()}
    batch = usable_events(spark.read.parquet(source)).groupBy("device_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("steps").alias("total_steps"))
    want = {(r.device_id, r.event_date): (r.events, r.total_steps) for r in batch.collect()}
    assert got == want == {(1, dt.date(2026, 1, 5)): (2, 12), (1, dt.date(2026, 1, 2)): (1, 3)}


def test_landing_folder_stream_reads_whole_files(spark):
    import json
    import os

    root = tempfile.mkdtemp(prefix="landing-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    with open(f"{landing}/movie_1.json", "w") as fh:
        json.dump({"movie": [{"Id": 1, "RunTime": 5}, {"Id": 2}]}, fh, indent=2)
    with open(f"{landing}/notes.txt", "w") as fh:
        fh.write("not a feed file")
    target = _target(root, "bronze")
    ingest_movie_stream(stream_landing_texts(spark, landing), target, "src")
    with open(f"{landing}/movie_2.json", "w") as fh:
        json.dump({"movie": [{"Id": 3}]}, fh, indent=2)
    ingest_movie_stream(stream_landing_texts(spark, landing), target, "src")
    ids = sorted(r.movies.Id for r in spark.read.parquet(target.output).collect())
    assert ids == [1, 2, 3]
