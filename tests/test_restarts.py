"""Streams over tables of several files, reruns on one store, and exact JSON kinds.

The rows are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refinery.plans import movie_files, movies, tracker
from refinery.sources.tables import TableStore, stored_schema
from refinery.streaming import jobs
from tests.rows import bronze, movie


@pytest.mark.parametrize("job,table", [
    (jobs.tracker_stream_ingest, "tracker_raw"),
    (jobs.tracker_stream_silver, "tracker_bronze"),
    (jobs.movie_stream_silver, "movie_bronze"),
])
def test_streams_read_tables_of_several_files(spark, tiny_dir, tmp_path, job, table):
    spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = job(spark, tiny_dir).count()
    assert rows > 0
    assert job(spark, str(tmp_path)).count() == rows


def test_tracker_reruns_on_one_store_add_nothing(spark, tiny_dir, tmp_path):
    bronze, users = (spark.read.parquet(f"{tiny_dir}/{t}.parquet") for t in ("tracker_bronze", "tracker_users"))
    first = tracker.run_tracker_job(TableStore(spark, f"{tmp_path}/full"), bronze, users).count()
    assert tracker.run_tracker_job(TableStore(spark, f"{tmp_path}/full"), bronze, users).count() == first
    added = tracker.run_tracker_increment(TableStore(spark, f"{tmp_path}/part"), bronze).count()
    assert added > 0
    assert tracker.run_tracker_increment(TableStore(spark, f"{tmp_path}/part"), bronze).count() == 0


def test_a_new_store_finds_the_newest_finished_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 2):
        store.write_version(spark.range(n), "numbers", register=False)
    again = TableStore(spark, str(tmp_path))
    assert again.exists("numbers") and again.read("numbers").count() == 2
    assert not again.exists("letters")


@pytest.mark.parametrize("still_open", [0, 3, 10])
def test_only_open_rows_are_written_again(spark, tmp_path, still_open):
    store = TableStore(spark, str(tmp_path), prefix=f"open_{still_open}_")
    store.write_open_version(spark.range(10), "numbers", F.col("id") < still_open)
    assert store.written["numbers"] == 10 and store.read("numbers").count() == 10
    closed = store.close_version(store.read_open("numbers").select((F.col("id") + 100).alias("id")), "numbers")
    expected = sorted([*range(still_open, 10), *range(100, 100 + still_open)])
    assert store.written["numbers"] == 10 + still_open
    again = TableStore(spark, str(tmp_path), prefix=f"open_{still_open}_")
    assert again.exists("numbers")
    for table in (closed, again.read("numbers"), spark.read.table(store.catalog_name("numbers"))):
        assert sorted(r.id for r in table.collect()) == expected
    again.append(spark.range(1), "numbers")
    assert spark.read.table(store.catalog_name("numbers")).count() == 11


def test_a_full_movie_run_counts_its_rows(spark, tmp_path):
    rows = [(movie(1), "new"), (movie(1), "new"), (movie(2, runtime=-95), "new"), (movie(3, runtime=None), "new")]
    run = movies.run_movie_job(TableStore(spark, str(tmp_path)), bronze(spark, rows))
    assert run.counts == {"bronze_rows": 4, "quarantined_rows": 1, "clean_movies": 1, "repaired_movies": 1}


def test_failed_reads_are_not_missing_tables(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("no Parquet file")
    with pytest.raises(Exception):
        stored_schema(spark, f"{tmp_path}/broken.parquet")
    assert stored_schema(spark, f"{tmp_path}/none") is None


def test_number_kinds_follow_the_text(spark):
    body = '{"movie": [{"a": 1234567.0, "b": 0.0, "c": 1e6, "d": 123456789012345678901234, "e": "1.5"}]}'
    files = spark.createDataFrame([("x/movie_1.json", body)], "file_path string, body string")
    kinds = {r.field: r.kinds for r in movie_files.field_profile(files).collect()}
    assert kinds == {"a": ["fraction"], "b": ["fraction"], "c": ["fraction"], "d": ["integer"], "e": ["string"]}


def test_text_after_an_object_is_malformed(spark):
    event = '{"device_id": "1", "steps": 2}'
    texts = [event, event + " ", event + " x", event + event, f"{event},{event}", '{"a": {"b": 1}}', '{"a": "}"}']
    parsed = tracker.parsed_events(spark.createDataFrame([(t,) for t in texts], "value string"))
    assert [r["_valid"] for r in parsed.collect()] == [True, True, False, False, False, True, True]
    bodies = [("movie_1", '{"movie": []}'), ("movie_2", '{"movie": []} x'), ("movie_3", '{"movie": []}{}')]
    audit = movie_files.file_audit(spark.createDataFrame(bodies, "file_path string, body string"))
    assert [r.readable for r in audit.orderBy("file_path").collect()] == [True, False, False]
