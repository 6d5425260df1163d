"""Loads that follow one another into the same tables: upserts, landing folders, JSON lines.

The feed documents and rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from refinery.operators.quality import row_count
from refinery.plans import gold, landing, movie_files, movie_incremental, tracker
from refinery.sources.documents import infer_schema, read_landing_texts
from refinery.sources.tables import TableStore, read_path, read_table
from tests.rows import T0, bronze, event, movie


def test_inferred_types(spark):
    docs = spark.createDataFrame([
        ('{"a": 12.0, "b": null, "c": [], "d": 1, "VOID": {}, "f g": 2}',),
        ('{"a": 3, "d": "x"}',), ('{"z": 1} {"z": 1}',), ("[1]",), ("{",), (None,)], "body STRING")
    assert infer_schema(docs, "body").simpleString() == (
        "struct<VOID:void,a:double,b:void,c:array<void>,d:string,f g:bigint>")


def landed(folder, name: str, body: str) -> None:
    """Lands a made-up feed file."""
    (folder / "deep").mkdir(parents=True, exist_ok=True)
    (folder / "deep" / name).write_text(body)


def test_a_landing_folder_is_loaded_once_and_widens_the_tables(spark, tmp_path):
    folder, store = tmp_path / "landing", f"{tmp_path}/store"
    landed(folder, "movie_1 a.json", '{"movie": [{"Id": 1, "RunTime": 5, "Price": 4.5, "genres": [{"id": 1, "name": "Drama"}]}]}')
    landed(folder, "movie_2.json", '{"movie": [{"Id": 9}]} x')
    landed(folder, "other.json", '{"movie": [{"Id": 8, "RunTime": 1}]}')
    for _ in range(2):  # a new store each time, as after a restart
        silver = landing.run_movie_folder(TableStore(spark, store), str(folder))
        assert [(r.movie_id, r.RunTime) for r in silver.collect()] == [(1, 5)]
    landed(folder, "movie_3.json", '{"movie": [{"Id": 2, "RunTime": -4, "Tagline": "t"}, {"Id": 3}, 7, {"Id": 1, "RunTime": 5, '
           '"Price": 4.5, "genres": [{"id": 1, "name": "Drama"}]}]}')
    for _ in range(2):
        silver = landing.run_movie_folder(TableStore(spark, store), str(folder))
        assert {(r.movie_id, r.RunTime, r.movies.Tagline) for r in silver.collect()} == {(1, 5, None), (2, 4, "t")}
        assert silver.count() == 2
    statuses = [(r.movies and r.movies.Id, r.status) for r in read_table(spark, "movie_bronze").collect()]
    assert sorted(statuses, key=str) == [(1, "loaded"), (1, "loaded"), (2, "loaded"), (3, "new"), (None, "new")]


def test_a_load_that_stopped_before_its_rows_is_done_again(spark, tmp_path):
    files = spark.createDataFrame([("x/movie_1", T0, '{"movie": [{"Id": 1, "RunTime": 5}]}')],
                                  "file_path STRING, modified_at TIMESTAMP, body STRING")

    def stop(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        landing.load_once(TableStore(spark, str(tmp_path)), "movie_bronze", files, stop)
    for _ in range(2):
        assert landing.run_movie_landing(TableStore(spark, str(tmp_path)), files, at=T0).count() == 1
    again = files.withColumn("modified_at", F.lit(T0 + dt.timedelta(hours=1)))
    with pytest.raises(ValueError):  # two loads may not share a clock
        landing.run_movie_landing(TableStore(spark, str(tmp_path)), again, at=T0)
    assert landing.run_movie_landing(TableStore(spark, str(tmp_path)), again).count() == 1
    assert read_table(spark, "movie_bronze").count() == 2


def test_tracker_lines_are_loaded_once(spark, tmp_path):
    lines = spark.createDataFrame([(event("7"), "a"), (event("7"), "a"), (event("u-1"), "a"), ("{cut", "a")],
                                  "value STRING, source_file STRING")
    users = spark.createDataFrame([("u-1", "5", "n"), ("u-1", "6", "n")], "user_id STRING, device_id STRING, name STRING")
    more = lines.union(spark.createDataFrame([(event("8"), "b")], lines.schema))
    for raw, devices in ((lines, [5, 6, 7, 7]), (lines, [5, 6, 7, 7]), (more, [5, 6, 7, 7, 8])):
        silver = landing.run_tracker_landing(TableStore(spark, str(tmp_path)), raw, users)
        assert sorted(r.device_id for r in silver.collect()) == devices
    bronze = {(r.value, r.status) for r in read_table(spark, "tracker_bronze").collect()}
    assert ("{cut", "quarantined") in bronze and (event("u-1"), "loaded") in bronze
    assert read_table(spark, "tracker_bronze").count() == 5


def test_a_file_of_140_megabytes_gives_all_its_records(spark, tmp_path):
    path, text = tmp_path / "movie_big.json", "x" * 2000
    path.write_text('{"movie": [' + ",".join(f'{{"Id": {i}, "Overview": "{text}"}}' for i in range(70_000)) + "]}")
    assert path.stat().st_size > 140_000_000
    files = read_landing_texts(spark, str(tmp_path))
    audit = movie_files.file_audit(files).first()
    assert (audit.readable, audit.records, audit.distinct_ids) == (True, 70_000, 70_000)
    assert movie_files.ingest_documents(spark, files).agg(F.sum("movies.Id")).first()[0] == sum(range(70_000))


def test_odd_elements_leave_other_records_alone(spark):
    bodies = ['{"movie": [{"Price": 1.5}, 7, null, "x", {"Price": 2}]}', "{'movie': [{'Price': 3}]}", '{"movie": [{}]}]',
              '{"movie": [{}]}],[{}', '{"movie": {"Price": 1}}', '{"movie": [{"Price": NaN}]}']
    files = spark.createDataFrame([(f"movie_{i}", body) for i, body in enumerate(bodies)], "file_path STRING, body STRING")
    assert {r.file_path: (r.readable, r.records) for r in movie_files.file_audit(files).collect()} == {
        "movie_0": (True, 5), "movie_1": (False, 0), "movie_2": (False, 0), "movie_3": (False, 0), "movie_4": (True, 0),
        "movie_5": (False, 0)}
    assert [tuple(r) for r in movie_files.field_profile(files).collect()] == [("Price", 2, 2, ["fraction", "integer"])]
    prices = [r.movies and r.movies.Price for r in movie_files.ingest_documents(spark, files).collect()]
    assert prices == [1.5, None, None, None, 2.0]


def test_records_are_reconciled_by_value(spark):
    rows = bronze(spark, [(movie(1, "A"), "loaded"), (movie(1, "A"), "new"), (movie(2, "B"), "odd")])
    first, second = (json.loads(r) for r in rows.select(F.to_json("movies")).distinct().orderBy(F.to_json("movies"))
                     .toPandas().iloc[:, 0])
    bodies = [[first, first, {**first, "Id": 1.0, "Tagline": "t"}, {**first, "Title": "A "}], [{**second, "genres": None}, 7], []]
    files = spark.createDataFrame([(f"movie_{i}", json.dumps({"movie": b})) for i, b in enumerate(bodies)] + [("movie_3", "{")],
                                  "file_path STRING, body STRING")
    assert {tuple(r) for r in movie_files.reconcile(files, rows).collect()} == {
        ("movie_0", 4, 3, 1), ("movie_1", 2, 0, 2), ("movie_2", 0, 0, 0), ("movie_3", 0, 0, 0)}


def test_gold_keeps_records_without_genres_and_never_doubles(spark, tmp_path):
    rows = bronze(spark, [(movie(1, "A"), "new"), (movie(1, "A"), "new"), (movie(2, runtime=-3), "new"),
                          (movie(3, runtime=None), "new"), (movie(4), "loaded")])
    for _ in range(2):
        found = gold.build_gold(TableStore(spark, str(tmp_path)), rows).collect()
        assert sorted((r.movie_id, r.RunTime) for r in found) == [(1, 95), (2, 3)]
        assert all(r.genres is not None for r in found)


def test_json_lines_are_appended_to_tracker_bronze(spark, tmp_path):
    lines = spark.createDataFrame([(event("7"), "f"), (event("8"), "f")], "value STRING, source_file STRING")
    lines.write.json(f"{tmp_path}/lines")
    for _ in range(2):
        rows = tracker.ingest_tracker_lines(TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/lines", at=T0)
    assert rows.count() == read_path(spark, f"{tmp_path}/store/tracker_bronze").count() == 4
    assert rows.where("status = 'new' AND p_ingestdate = DATE'2026-01-01'").count() == 4


def test_a_stopped_replay_goes_on_where_it_ended(spark, tmp_path):
    days = [T0 + dt.timedelta(days=n) for n in range(3)]
    rows = bronze(spark, [(movie(1), "loaded"), (movie(1), "new"), (movie(2), "new"), (movie(3, runtime=None), "new"),
                          (movie(2), "new", days[1]), (movie(4), "new", days[1]), (movie(5), "new", days[2])])

    def state() -> tuple:
        store = TableStore(spark, str(tmp_path))
        assert store.exists("movie_silver") and store.exists("movie_replayed")
        silver = sorted(r.movie_id for r in store.read("movie_silver").collect())
        return silver, sorted((r.movies.Id, r.status) for r in store.read("movie_replayed").collect())

    movie_incremental.replay_by_day(TableStore(spark, str(tmp_path)), rows, until=T0.date())
    assert state() == ([1, 2], [(1, "loaded"), (2, "loaded"), (3, "new")])
    # The second run stops between its two appends.
    store = TableStore(spark, str(tmp_path))
    store.exists("movie_replay_silver")
    second = store.read("movie_replay_silver").where(F.col("run_date") == days[1].date())
    second.write.mode("append").parquet(store.path("movie_silver"))
    movie_incremental.replay_by_day(TableStore(spark, str(tmp_path)), rows)
    assert state() == ([1, 2, 4, 5], [(1, "loaded"), (2, "loaded"), (2, "loaded"), (3, "new"),
                                      (4, "loaded"), (5, "loaded")])
