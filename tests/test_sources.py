"""Landing files, documents and table writes (file contents are made up)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from refinery.plans import movie_files
from refinery.sources import (
    feed_documents,
    file_manifest,
    read_documents,
    read_landing_texts,
    read_records,
    register_table,
    write_table,
)

DOC = {"exported_at": "2026-01-01T00:00:00Z",
       "movie": [{"Id": 1, "Title": "A", "Budget": 1.5, "RunTime": 90,
                  "genres": [{"id": 1, "name": "Drama"}]},
                 {"Id": 2, "Title": "B", "Budget": 2, "RunTime": -5, "Tagline": "t"}]}


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/movie_archive")
    files = {
        "movie_1.json": json.dumps(DOC, indent=2),
        "movie_2.json": json.dumps(DOC, indent=2)[:40],
        "movie_3.json": "",
        "movie_4.json": json.dumps({"movie": []}),
        "manifest_1.json": json.dumps(DOC),
        "MOVIE_5.json": json.dumps(DOC),
        "movie_archive/old.json": json.dumps(DOC),
    }
    for name, text in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    return root


def test_manifest_lists_without_reading(spark, landing):
    listed = file_manifest(spark, landing, contains="movie_").collect()
    names = sorted(os.path.basename(r.file_path) for r in listed)
    # Spark's file scans skip zero-byte files, so the empty movie_3.json is not listed.
    assert names == ["movie_1.json", "movie_2.json", "movie_4.json"]
    assert all(r.length >= 0 and r.modified_at is not None for r in listed)


def test_multiline_read_keeps_only_valid_documents(spark, landing):
    docs = read_documents(spark, landing, glob="*movie_*")
    rows = docs.selectExpr("explode(movie) AS m").collect()
    assert sorted(r.m.Id for r in rows) == [1, 2]


def test_table_form_ingest_infers_every_key(spark, landing):
    texts = read_landing_texts(spark, landing)
    bronze = movie_files.ingest_documents(spark, texts, "src")
    payload = bronze.schema["movies"].dataType
    assert [f.name for f in payload.fields] == ["Budget", "Id", "RunTime", "Tagline", "Title",
                                               "genres"]
    assert payload["Budget"].dataType.typeName() == "double"
    assert payload["Id"].dataType.typeName() == "long"
    assert sorted(r.movies.Id for r in bronze.collect()) == [1, 2]
    assert feed_documents(texts).count() == 3


def test_file_audit_and_corrupt_reasons(spark, landing):
    texts = read_landing_texts(spark, landing)
    audit = {os.path.basename(r.file_path): (r.readable, r.records, r.distinct_ids)
             for r in movie_files.file_audit(texts).collect()}
    assert audit == {"movie_1.json": (True, 2, 2), "movie_2.json": (False, 0, 0),
                     "movie_4.json": (True, 0, 0)}
    blank = spark.createDataFrame([("x/movie_9.json", None, " \n")],
                                  "file_path STRING, modified_at TIMESTAMP, body STRING")
    reasons = {os.path.basename(r.file_path): r.reason
               for r in movie_files.corrupt_files(texts.unionByName(blank)).collect()}
    assert reasons == {"movie_2.json": "malformed", "movie_9.json": "empty",
                       "movie_4.json": "no_records"}


def test_field_profile_kinds(spark, landing):
    texts = read_landing_texts(spark, landing)
    profile = {r.field: (r.present, r.non_null, r.kinds)
               for r in movie_files.field_profile(texts).collect()}
    assert profile["Budget"] == (2, 2, ["fraction", "integer"])
    assert profile["genres"] == (1, 1, ["array"])
    assert profile["Tagline"] == (1, 1, ["string"])


def test_records_with_declared_schema(spark):
    path = tempfile.mkdtemp(prefix="records-")
    with open(f"{path}/part.json", "w") as fh:
        fh.write('{"value": "x", "source_file": "f"}\n{"value": "y"}\n')
    rows = read_records(spark, path, "value STRING, source_file STRING").collect()
    assert [(r.value, r.source_file) for r in rows] == [("x", "f"), ("y", None)]


def test_write_excludes_missing_columns_and_checks_appends(spark):
    path = tempfile.mkdtemp(prefix="write-") + "/t"
    df = spark.createDataFrame([(1, "a", "2026-01-01")], "a INT, b STRING, d STRING")
    write_table(df, path, "append", partition_by="d", exclude=["b", "not_there"])
    assert spark.read.parquet(path).columns == ["a", "d"]
    bad = spark.createDataFrame([("1", "2026-01-02")], "a STRING, d STRING")
    with pytest.raises(ValueError):
        write_table(bad, path, "append", partition_by="d")
    register_table(spark, "written_t", path, partitioned=True)
    assert spark.read.table("written_t").count() == 1
