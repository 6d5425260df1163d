"""Bronze ingest from the landing table: counts agree with the file audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refinery.plans import movie_files
from refinery.sources import load_table


def test_ingest_rows_match_audited_records(spark, small_dir):
    at = dt.datetime(2026, 7, 1, 23, 30)
    bronze = movie_files.movie_bronze_ingest(spark, small_dir, source="feed.test", at=at)
    audit = movie_files.movie_file_audit(spark, small_dir)
    assert bronze.count() == audit.agg(F.sum("records")).first()[0]
    row = bronze.first()
    assert (row.datasource, row.ingesttime, row.status, row.p_ingestdate) == (
        "feed.test", at, "new", dt.date(2026, 7, 1))
    names = [f.name for f in bronze.schema["movies"].dataType.fields]
    assert names == sorted(names) and "Tagline" in names


def test_rerun_with_the_same_clock_gives_the_same_table(spark, tiny_dir):
    at = dt.datetime(2026, 3, 3, 3, 3, 3)
    first = movie_files.movie_bronze_ingest(spark, tiny_dir, at=at)
    second = movie_files.movie_bronze_ingest(spark, tiny_dir, at=at)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_schema_evolution_widens_old_rows(spark, tiny_dir):
    old = load_table(spark, tiny_dir, "movie_bronze")
    widened = movie_files.movie_schema_evolution_ingest(spark, tiny_dir)
    assert "Tagline" in [f.name for f in widened.schema["movies"].dataType.fields]
    audit = movie_files.movie_file_audit(spark, tiny_dir).agg(F.sum("records")).first()[0]
    assert widened.count() == old.count() + audit
    assert widened.columns == old.columns
    tagged = widened.where(F.col("movies.Tagline").isNotNull())
    assert tagged.where(F.col("ingesttime").isin(
        [r[0] for r in old.select("ingesttime").distinct().collect()])).count() == 0
