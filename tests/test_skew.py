"""Hot keys: one payload and one device hold a third of all rows."""

from __future__ import annotations

import tempfile

import pytest

from refinery.plans import movies, tracker_reports
from tests.rows import bronze, event, movie, tracker_bronze, write_tables

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_payload_is_marked_and_deduplicated(skewed):
    spark = skewed
    hot = movie(27, runtime=-80)
    rows = [(hot, "new")] * 300 + [(hot, "loaded")] * 100
    rows += [(movie(1000 + i, runtime=i - 400), "new") for i in range(1, 801)]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="skew-"), movie_bronze=bronze(spark, rows))
    marked = movies.movie_bronze_status(spark, folder)
    counts = {r.status: r["count"] for r in marked.groupBy("status").count().collect()}
    assert counts == {"quarantined": 400 + 399, "loaded": 401}
    silver = movies.movie_silver(spark, folder)
    assert silver.count() == 801
    assert silver.where("movie_id = 27").first().RunTime == 80


def test_hot_device_sequences(skewed):
    spark = skewed
    times = [f"2026-01-0{1 + i // 200} {(i // 10) % 24:02d}:{i % 60:02d}:00" for i in range(600)]
    events = [(event("1007", steps=i, time=t), "new") for i, t in enumerate(times)]
    events += [(event(str(2000 + i), steps=1), "new") for i in range(300)]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="skew-"),
                          tracker_bronze=tracker_bronze(spark, events))
    changes = tracker_reports.tracker_step_changes(spark, folder)
    hot = changes.where("device_id = 1007")
    distinct = {r.value for r in hot.collect()}
    assert hot.count() == len(distinct)
    assert hot.where("prev_steps IS NULL").count() == 1
    assert hot.where("next_steps IS NULL").count() == 1
