"""Operators against brute-force versions on generated rows."""

from __future__ import annotations

import calendar
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from refinery.operators import (
    audit,
    dedup,
    merge_status,
    ordered,
    repair_by_lookup,
    split,
    split_not_null,
    stamp_ingest,
    unnest_envelope,
)
from refinery.operators.ranking import rank_first, top_k_with_ties
from refinery.operators.sequence import time_bucket, with_neighbors, with_session_start

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10_000), st.integers(-5, 5)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.sampled_from([1, 7, 60, 100_000]))
def test_neighbors_equal_a_plain_window(spark, rows, width):
    df = spark.createDataFrame(rows, "k INT, t LONG, v INT").withColumn(
        "ts", F.timestamp_seconds("t"))
    got = with_neighbors(df, ["k"], ["ts"], ["v"], time_bucket("ts", width))
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    cols = ["k", "t", "v", "prev_v", "next_v"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5_000)), min_size=1, max_size=50,
                unique=True),
       st.sampled_from([1, 13, 400, 100_000]), st.sampled_from([0, 30, 200]))
def test_session_start_equals_gaps_and_islands(spark, rows, width, gap):
    df = spark.createDataFrame(rows, "k INT, t LONG").withColumn("ts", F.timestamp_seconds("t"))
    got = {(r.k, r.t, r.session_start)
           for r in with_session_start(df, ["k"], ["ts"], "ts", gap,
                                       time_bucket("ts", width)).collect()}
    want = set()
    for k in {k for k, _ in rows}:
        start, last = None, None
        for t in sorted(t for kk, t in rows if kk == k):
            if last is None or t - last > gap:
                start = t
            want.add((k, t, start))
            last = t
    assert {(k, t, calendar.timegm(s.timetuple()) if s else None) for k, t, s in got} == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 30)), max_size=80), st.integers(1, 12))
def test_top_k_with_ties_equals_rank(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v LONG")
    got = {(r.id, r.rank) for r in top_k_with_ties(df, "v", k).collect()}
    present = [(i, v) for i, v in enumerate(values) if v is not None]
    want = {(i, 1 + sum(1 for _, u in present if u > v)) for i, v in present}
    assert got == {(i, r) for i, r in want if r <= k}


def test_rank_first_orders_ties_by_second_key(spark):
    df = spark.createDataFrame([(d, n) for d, n in [(5, 3), (2, 3), (9, 1), (1, 7)]],
                               "device INT, n LONG")
    top = rank_first([F.col("n").desc(), F.col("device").asc()], 3, df).collect()
    assert [(r["rank"], r.device) for r in top] == [(1, 1), (2, 2), (3, 5)]


def test_merge_status_updates_only_and_keeps_rows(spark):
    target = spark.createDataFrame(
        [("a", "new"), ("a", "loaded"), ("b", "new"), (None, "new"), ("c", "x")],
        "key STRING, status STRING")
    outcomes = spark.createDataFrame([("a", "quarantined"), ("a", "quarantined"), (None, "loaded")],
                                     "key STRING, new_status STRING")
    out = merge_status(target, outcomes, "key")
    assert out.columns == target.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", "quarantined"), ("a", "quarantined"), ("b", "new"), (None, "new"), ("c", "x")],
        key=str)
    again = merge_status(out, outcomes, "key")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_merge_status_rejects_two_statuses_for_one_key(spark):
    target = spark.createDataFrame([("a", "new")], "key STRING, status STRING")
    outcomes = spark.createDataFrame([("a", "loaded"), ("a", "quarantined")],
                                     "key STRING, new_status STRING")
    with pytest.raises(Exception, match="conflicting statuses"):
        merge_status(target, outcomes, "key").collect()


def test_split_is_a_partition_of_the_input(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, -1, 0, 5]),) for _ in range(50)]
    df = spark.createDataFrame(rows, "x INT")
    parts = split(df, F.col("x") >= 0)
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 50
    assert sizes == [sum(1 for (x,) in rows if x is not None and x >= 0),
                     sum(1 for (x,) in rows if x is not None and x < 0),
                     sum(1 for (x,) in rows if x is None)]
    present, missing = split_not_null(df, "x")
    assert present.count() + missing.count() == 50


def test_dedup_keeps_one_per_distinct_row_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None)], "a INT, b STRING")
    assert dedup(df).count() == 3
    assert dedup(dedup(df)).count() == 3


def test_audit_counts(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (-1, "y"), (None, "z"), (2, None)],
                               "v INT, s STRING")
    row = audit(df, F.col("v") >= 0).first()
    assert tuple(row) == (5, 3, 4, 2, 1, 1)


def test_lookup_repair_drops_unmatched_and_multiplies_repeats(spark):
    df = spark.createDataFrame([("u-1", 5), ("u-2", 6), (None, 7)], "dev STRING, steps INT")
    lookup = spark.createDataFrame([("u-1", "10"), ("u-1", "11")], "user_id STRING, device STRING")
    out = repair_by_lookup(df, lookup, "dev", "user_id", "device", dtype="int")
    assert sorted(map(tuple, out.collect())) == [(10, 5), (11, 5)]


def test_unnest_and_stamp(spark):
    import datetime as dt

    docs = spark.createDataFrame([([1, 2],), ([],), (None,)], "movie ARRAY<INT>")
    at = dt.datetime(2026, 2, 3, 23, 59, 59)
    out = stamp_ingest(unnest_envelope(docs, "movie", "movies"), "movies", "src", at).collect()
    assert [(r.movies, r.status, r.p_ingestdate) for r in out] == [
        (1, "new", dt.date(2026, 2, 3)), (2, "new", dt.date(2026, 2, 3))]


def test_ordered_puts_nulls_where_asked(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "k INT")
    assert [r.k for r in ordered(df, "k").collect()] == [None, 1, 2]
    assert [r.k for r in ordered(df, "k", descending=True).collect()] == [2, 1, None]


def test_merge_status_rejects_unknown_statuses(spark):
    target = spark.createDataFrame([("a", "new")], "key STRING, status STRING")
    outcomes = spark.createDataFrame([("a", "archived")], "key STRING, new_status STRING")
    with pytest.raises(Exception, match="unknown status"):
        merge_status(target, outcomes, "key").collect()


def test_conform_types_and_truncates(spark):
    from refinery.operators import conform

    df = spark.createDataFrame([(7.9, -7.9, "12", "x", 3_000_000_000)],
                               "a DOUBLE, b DOUBLE, c STRING, d STRING, e BIGINT")
    out = conform(df, {"A": ("a", "bigint"), "B": ("b", "int"), "C": ("c", "int"),
                       "D": ("d", "int"), "E": ("e", "int"), "F": ("d", None)}).first()
    assert tuple(out) == (7, -7, 12, None, None, "x")


def test_parse_payload_and_dates(spark):
    import datetime as dt

    from refinery.operators import parse_payload, with_date

    # Made-up event texts, one deliberately cut off.
    df = spark.createDataFrame([('{"a": 1, "t": "2026-01-01 23:59:59"}',), ('{"a": ',)],
                               "value STRING")
    parsed = parse_payload(df, "value", "a INT, t TIMESTAMP").orderBy("value", ascending=False)
    rows = parsed.collect()
    assert [r.a for r in rows] == [1, None]
    dated = with_date(parsed, "t", "d").where("a IS NOT NULL").first()
    assert dated.d == dt.date(2026, 1, 1)
