"""Tracker jobs on small hand-made tables (all events and users are made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from refinery.plans import tracker, tracker_reports
from tests.rows import event, tracker_bronze, write_tables


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tracker-jobs-")


def _users(spark, rows):
    return spark.createDataFrame(rows, "user_id STRING, device_id STRING, name STRING")


def _tables(spark, folder, events, users=()):
    write_tables(spark, folder, tracker_bronze=tracker_bronze(spark, events),
                 tracker_users=_users(spark, list(users)))
    return folder


def test_device_forms_split_clean_from_quarantine(spark, folder):
    events = [(event("1007"), "new"), (event(1008), "new"), (event("u-7"), "new"),
              (event(None), "new"), (event(...), "new"), (event(""), "new"),
              (event("N/A"), "new"), ('{"time": "2026-01-0', "new"),
              (event("99999999999"), "new")]
    _tables(spark, folder, events)
    silver = sorted(r.device_id for r in tracker.tracker_silver(spark, folder).collect())
    assert silver == [1007, 1008]
    quarantine = tracker.tracker_quarantine(spark, folder).collect()
    assert sorted(str(r.device_id) for r in quarantine) == sorted(
        ["u-7", "None", "None", "", "N/A", "None", "99999999999"])


def test_time_with_t_separator_is_utc(spark, folder):
    _tables(spark, folder, [(event("1", time="2026-03-04T23:30:00"), "new")])
    row = tracker.tracker_silver(spark, folder).first()
    assert row.eventtime == dt.datetime(2026, 3, 4, 23, 30) and row.p_eventdate == dt.date(2026, 3, 4)


def test_repair_through_lookup(spark, folder):
    events = [(event("u-7"), "quarantined"), (event("u-8"), "quarantined"),
              (event("u-9"), "quarantined"), ("{broken", "quarantined")]
    users = [("u-7", "1007", "A"), ("u-8", "1008", "B"), ("u-8", "2008", "B"),
             ("U-9", "1009", "C")]
    _tables(spark, folder, events, users)
    repaired = sorted(r.device_id for r in tracker.tracker_repair(spark, folder).collect())
    assert repaired == [1007, 1008, 2008]
    reasons = {(r.device_id, r.reason)
               for r in tracker_reports.tracker_unrepairable(spark, folder).collect()}
    assert reasons == {(None, "malformed"), ("u-9", "unknown_user")}


def test_marks_follow_the_value_text(spark, folder):
    same = event("u-7")
    events = [(same, "new"), (same, "loaded"), (event("5"), "new"), (event("6"), "pending")]
    _tables(spark, folder, events)
    marked = sorted((r.value, r.status) for r in tracker.tracker_bronze_status(spark, folder).collect())
    assert [s for _, s in marked].count("quarantined") == 2
    assert ("loaded" in {s for v, s in marked if '"5"' in v})
    assert {s for v, s in marked if '"6"' in v} == {"pending"}


def test_full_run_appends_repaired_and_loads_them(spark, folder):
    events = [(event("1"), "new"), (event("u-7"), "new"), (event("u-404"), "new")]
    _tables(spark, folder, events, [("u-7", "1007", "A")])
    silver = sorted(r.device_id for r in tracker.tracker_silver_complete(spark, folder).collect())
    assert silver == [1, 1007]


def test_incremental_run_skips_loaded_values_and_keeps_repeats(spark, folder):
    done = event("3", steps=1)
    events = [(done, "loaded"), (done, "new"), (event("4"), "new"), (event("4"), "new")]
    _tables(spark, folder, events)
    appended = [r.device_id for r in tracker.tracker_incremental_run(spark, folder).collect()]
    assert appended == [4, 4]


def test_replay_counts_per_load_date(spark, folder):
    d1, d2 = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 8)
    events = [(event("1"), "new", d1), (event("u-7"), "new", d1), (event("u-8"), "new", d2)]
    _tables(spark, folder, events, [("u-7", "1007", "A"), ("u-7", "2007", "A")])
    report = [tuple(r) for r in tracker.tracker_batch_replay(spark, folder).orderBy("run_date").collect()]
    assert report == [(d1.date(), 2, 1, 1, 2), (d2.date(), 1, 0, 1, 0)]


def test_step_changes_and_gaps_match_a_plain_window(spark, folder):
    times = ["2026-01-01 00:00:00", "2026-01-01 00:30:00", "2026-01-01 05:00:00",
             "2026-01-03 00:00:00", "2026-01-03 00:00:00"]
    events = [(event("1", steps=i * 10, time=t), "loaded") for i, t in enumerate(times)]
    events += [(event("2", steps=None, time="2026-01-02 00:00:00"), "new")]
    _tables(spark, folder, events)
    changes = tracker_reports.tracker_step_changes(spark, folder).orderBy(
        "device_id", "eventtime", "value")
    rows = [(r.device_id, r.steps, r.prev_steps, r.next_steps, r.step_change)
            for r in changes.collect()]
    assert rows[:5] == [(1, 0, None, 10, None), (1, 10, 0, 20, 10), (1, 20, 10, 30, 10),
                        (1, 30, 20, 40, 10), (1, 40, 30, None, 10)]
    gaps = {r.device_id: (r.events, r.max_gap_seconds)
            for r in tracker_reports.tracker_device_gaps(spark, folder).collect()}
    assert gaps == {1: (5, 2 * 86400 - 5 * 3600), 2: (1, None)}
