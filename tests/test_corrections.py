"""Undoing a load day, mending step readings and erasing a user, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from refinery.plans import corrections, movies, tracker
from refinery.plans.incremental import append_absent
from refinery.plans.movie_model import PAYLOAD, distinct_payloads, typed_movies
from refinery.sources.tables import TableStore
from tests.rows import T0, bronze, event, movie, tracker_bronze

NEXT = T0 + dt.timedelta(days=1)


def test_rollback_keeps_what_other_days_delivered_and_can_be_repeated(spark, tmp_path):
    rows = bronze(spark, [(movie(1), "loaded"), (movie(1), "loaded", NEXT), (movie(2), "loaded", NEXT),
                          (movie(3), "new"), (movie(3), "loaded", NEXT), (movie(4), "new"), (movie(5), "loaded", None)])
    assert corrections.latest_load_day(rows) == NEXT.date()
    assert corrections.latest_load_day(rows.limit(0)) is None
    store = TableStore(spark, str(tmp_path), prefix="rollback_")
    append_absent(store, typed_movies(distinct_payloads(rows.where("status = 'loaded'"))), movies.SILVER, PAYLOAD)
    for source in (rows, None):  # the second time finds both tables as the first left them
        held = corrections.roll_back_load(store, source or store.read(movies.BRONZE), NEXT.date())
        assert sorted(r.movie_id for r in held.collect()) == [1, 3, 5]
        left = sorted((r.movies.Id, r.status) for r in store.read(movies.BRONZE).collect())
        assert left == [(1, "loaded"), (3, "loaded"), (4, "new"), (5, "loaded")]


def test_negative_steps_come_from_the_nearest_good_readings(spark):
    pick = random.Random(5)
    rows = [(f"v{i:03d}", pick.choice([1, 1, 1, 2]), pick.choice([-5, -1, None, 0, 3, 8, 2_000_000_000]),
             T0 + dt.timedelta(minutes=pick.randrange(0, 900, 20)), None, T0.date()) for i in range(150)]
    rows += [("only bad", 3, -1, T0, None, T0.date()), ("missing", 3, None, T0, None, T0.date())]

    def expected(row):
        own = sorted((r for r in rows if r[1] == row[1]), key=lambda r: (r[3], r[0]))
        at = own.index(row)
        near = [next((r[2] for r in side if r[2] is not None and r[2] >= 0), None)
                for side in (reversed(own[:at]), own[at + 1:])]
        near = [n for n in near if n is not None]
        return sum(near) // len(near) if near else None

    silver = spark.createDataFrame(rows, "value string, device_id int, steps int, eventtime timestamp, name string, "
                                         "p_eventdate date")
    found = {r.value: (r.steps, r.repaired) for r in corrections.mended_steps(silver).collect()}
    assert found == {r[0]: (expected(r), True) if r[2] is not None and r[2] < 0 else (r[2], False) for r in rows}


def test_an_erased_user_is_in_no_table(spark, tmp_path):
    # Users, names and the cut-off line are made up for this test.
    users = spark.createDataFrame([("u-7", "70", "Ada Example"), (" U-7", "71", ""), ("u-8", "80", "Bo Example"),
                                   (None, None, None)], "user_id string, device_id string, name string")
    gone = [event("70"), event(71), event(" U-7 "), event("999", name="Ada Example"), '{"name": "Ada Example", "dev']
    kept = [event("80", name="Ada Example"), event("999"), event(None), "no JSON", None]
    rows = tracker_bronze(spark, [(value, "new") for value in [*gone, *kept, *kept]])
    store = TableStore(spark, str(tmp_path), prefix="erasure_")
    left = corrections.erase_user(store, {tracker.BRONZE: rows}, users, "u-7 ")
    assert sorted(map(str, (r.value for r in left.collect()))) == sorted(map(str, [*kept, *kept]))
    assert {r.user_id for r in store.read(tracker.USERS).collect()} == {"u-8", None}
    assert corrections.without_user(left, users, "u-7").count() == 2 * len(kept)
    with pytest.raises(ValueError):
        corrections.erase_user(store, {tracker.BRONZE: rows}, users, "u-8")
