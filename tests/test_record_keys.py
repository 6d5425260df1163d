"""Joins and comparisons by record digest: the same results as by the records themselves.

The rows are made up for these tests.
"""

from __future__ import annotations

import re

import pytest

from refinery.operators.keys import join_on_record, row_differences
from refinery.plans.movies import mark_runtime
from tests.rows import bronze, movie

RECORDS = [movie(1), movie(1, title=None, overview="Example"), movie(1, title="Example", overview=None),
           movie(2, budget=0.0), movie(2, budget=-0.0), movie(3, genres=()), movie(3, genres=None),
           movie(3, genres=((1, None),)), movie(3, genres=((None, "1"),)), movie(4, price=float("nan")), None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_digest_joins_equal_record_joins(spark, how):
    left = bronze(spark, [(r, str(i)) for i, r in enumerate(RECORDS)]).select("status", "movies")
    right = bronze(spark, [(r, str(i)) for i, r in enumerate(RECORDS[::2])]).selectExpr("movies", "status AS found")
    joined, expected = join_on_record(left, right, "movies", how), left.join(right, "movies", how)
    assert joined.columns == expected.columns
    assert sorted(map(str, joined.drop("movies").collect())) == sorted(map(str, expected.drop("movies").collect()))


def test_row_differences_equal_except_all(spark):
    before = bronze(spark, [(r, "new") for r in RECORDS * 2])
    after = bronze(spark, [(r, "new") for r in [*RECORDS[1:], *RECORDS[3:], movie(9), movie(9)]])
    expected = before.exceptAll(after).count(), after.exceptAll(before).count()
    assert row_differences(before, after) == expected == (4, 2)
    assert row_differences(before, before) == (0, 0)
    assert row_differences(before.limit(0), before.limit(0)) == (0, 0)


def test_marking_shuffles_no_record_of_an_outcome(spark):
    rows = bronze(spark, [(movie(1), "new"), (movie(1), "loaded")])
    plan = mark_runtime(rows)._jdf.queryExecution().executedPlan().toString()
    # Keys of the aggregates that reduce the outcomes.
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]|SortAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any("movies" in key for pair in keys for key in pair)
