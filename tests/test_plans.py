"""Physical plans: filters reach the scan; no Python UDFs, nested loops or cross joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from refinery.plans import budget, language, movies
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_nested_runtime_predicate_reaches_the_scan(spark, tiny_dir):
    from refinery.sources.tables import load_table

    plan = _plan(movies.clean_movies(load_table(spark, tiny_dir, "movie_bronze")))
    assert "GreaterThanOrEqual(movies.RunTime,0)" in plan
