"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from refinery.plans import tracker_reports
from tests.conftest import tables_dir


def _exact_quantile(values: list, q: float):
    """Smallest v with at least q*N values <= v."""
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need - 1e-9:
            return v
    return values[-1]


def _within_rank(values: list, q: float, got: float) -> bool:
    lo = _exact_quantile(values, max(q - 0.01, 0.0))
    hi = _exact_quantile(values, min(q + 0.01, 1.0))
    return lo <= got <= hi


def test_daily_device_estimates(spark, small_dir):
    exact = {r.event_date: r.n for r in tracker_reports._events(spark, small_dir)
             .groupBy("event_date").agg(F.count_distinct("device_id").alias("n")).collect()}
    got = {r.event_date: r.devices_estimate
           for r in tracker_reports.tracker_daily_devices_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_steps_quantiles_within_one_percent_of_rank(spark, small_dir):
    events = tracker_reports._events(spark, small_dir).where("steps IS NOT NULL")
    per_day: dict = {}
    for r in events.select("event_date", "steps").collect():
        per_day.setdefault(r.event_date, []).append(r.steps)
    rows = tracker_reports.tracker_steps_quantiles_approx(spark, small_dir).collect()
    assert {r.event_date for r in rows} == set(per_day)
    for r in rows:
        assert _within_rank(per_day[r.event_date], 0.5, r.median_steps)
        assert _within_rank(per_day[r.event_date], 0.9, r.p90_steps)
        assert not math.isnan(r.median_steps)
