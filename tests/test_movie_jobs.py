"""Movie jobs on small hand-made bronze tables (edge cases of the rules)."""

from __future__ import annotations

import tempfile

import pytest

from refinery.plans import budget, language, movie_incremental, movies
from tests.rows import bronze, movie, write_tables


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="movie-jobs-")


def _run(spark, folder, rows, job):
    write_tables(spark, folder, movie_bronze=bronze(spark, rows))
    return job(spark, folder)


def test_runtime_rule_routes_and_repairs(spark, folder):
    zero, negative, missing = movie(1, runtime=0), movie(2, runtime=-95), movie(3, runtime=None)
    rows = [(zero, "new"), (negative, "new"), (negative, "new"), (missing, "new")]
    silver = _run(spark, folder, rows, movies.movie_silver).collect()
    by_id = {r.movie_id: r for r in silver}
    assert set(by_id) == {1, 2}
    assert by_id[1].RunTime == 0
    # Two identical quarantined rows give one repaired row; the payload keeps -95.
    assert by_id[2].RunTime == 95 and by_id[2].movies.RunTime == -95
    assert [r.movie_id for r in silver] == [2, 1]


def test_status_marks_every_copy_and_keeps_unrouted_new(spark, folder):
    negative, missing = movie(2, runtime=-95), movie(3, runtime=None)
    rows = [(negative, "new"), (negative, "loaded"), (missing, "new"), (movie(4), "pending")]
    marked = _run(spark, folder, rows, movies.movie_bronze_status).collect()
    statuses = sorted((r.movies.Id, r.status) for r in marked)
    assert statuses == [(2, "quarantined"), (2, "quarantined"), (3, "new"), (4, "pending")]


def test_final_status_loads_repaired_rows(spark, folder):
    negative, missing = movie(2, runtime=-95), movie(3, runtime=None)
    rows = [(negative, "new"), (missing, "new"), (movie(5), "quarantined")]
    final = _run(spark, folder, rows, movies.movie_bronze_final_status).collect()
    assert sorted((r.movies.Id, r.status) for r in final) == [
        (2, "loaded"), (3, "new"), (5, "loaded")]


def test_payload_equality_treats_nested_nulls_as_equal(spark, folder):
    no_text = movie(7, overview=None, genres=None, runtime=-5)
    rows = [(no_text, "new"), (no_text, "quarantined")]
    marked = _run(spark, folder, rows, movies.movie_bronze_status).collect()
    assert [r.status for r in marked] == ["quarantined", "quarantined"]


def test_same_id_different_title_both_survive(spark, folder):
    rows = [(movie(8, title="A"), "new"), (movie(8, title="A (cut)"), "new")]
    silver = _run(spark, folder, rows, movies.movie_silver).collect()
    assert sorted(r.Title for r in silver) == ["A", "A (cut)"]


def test_money_beyond_32_bits_is_kept(spark, folder):
    rows = [(movie(9, revenue=2.8e9, budget=3_000_000_000.9), "new")]
    silver = _run(spark, folder, rows, movies.movie_silver).collect()
    assert silver[0].Revenue == 2_800_000_000 and silver[0].Budget == 3_000_000_000


def test_id_outside_32_bits_becomes_null(spark, folder):
    rows = [(movie(2**33), "new")]
    silver = _run(spark, folder, rows, movies.movie_silver).collect()
    assert silver[0].movie_id is None and silver[0].movies.Id == 2**33


def test_budget_floor(spark, folder):
    rows = [(movie(1, budget=1_000_000.0), "new"), (movie(2, budget=999_999.9), "new"),
            (movie(3, budget=None), "new")]
    write_tables(spark, folder, movie_bronze=bronze(spark, rows))
    silver = {r.movie_id: r.budget for r in budget.budget_silver(spark, folder).collect()}
    quarantine = {r.movie_id: r.budget
                  for r in budget.budget_quarantine(spark, folder).collect()}
    assert silver == {1: 1_000_000, 2: 1_000_000}
    assert quarantine == {2: 999_999}
    audit = budget.budget_quality_audit(spark, folder).first()
    assert (audit.clean_rows, audit.quarantined_rows, audit.unrouted_rows) == (1, 1, 1)


def test_language_kept_as_delivered(spark, folder):
    rows = [(movie(1, language="EN "), "new"), (movie(1, language="EN "), "new"),
            (movie(2, language=None), "new")]
    write_tables(spark, folder, movie_bronze=bronze(spark, rows))
    silver = language.language_silver(spark, folder).collect()
    assert [(r.movie_id, r.OriginalLanguage) for r in silver] == [(2, None), (1, "EN ")]
    variants = {r.language: (r.normalized, r.rows, r.payloads)
                for r in language.language_code_variants(spark, folder).collect()}
    assert variants == {"EN ": ("en", 2, 1), None: (None, 1, 1)}


def test_incremental_run_skips_loaded_and_keeps_unrouted_new(spark, folder):
    done, fresh, missing = movie(1), movie(2, runtime=-10), movie(3, runtime=None)
    rows = [(done, "loaded"), (done, "new"), (fresh, "new"), (missing, "new")]
    appended = _run(spark, folder, rows, movie_incremental.movie_incremental_run).collect()
    assert [(r.movie_id, r.RunTime) for r in appended] == [(2, 10)]


def test_rerun_changes_no_table(spark, folder):
    rows = [(movie(1), "new"), (movie(2, runtime=-3), "new"), (movie(3, runtime=None), "new"),
            (movie(2, runtime=-3), "quarantined")]
    report = _run(spark, folder, rows, movie_incremental.movie_silver_rerun_check).collect()
    assert all(r.unchanged for r in report), report


def test_restarted_append_adds_nothing_twice(spark, folder):
    from refinery.plans.incremental import append_absent
    from refinery.sources.tables import TableStore

    rows = bronze(spark, [(movie(1), "new"), (movie(2), "new")])
    root = folder + "/store"
    first = append_absent(TableStore(spark, root), rows.select("movies"), "silver", "movies")
    assert first.count() == 2
    # A new store over the same folder, as after a driver restart.
    again = append_absent(TableStore(spark, root), rows.select("movies"), "silver", "movies")
    assert again.count() == 0
    assert spark.read.parquet(root + "/silver").count() == 2


def test_a_large_load_day_is_replayed_by_many_tasks(spark, folder, monkeypatch):
    from refinery.sources.tables import TableStore

    monkeypatch.setattr(movie_incremental, "ROWS_PER_FILE", 10)
    store = TableStore(spark, folder)
    movie_incremental.replay_by_day(store, bronze(spark, [(movie(i), "new") for i in range(35)]))
    for table in (movie_incremental.DAY_ROWS, movie_incremental.DAY_SILVER):
        assert store.read(table).count() == 35 and len(store.read(table).inputFiles()) >= 4
    report = movie_incremental.replay_report(store.read(movie_incremental.DAY_ROWS), store.read("movie_silver"))
    assert [tuple(r)[1:] for r in report.collect()] == [(35, 35, 0, 0)]
