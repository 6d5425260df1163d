"""Incremental movie runs, a day-by-day replay, and the rerun check.

A *full run* (``refinery.plans.movies``) routes every new record. An *incremental
run* processes only the remaining ``new`` rows and appends to an existing silver
table: negative runtimes are made positive on the way, records without a runtime
stay ``new``, and the increment is anti-joined on the payload against silver, so
a restart after a crash adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.time import utc_date
from refinery.operators.status import LOADED, NEW, mark_by_rule, merge_status, with_status
from refinery.operators.keys import DIGEST, join_on_record, row_differences, with_digest
from refinery.plans.incremental import append_absent
from refinery.plans.movie_model import (
    PAYLOAD,
    distinct_payloads,
    field,
    new_movies,
    repaired_runtime,
    typed_movies,
)
from refinery.plans.movies import BRONZE, SILVER, run_movie_job
from refinery.sources.tables import TableStore, load_table, write_table

#: Column with a replayed row's run, and the replay's tables: new rows and silver records
#: by run, and the rows of ended runs.
DAY = "run_date"
DAY_ROWS = "movie_replay_rows"
DAY_SILVER = "movie_replay_silver"
REPLAYED = "movie_replayed"
#: Rows in a staged file. A run reads a file in one task, so a large day needs several.
ROWS_PER_FILE = 5_000


def seed_silver(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Existing silver: the typed payloads of rows already ``loaded``.

    Appended (silver is never overwritten), and only the payloads silver does not
    hold yet, so seeding an existing store is harmless.
    """
    loaded = typed_movies(distinct_payloads(with_status(bronze, LOADED)))
    return append_absent(store, loaded, SILVER, PAYLOAD)


def increment_rows(new_rows: DataFrame) -> DataFrame:
    """Distinct typed payloads of new rows with a runtime, made positive."""
    routed = new_rows.where(field("RunTime").isNotNull())
    return typed_movies(distinct_payloads(routed), runtime=repaired_runtime())


def run_incremental(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Append the increment to silver, then mark processed rows; return the increment."""
    appended = append_absent(store, increment_rows(new_movies(bronze)), SILVER, PAYLOAD)
    processed = F.when(field("RunTime").isNotNull(), F.lit(LOADED))
    store.write_version(mark_by_rule(bronze, PAYLOAD, processed), BRONZE)
    return appended


def movie_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows one incremental run appends to existing silver."""
    store = TableStore.for_run(spark, "movie_incremental_run")
    bronze = load_table(spark, tables_dir, BRONZE)
    seed_silver(store, bronze)
    return run_incremental(store, bronze)


def stage_replay(store: TableStore, bronze: DataFrame) -> None:
    """Silver of the loaded rows, and what each run reads, stored by UTC load day.

    A run appends the payloads whose first day with a runtime is its own and that were
    never loaded. One aggregate settles that for all runs, so none has to search silver.
    Tables that an earlier, stopped replay finished are kept.
    """
    loaded = distinct_payloads(with_status(bronze, LOADED))
    if not store.exists(SILVER):
        store.append(typed_movies(loaded).withColumn(DAY, F.lit(None).cast("date")), SILVER, register=False)
    new = new_movies(bronze).withColumn(DAY, utc_date("ingesttime"))
    if not store.exists(DAY_ROWS):
        store.write_version(new, DAY_ROWS, partition_by=DAY, register=False, rows_per_file=ROWS_PER_FILE)
    if not store.exists(DAY_SILVER):
        first = new.where(field("RunTime").isNotNull()).groupBy(PAYLOAD).agg(F.min(DAY).alias(DAY))
        fresh = join_on_record(first, loaded, PAYLOAD, how="left_anti")
        store.write_version(typed_movies(fresh, runtime=repaired_runtime(), keep=[DAY]), DAY_SILVER,
                            partition_by=DAY, register=False, rows_per_file=ROWS_PER_FILE)


def replay_by_day(store: TableStore, bronze: DataFrame, until: dt.date | None = None) -> None:
    """One incremental run per UTC load day of new rows, in order, up to ``until`` if given.

    Run D reads only day D: it appends its records to silver, then its marked rows to
    ``movie_replayed``, which ends the run. A replay that was stopped goes on with the first
    run that has not ended, and appends nothing twice.
    """
    stage_replay(store, bronze)
    rows, records = store.read(DAY_ROWS), store.read(DAY_SILVER)
    ended = ({r[0] for r in store.read(REPLAYED).select(DAY).distinct().collect()}
             if store.exists(REPLAYED) else set())
    days = {r[0] for r in rows.select(DAY).distinct().collect()} - ended
    silver = store.read(SILVER)
    processed = F.when(field("RunTime").isNotNull(), F.lit(LOADED)).otherwise(F.col("status"))
    for n, day in enumerate(sorted(days, key=lambda d: d or dt.date.min)):
        if until and day and day > until:
            break
        of_day = F.col(DAY).eqNullSafe(F.lit(day).cast("date"))
        found = records.where(of_day)
        if n == 0:  # a stopped run may have appended its records already
            found = join_on_record(found, silver.where(of_day).select(PAYLOAD), PAYLOAD, how="left_anti")
        write_table(found.select(*silver.columns), store.path(SILVER), "append", check_schema=False)
        write_table(rows.where(of_day).withColumn("status", processed), store.path(REPLAYED), "append",
                    check_schema=False)


def movie_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the incremental run once per load day; report what each run did."""
    store = TableStore.for_run(spark, "movie_batch_replay")
    bronze = load_table(spark, tables_dir, BRONZE)
    replay_by_day(store, bronze)
    if store.exists(REPLAYED):
        marked = store.read(REPLAYED)
        others = bronze.where(~F.col("status").eqNullSafe(NEW))
        marks = with_status(marked, LOADED).select(PAYLOAD, F.lit(LOADED).alias("new_status"))
        store.write_version(merge_status(others, marks, PAYLOAD).unionByName(marked.drop(DAY)), BRONZE)
    return replay_report(store.read(DAY_ROWS), store.read(SILVER))


def replay_report(new: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run day: new rows, appended and skipped candidates, rows left new."""
    inputs = new.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count_if(field("RunTime").isNull()).alias("left_new"))
    candidates = (with_digest(new.where(field("RunTime").isNotNull()), PAYLOAD).select("run_date", DIGEST)
                  .dropDuplicates().groupBy("run_date").agg(F.count(F.lit(1)).alias("_cand")))
    appended = (silver.where(F.col("run_date").isNotNull()).groupBy("run_date")
                .agg(F.count(F.lit(1)).alias("appended")))
    return (inputs.join(candidates, "run_date", "left").join(appended, "run_date", "left")
            .select("run_date", "new_rows",
                    F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
                    (F.coalesce("_cand", F.lit(0)) - F.coalesce("appended", F.lit(0)))
                    .cast("bigint").alias("skipped"),
                    F.col("left_new").cast("bigint").alias("left_new"))
            .orderBy("run_date"))


def _fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of a table's rows."""
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"))


def movie_silver_rerun_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full job twice, the second time on its own output; compare tables.

    One row per table (silver, bronze) with row counts and checksums before and
    after the rerun, the rows that differ in either direction, and ``unchanged``.
    """
    store = TableStore.for_run(spark, "movie_silver_rerun_check")
    first = run_movie_job(store, load_table(spark, tables_dir, BRONZE))
    silver_before = store.write_version(first.silver, "silver_snapshot", register=False)
    bronze_before = first.final
    second = run_movie_job(store, bronze_before)
    results = []
    for table, before, after in (("movie_silver", silver_before, second.silver),
                                 ("movie_bronze", bronze_before, second.final)):
        after = after.select(*before.columns)
        b, a = _fingerprint(before).first(), _fingerprint(after).first()
        removed, added = row_differences(before, after)
        results.append((table, b["rows"], a["rows"], str(b["checksum"]), str(a["checksum"]),
                        removed, added, removed == 0 and added == 0))
    schema = ("table string, rows_before bigint, rows_after bigint, checksum_before string, "
              "checksum_after string, rows_removed bigint, rows_added bigint, unchanged boolean")
    return spark.createDataFrame(results, schema)
