"""Tracker bronze to silver: parse, split on the device id, repair, mark.

Silver is partitioned by event date. Status marks are keyed by the event text, so
a re-sent copy of an event shares its status. Repair replaces a device field
holding a user id by that user's device from the lookup (an inner join: unknown
users drop out, a user listed twice gives two rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.time import utc_date
from refinery.operators.quality import repair_by_lookup, reunite
from refinery.operators.status import (
    LOADED,
    NEW,
    QUARANTINED,
    mark_by_rule,
    merge_status,
    tag_status,
    with_status,
)
from refinery.plans.incremental import append_absent
from refinery.plans.tracker_model import (
    SILVER_COLUMNS,
    VALUE,
    clean_rule,
    event_outcome,
    mark_events,
    parsed_events,
    silver_columns,
    to_quarantine,
    to_silver,
    user_device,
)
from refinery.sources.tables import TableStore, load_table, read_records

BRONZE = "tracker_bronze"
USERS = "tracker_users"
RAW = "tracker_raw"
SILVER = "tracker_silver"
QUARANTINE = "tracker_quarantine"
PARTITION = "p_eventdate"
DEFAULT_SOURCE = "feed.steptrack.example"
RAW_SCHEMA = "value STRING, source_file STRING"


def repair_events(quarantined_bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Repaired silver rows for quarantined bronze rows whose device is a user id.

    Every given row is a candidate, whatever its device text; only an exact match
    of that text with a lookup user id repairs it.
    """
    candidates = parsed_events(quarantined_bronze).select(*silver_columns(F.col("_device")))
    lookup = users.select("user_id", user_device(users).alias("device_int"))
    return repair_by_lookup(candidates, lookup, "device_id", "user_id", "device_int",
                            dtype="int")


# ---- ingest -------------------------------------------------------------------------


def stamp_raw(raw: DataFrame, source: str = DEFAULT_SOURCE,
              at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows from raw lines: source, load time, status new, value, load date.

    Other raw columns (such as the landing file name) follow, for the writer to
    keep or exclude.
    """
    clock = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    extra = [c for c in raw.columns if c != VALUE]
    return raw.select(F.lit(source).alias("datasource"), clock.alias("ingesttime"),
                      F.lit(NEW).alias("status"), F.col(VALUE),
                      utc_date(clock).alias("p_ingestdate"), *extra)


def tracker_bronze_ingest(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE,
                          at: dt.datetime | None = None) -> DataFrame:
    """Append raw tracker lines to bronze, partitioned by load date, and register it."""
    store = TableStore.for_run(spark, "tracker_bronze_ingest")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{RAW}.parquet")
    return store.append(stamp_raw(raw, source, at), BRONZE, partition_by="p_ingestdate",
                        exclude=["source_file"])


def ingest_tracker_lines(store: TableStore, path: str, source: str = DEFAULT_SOURCE,
                         at: dt.datetime | None = None) -> DataFrame:
    """Append landed JSON lines, each with an event text in ``value``, to the store's bronze."""
    store.exists(BRONZE)  # takes up the schema of a table that an earlier run left
    raw = read_records(store.spark, path, RAW_SCHEMA)
    return store.append(stamp_raw(raw, source, at), BRONZE, partition_by="p_ingestdate",
                        exclude=["source_file"])


# ---- bronze to silver -----------------------------------------------------------------


def tracker_bronze_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after validation, written as a new version."""
    store = TableStore.for_run(spark, "tracker_bronze_status")
    return store.write_version(mark_events(load_table(spark, tables_dir, BRONZE)), BRONZE)


def tracker_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean new events as silver; quarantine the rest; mark bronze by value."""
    store = TableStore.for_run(spark, "tracker_silver")
    bronze = load_table(spark, tables_dir, BRONZE)
    parsed = parsed_events(with_status(bronze, NEW))
    silver = store.append(to_silver(parsed), SILVER, partition_by=PARTITION, register=False)
    store.append(to_quarantine(parsed), QUARANTINE, partition_by=PARTITION, register=False)
    store.write_version(mark_events(bronze), BRONZE)
    return silver.select(*SILVER_COLUMNS)


def tracker_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New events with a missing or non-integer device id, marked quarantined."""
    store = TableStore.for_run(spark, "tracker_quarantine")
    bronze = load_table(spark, tables_dir, BRONZE)
    quarantine = store.append(to_quarantine(parsed_events(with_status(bronze, NEW))),
                              QUARANTINE, partition_by=PARTITION, register=False)
    failed = F.when(~clean_rule(), F.lit(QUARANTINED))
    store.write_version(mark_by_rule(bronze, VALUE, failed, prepare=parsed_events), BRONZE)
    return quarantine.select(*SILVER_COLUMNS)


def tracker_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined events repaired through the user lookup, appended to silver."""
    store = TableStore.for_run(spark, "tracker_repair")
    bronze = load_table(spark, tables_dir, BRONZE)
    users = load_table(spark, tables_dir, USERS)
    repaired = repair_events(with_status(bronze, QUARANTINED), users)
    return store.append(repaired, SILVER, partition_by=PARTITION, register=False).select(*SILVER_COLUMNS)


def run_tracker_job(store: TableStore, bronze: DataFrame, users: DataFrame,
                    bronze_partition: str | None = None) -> DataFrame:
    """Full run: silver of clean events, marks, repairs appended, repaired marked.

    ``bronze_partition`` names the column by which bronze versions are partitioned.

    A second run on the same store appends only events that silver does not hold yet;
    repeated new rows of one run are all kept.
    """
    rerun = store.exists(SILVER)
    parsed = parsed_events(with_status(bronze, NEW))
    append_absent(store, to_silver(parsed), SILVER, VALUE, partition_by=PARTITION, register=False)
    marked = store.write_version(mark_events(bronze), BRONZE, partition_by=bronze_partition)
    repaired = store.write_version(repair_events(with_status(marked, QUARANTINED), users),
                                   "tracker_repaired", register=False)
    if rerun:
        append_absent(store, repaired, SILVER, VALUE, partition_by=PARTITION, register=False)
    else:
        store.append(repaired, SILVER, partition_by=PARTITION, register=False)
    done = tag_status(repaired.select(VALUE), LOADED, "new_status")
    # Loaded rows stay as they are, so only the others meet the repaired events.
    loaded = F.col("status") == LOADED
    merged = merge_status(marked.where(~F.coalesce(loaded, F.lit(False))), done, VALUE)
    store.write_version(merged.unionByName(marked.where(loaded)), BRONZE, partition_by=bronze_partition)
    return store.read(SILVER).select(*SILVER_COLUMNS)


def tracker_silver_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full tracker run: clean events plus repaired events as one silver table."""
    store = TableStore.for_run(spark, "tracker_silver_complete")
    return run_tracker_job(store, load_table(spark, tables_dir, BRONZE),
                           load_table(spark, tables_dir, USERS))


def tracker_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append clean new events not already loaded; mark processed rows.

    Silver starts from the loaded events. The increment is anti-joined on the event
    text against silver, so a restart after the append adds nothing twice; repeated
    new rows of one run are all kept.
    """
    store = TableStore.for_run(spark, "tracker_incremental_run")
    return run_tracker_increment(store, load_table(spark, tables_dir, BRONZE))


def run_tracker_increment(store: TableStore, bronze: DataFrame) -> DataFrame:
    """The incremental run on a store, which may hold what a stopped run left; returns the new rows."""
    if not store.exists(SILVER):
        store.append(to_silver(parsed_events(with_status(bronze, LOADED))), SILVER,
                     partition_by=PARTITION, register=False)
    appended = append_absent(store, to_silver(parsed_events(with_status(bronze, NEW))),
                             SILVER, VALUE, partition_by=PARTITION, register=False)
    store.write_version(mark_events(bronze), BRONZE)
    return appended.select(*SILVER_COLUMNS)


def replay_report(new: DataFrame, users: DataFrame) -> DataFrame:
    """Per load date of new rows: new, clean, quarantined and repaired row counts.

    Repaired rows are (quarantined row, user row) pairs with an exactly equal user
    id; users are reduced to a count per user id before the join.
    """
    parsed = parsed_events(new)
    per_user = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("_pairs"))
    joined = parsed.join(per_user, F.col("_device") == F.col("user_id"), "left")
    clean = clean_rule()
    return joined.groupBy(F.col("p_ingestdate").alias("run_date")).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("quarantined_rows"),
        F.coalesce(F.sum(F.when(~clean, F.col("_pairs"))), F.lit(0)).cast("bigint")
        .alias("repaired_rows"))


def tracker_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the bronze-to-silver run once per load date of new rows, in order.

    Run D sees only the new rows loaded on day D; what it writes depends on those
    rows and the user lookup alone. All runs are therefore computed in one pass:
    clean and repaired rows go to silver, the rest to quarantine, and each run's
    marks to the status log tagged with its day. An event re-sent on several days
    earns the same status in each run (it depends on the text and the lookup
    only), so the final bronze applies the log as sequential runs would leave it,
    without one driver-side job per day.
    """
    store = TableStore.for_run(spark, "tracker_batch_replay")
    bronze = load_table(spark, tables_dir, BRONZE)
    users = load_table(spark, tables_dir, USERS)
    new = with_status(bronze, NEW)
    parsed = parsed_events(new)
    lookup = users.select("user_id", user_device(users).alias("device_int"))
    fixes = (parsed.where(~clean_rule())
             .join(lookup, F.col("_device") == F.col("user_id"), "inner"))
    repaired = fixes.select(*silver_columns(F.col("device_int")))
    store.append(reunite(to_silver(parsed), repaired), SILVER, partition_by=PARTITION,
                 register=False)
    store.append(to_quarantine(parsed), QUARANTINE, partition_by=PARTITION, register=False)
    fixed = fixes.select(VALUE, "p_ingestdate").distinct().withColumn("_fixed", F.lit(True))
    marks = (parsed.select(VALUE, "p_ingestdate", event_outcome().alias("new_status"))
             .join(fixed, on=[VALUE, "p_ingestdate"], how="left")
             .select(VALUE, F.when(F.col("_fixed"), F.lit(LOADED))
                     .otherwise(F.col("new_status")).alias("new_status"),
                     F.col("p_ingestdate").alias("run_date")))
    store.append(marks, "tracker_status_log", register=False)
    # A value's outcome depends on its text and the lookup only, so every run that
    # saw it recorded the same status; the merge checks that and applies it.
    store.write_version(merge_status(bronze, store.read("tracker_status_log"), VALUE), BRONZE)
    return replay_report(new, users)
