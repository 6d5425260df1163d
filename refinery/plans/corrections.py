"""Corrections of loaded tables: undo a faulty load day, mend impossible step readings, erase a user."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.time import utc_date
from refinery.operators.keys import join_on_record
from refinery.operators.sequence import time_bucket, with_nearest
from refinery.operators.status import LOADED, merge_status, with_status
from refinery.plans import movies, tracker
from refinery.plans.incremental import append_absent
from refinery.plans.movie_model import PAYLOAD, distinct_payloads, repaired_runtime, typed_movies
from refinery.plans.tracker_model import SILVER_COLUMNS, VALUE, clean_rule, parsed_events, to_quarantine, to_silver
from refinery.sources.tables import TableStore, load_table

HOUR = 3_600


def latest_load_day(bronze: DataFrame) -> dt.date | None:
    """The last UTC date on which a row that is now ``loaded`` came in; None if there is none."""
    return with_status(bronze, LOADED).agg(F.max(utc_date("ingesttime"))).first()[0]


def roll_back_load(store: TableStore, bronze: DataFrame, day: dt.date | None) -> DataFrame:
    """Takes the rows of load day ``day`` out of bronze, and out of silver what only they delivered.

    Returns silver. Rows without a load time belong to no day and stay, as does everything if
    ``day`` is None or has no rows. Silver is written first and bronze last, both from the rows
    that remain, so a rerun with the same day completes a rollback that stopped in between.
    """
    remaining = bronze.where(~F.coalesce(utc_date("ingesttime") == F.lit(day).cast("date"), F.lit(False)))
    silver = store.read(movies.SILVER)
    held = join_on_record(silver, distinct_payloads(remaining), PAYLOAD, how="left_semi").select(*silver.columns)
    held = store.write_version(held, movies.SILVER)
    outcomes = held.select(PAYLOAD, F.lit(LOADED).alias("new_status"))
    store.write_version(merge_status(remaining, outcomes, PAYLOAD), movies.BRONZE)
    return held


def movie_load_rollback(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Movie silver after undoing one load day, by default the latest with loaded rows."""
    store = TableStore.for_run(spark, "movie_load_rollback")
    bronze = load_table(spark, tables_dir, movies.BRONZE)
    loaded = distinct_payloads(with_status(bronze, LOADED))
    append_absent(store, typed_movies(loaded, runtime=repaired_runtime()), movies.SILVER, PAYLOAD)
    return roll_back_load(store, bronze, day or latest_load_day(bronze))


def mended_steps(silver: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Silver events with negative steps replaced from the device's nearest good readings.

    That is their mean, truncated; the only one there is at the start and end of a device's
    events; null without any. Missing steps stay null. Adds ``repaired``.
    """
    good = F.when(F.col("steps") >= 0, F.col("steps").cast("long"))
    near = with_nearest(silver.withColumn("good", good), ["device_id"], ["eventtime", VALUE], "good",
                        time_bucket("eventtime", bucket_seconds))
    before, after = F.col("prev_good"), F.col("next_good")
    mean = F.floor((F.coalesce(before, after) + F.coalesce(after, before)) / 2).cast("int")
    negative = F.coalesce(F.col("steps") < 0, F.lit(False))
    return near.select(*[F.when(negative, mean).otherwise(F.col(c)).alias(c) if c == "steps" else F.col(c)
                         for c in SILVER_COLUMNS], negative.alias("repaired"))


def tracker_steps_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker silver with negative step readings mended; bronze keeps them as sent."""
    store = TableStore.for_run(spark, "tracker_steps_repair")
    values = load_table(spark, tables_dir, tracker.BRONZE).select(VALUE).distinct()
    usable = parsed_events(values).where(F.col("_valid") & clean_rule() & F.col("_eventtime").isNotNull())
    mended = store.write_version(mended_steps(to_silver(usable)), tracker.SILVER, partition_by=tracker.PARTITION)
    return mended.select(*SILVER_COLUMNS, "repaired")


def _plain_id(column: Column | str) -> Column:
    """An id as ids are compared: without case and surrounding white space."""
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def without_user(events: DataFrame, users: DataFrame, user: str) -> DataFrame:
    """Rows of a table with event texts in ``value``, but for those of one user.

    A row is the user's if its device field holds their user id or one of their devices. If it
    holds no id of the lookup at all, as in a cut-off line, the user's name in the text decides.
    Only the ids and names of this one user come to the driver.
    """
    own = users.where(_plain_id("user_id") == _plain_id(F.lit(user))).agg(
        F.array_union(F.collect_set(_plain_id("device_id")), F.array(_plain_id(F.lit(user)))).alias("ids"),
        F.collect_set(F.when(F.col("name") != "", F.col("name"))).alias("names")).first()
    device = _plain_id(F.when(F.col("_valid"), F.col("_device")))
    others = parsed_events(events).withColumn("_id", device).where(
        ~F.coalesce(F.col("_id").isin(own.ids), F.lit(False)))
    named = F.coalesce(reduce(Column.__or__, (F.col(VALUE).contains(name) for name in own.names), F.lit(False)),
                       F.lit(False))
    known = users.select(F.explode(F.array(_plain_id("user_id"), _plain_id("device_id"))).alias("_id"))
    # Few rows hold the name, so only those are looked up.
    kept = others.where(named).join(known.distinct(), "_id", "left_semi")
    return others.where(~named).select(*events.columns).unionByName(kept.select(*events.columns))


def erase_user(store: TableStore, tables: dict[str, DataFrame], users: DataFrame, user: str) -> DataFrame:
    """Writes tracker ``tables`` and the lookup without one user into ``store``; returns bronze.

    ``store`` must be a new one: none of its versions ever holds the user, and its catalog names
    replace the earlier ones. Files of earlier stores are left to their owner to delete.
    """
    if any(store.exists(name) for name in [*tables, tracker.USERS]):
        raise ValueError("the store already has versions of these tables, which may hold the user")
    for name, table in tables.items():
        store.write_version(without_user(table, users, user), name,
                            partition_by=tracker.PARTITION if tracker.PARTITION in table.columns else None)
    others = F.coalesce(_plain_id("user_id") != _plain_id(F.lit(user)), F.lit(True))
    store.write_version(users.where(others), tracker.USERS)
    return store.read(tracker.BRONZE)


def tracker_user_erasure(spark: SparkSession, tables_dir: str, user: str = "u-7") -> DataFrame:
    """Tracker bronze after erasing one user from it, from silver, quarantine and the lookup."""
    bronze, users = (load_table(spark, tables_dir, name) for name in (tracker.BRONZE, tracker.USERS))
    parsed = parsed_events(bronze)
    tables = {tracker.BRONZE: bronze, tracker.SILVER: to_silver(parsed), tracker.QUARANTINE: to_quarantine(parsed)}
    return erase_user(TableStore.for_run(spark, "tracker_user_erasure"), tables, users, user)
