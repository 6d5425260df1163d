"""Activity and monitoring reports over tracker bronze.

Activity reports read the distinct usable events of all bronze rows (see
:func:`refinery.plans.tracker_model.usable_events`); the event text is the
deduplication key, so the hot device does not concentrate that shuffle.
Per-device aggregates are partial aggregates; per-device sequences use the
bucketed neighbour operator instead of one window per device.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.numbers import is_int32_text
from refinery.functions.time import seconds_between, utc_hour
from refinery.operators.ranking import rank_first
from refinery.operators.sequence import time_bucket, with_neighbors, with_session_start
from refinery.operators.status import QUARANTINED, with_status
from refinery.plans.tracker_model import VALUE, parsed_events, usable_events, usable_rows, user_device
from refinery.sources.tables import load_table

BRONZE = "tracker_bronze"
USERS = "tracker_users"
HOUR = 3_600


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, BRONZE)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_events(_bronze(spark, tables_dir))


def _daily(events: DataFrame) -> DataFrame:
    return events.groupBy("device_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("steps").cast("bigint").alias("total_steps"))


def tracker_daily_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and steps per device and day."""
    return _daily(_events(spark, tables_dir))


def tracker_hourly_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and steps per device, day and UTC hour of day."""
    return _events(spark, tables_dir).groupBy(
        "device_id", "event_date", utc_hour("eventtime").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("steps").cast("bigint").alias("total_steps"))


def tracker_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample standard deviation and maximum of steps per device."""
    return _events(spark, tables_dir).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("steps").alias("mean_steps"),
        F.stddev_samp("steps").alias("stddev_steps"),
        F.max("steps").alias("max_steps"))


def step_changes(events: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Previous and next steps of each event within its device, in time order."""
    linked = with_neighbors(events, keys=["device_id"], order=["eventtime", VALUE],
                            carry=["steps"], bucket=time_bucket("eventtime", bucket_seconds))
    return linked.select("device_id", "eventtime", VALUE, "steps",
                         F.col("prev_steps"), F.col("next_steps"),
                         (F.col("steps") - F.col("prev_steps")).alias("step_change"))


def tracker_step_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and next steps of every usable event of its device."""
    return step_changes(_events(spark, tables_dir))


def device_gaps(events: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """First and last event and the longest silence between consecutive events."""
    linked = with_neighbors(events, keys=["device_id"], order=["eventtime", VALUE],
                            carry=["eventtime"], bucket=time_bucket("eventtime", bucket_seconds))
    gap = seconds_between("eventtime", "prev_eventtime")
    return linked.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("eventtime").alias("first_event"),
        F.max("eventtime").alias("last_event"),
        F.max(gap).alias("max_gap_seconds"))


def tracker_device_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event and the longest silence per device."""
    return device_gaps(_events(spark, tables_dir))


def device_sessions(events: DataFrame, gap_seconds: int = 1_800,
                    bucket_seconds: int = HOUR) -> DataFrame:
    """Activity sessions per device: runs of events at most ``gap_seconds`` apart."""
    marked = with_session_start(events, ["device_id"], ["eventtime", VALUE], "eventtime",
                                gap_seconds, time_bucket("eventtime", bucket_seconds))
    return marked.groupBy("device_id", "session_start").agg(
        F.max("eventtime").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum("steps").cast("bigint").alias("total_steps")).select(
        "device_id", "session_start", "session_end",
        seconds_between("session_end", "session_start").alias("duration_seconds"),
        "events", "total_steps")


def tracker_device_sessions(spark: SparkSession, tables_dir: str,
                            gap_seconds: int = 1_800) -> DataFrame:
    """Sessions per device over distinct usable events, split by silences over 30 min."""
    return device_sessions(_events(spark, tables_dir), gap_seconds)


def _users_with_device(users: DataFrame) -> DataFrame:
    return users.select("user_id", "name", user_device(users).alias("device_id")).where(
        F.col("device_id").isNotNull())


def tracker_user_daily_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily steps per user: device-day totals joined to the user lookup.

    The event side is reduced to one row per device and day before the join, so
    the join input is bounded by devices x days however hot a device is.
    """
    daily = _daily(_events(spark, tables_dir)).select("device_id", "event_date", "total_steps")
    users = _users_with_device(load_table(spark, tables_dir, USERS))
    return users.join(daily, on="device_id", how="inner").select(
        "user_id", "name", "device_id", "event_date", "total_steps")


def tracker_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user of the lookup: events, active days and steps of the user's device."""
    events = _events(spark, tables_dir)
    per_device = _daily(events).groupBy("device_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("total_steps").cast("bigint").alias("total_steps"))
    users = _users_with_device(load_table(spark, tables_dir, USERS))
    joined = users.join(per_device, on="device_id", how="left")
    days = F.coalesce(F.col("active_days"), F.lit(0))
    return joined.select(
        "user_id", "name", "device_id",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        days.cast("bigint").alias("active_days"),
        F.col("total_steps"),
        F.when(days > 0, F.col("total_steps") / days).alias("mean_daily_steps"))


def tracker_top_devices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k devices with most events (ties by smaller id) and their share of all."""
    events = _events(spark, tables_dir)
    per_device = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_device.agg(F.sum("events")).scalar()
    top = rank_first([F.col("events").desc(), F.col("device_id").asc()], k, per_device)
    return top.select("rank", "device_id", "events",
                      (F.col("events") / total).cast("double").alias("share"))


def tracker_daily_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per event day.

    A HyperLogLog sketch misses the 5% bound on days with a few dozen devices
    (small-range error of a couple of devices), and the (day, device) pairs are
    few: each map task reduces its events to distinct pairs before the shuffle, and
    copies of an event give the same pair. So the count is exact, reported in the
    estimate column.
    """
    pairs = usable_rows(_bronze(spark, tables_dir)).select("event_date", "device_id").dropDuplicates()
    return pairs.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("double").alias("devices_estimate"))


def tracker_steps_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of steps per event day."""
    events = _events(spark, tables_dir).where(F.col("steps").isNotNull())
    q = F.percentile_approx("steps", [0.5, 0.9], 10_000)
    return events.groupBy("event_date").agg(q.alias("_q")).select(
        "event_date", F.col("_q")[0].cast("double").alias("median_steps"),
        F.col("_q")[1].cast("double").alias("p90_steps"))


def tracker_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct event texts per status as stored and load date."""
    per_value = _bronze(spark, tables_dir).groupBy("status", "p_ingestdate", VALUE).agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_value.groupBy("status", "p_ingestdate").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("values"))


def _lagged(bronze: DataFrame) -> DataFrame:
    parsed = parsed_events(bronze)
    return parsed.withColumn("_lag", seconds_between("ingesttime", "_eventtime"))


def tracker_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: rows, rows with a known lag, rows over a day late, max lag."""
    lagged = _lagged(_bronze(spark, tables_dir))
    late = (F.unix_micros("ingesttime") - F.unix_micros("_eventtime")) > F.lit(86_400 * 10**6)
    return lagged.groupBy("p_ingestdate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_lag").alias("timed_rows"),
        F.count_if(late).alias("late_rows"),
        F.max("_lag").alias("max_lag_seconds"))


def late_events(bronze: DataFrame, lag: timedelta = timedelta(hours=24)) -> DataFrame:
    """Rows loaded more than ``lag`` after their event time (repeats kept)."""
    parsed = parsed_events(bronze)
    limit = int(lag.total_seconds() * 1_000_000)
    late = (F.unix_micros("ingesttime") - F.unix_micros("_eventtime")) > F.lit(limit)
    return parsed.where(late).select(
        VALUE, F.col("_eventtime").alias("eventtime"), "ingesttime",
        seconds_between("ingesttime", "_eventtime").alias("lag_seconds"), "status")


def tracker_late_events(spark: SparkSession, tables_dir: str,
                        lag: timedelta = timedelta(hours=24)) -> DataFrame:
    """Bronze rows loaded more than ``lag`` (default 24 hours) after their event."""
    return late_events(_bronze(spark, tables_dir), lag)


def tracker_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event texts found in two or more bronze rows."""
    return (_bronze(spark, tables_dir).groupBy(VALUE)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("status").alias("statuses"),
                 F.min("ingesttime").alias("first_ingest"),
                 F.max("ingesttime").alias("last_ingest"))
            .where(F.col("copies") >= 2))


def tracker_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose value is not one valid JSON object."""
    parsed = parsed_events(_bronze(spark, tables_dir))
    return parsed.where(~F.col("_valid")).select("ingesttime", "status", VALUE)


def tracker_unrepairable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined events the user lookup cannot repair, with the reason."""
    quarantined = parsed_events(with_status(_bronze(spark, tables_dir), QUARANTINED))
    users = load_table(spark, tables_dir, USERS).select(F.col("user_id").alias("_device"))
    orphans = quarantined.join(users.distinct(), on="_device", how="left_anti")
    reason = (F.when(~F.col("_valid"), F.lit("malformed"))
              .when(F.col("_device").isNull() | (F.col("_device") == ""), F.lit("missing"))
              .otherwise(F.lit("unknown_user")))
    return orphans.select(VALUE, F.col("_device").alias("device_id"), reason.alias("reason"))


def tracker_user_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids listed more than once in the lookup."""
    return (load_table(spark, tables_dir, USERS).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("device_id").alias("devices"))
            .where(F.col("rows") >= 2))


def tracker_device_id_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of the device field per status: rows and distinct event texts."""
    parsed = parsed_events(_bronze(spark, tables_dir))
    dev = F.col("_device")
    kind = (F.when(~F.col("_valid"), F.lit("malformed"))
            .when(dev.isNull(), F.lit("missing"))
            .when(F.regexp_replace(dev, r"\s", "") == "", F.lit("empty"))
            .when(is_int32_text(dev), F.lit("integer"))
            .when(dev.startswith("u-"), F.lit("user_id"))
            .otherwise(F.lit("other")))
    per_value = parsed.groupBy(kind.alias("kind"), "status", VALUE).agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_value.groupBy("kind", "status").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("values"))
