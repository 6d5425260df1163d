"""The tracker event: JSON text in bronze, typed columns in silver.

An event is clean when its device field, read as text (a bare JSON number gives
its digits), is an integer that fits in 32 bits. Anything else (a user id, N/A,
empty, missing, or text that is not a JSON object at all) is quarantined; events
whose device field holds a user id can be repaired through the user lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.json import device_text, has_more_text, is_json_object, parse_event
from refinery.functions.numbers import is_int32_text
from refinery.functions.time import parse_utc_timestamp, utc_date
from refinery.operators.status import LOADED, QUARANTINED, mark_by_rule

VALUE = "value"
SILVER_COLUMNS = ["value", "device_id", "steps", "eventtime", "name", "p_eventdate"]


def parsed_events(df: DataFrame) -> DataFrame:
    """Add ``_e`` (raw field texts), ``_valid``, ``_device`` and typed event columns."""
    e = parse_event(F.col(VALUE))
    out = df.withColumn("_e", e)
    out = out.select(
        "*",
        (is_json_object(F.col("_e")) & ~has_more_text(VALUE)).alias("_valid"),
        device_text(F.col("_e")).alias("_device"),
        F.col("_e.steps").try_cast("int").alias("_steps"),
        parse_utc_timestamp(F.col("_e.time")).alias("_eventtime"),
        F.col("_e.name").alias("_name"))
    return out.withColumn("_eventdate", utc_date("_eventtime"))


def clean_rule() -> Column:
    """True when the device text is an integer within 32 bits (on parsed events)."""
    return F.coalesce(is_int32_text(F.col("_device")), F.lit(False))


def silver_columns(device: Column) -> list[Column]:
    return [F.col(VALUE), device.alias("device_id"), F.col("_steps").alias("steps"),
            F.col("_eventtime").alias("eventtime"), F.col("_name").alias("name"),
            F.col("_eventdate").alias("p_eventdate")]


def to_silver(parsed: DataFrame) -> DataFrame:
    """Typed silver rows of clean parsed events (day, month and hour dropped)."""
    return parsed.where(clean_rule()).select(
        *silver_columns(F.col("_device").try_cast("int")))


def to_quarantine(parsed: DataFrame) -> DataFrame:
    """Non-clean parsed events, keeping the device text for repair."""
    return parsed.where(~clean_rule()).select(*silver_columns(F.col("_device")))


def event_outcome() -> Column:
    """Status earned by a new event: loaded when clean, else quarantined."""
    return F.when(clean_rule(), F.lit(LOADED)).otherwise(F.lit(QUARANTINED))


def mark_events(bronze: DataFrame) -> DataFrame:
    """Mark every bronze row whose value equals a new row's value."""
    return mark_by_rule(bronze, VALUE, event_outcome(), prepare=parsed_events)


def usable_rows(bronze: DataFrame) -> DataFrame:
    """Usable events of all bronze rows, whatever their status, re-sent copies included.

    Valid JSON object, clean device and a parseable time. Columns: value, device_id,
    steps, eventtime, event_date.
    """
    parsed = parsed_events(bronze.select(VALUE))
    usable = parsed.where(F.col("_valid") & clean_rule() & F.col("_eventtime").isNotNull())
    return usable.select(
        VALUE, F.col("_device").try_cast("int").alias("device_id"),
        F.col("_steps").alias("steps"), F.col("_eventtime").alias("eventtime"),
        F.col("_eventdate").alias("event_date"))


def usable_events(bronze: DataFrame) -> DataFrame:
    """The usable events, each once however often it was sent."""
    return usable_rows(bronze).dropDuplicates([VALUE])


def user_device(users: DataFrame) -> Column:
    """The lookup's device id as INT, NULL when missing or not an integer."""
    return F.when(is_int32_text(F.col("device_id")), F.col("device_id").try_cast("int"))
