"""Streaming ingest and bronze-to-silver jobs.

Sources are file streams (new files in a folder become new input); each job runs
with ``trigger(availableNow=True)`` by default, processing what has landed and
stopping, and can be restarted at any time from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from refinery.functions.time import utc_date
from refinery.operators.status import NEW, with_status
from refinery.plans.movie_model import PAYLOAD, RECORD_SCHEMA, field, repaired_runtime, typed_movies
from refinery.plans.tracker_model import (
    VALUE,
    parsed_events,
    to_quarantine,
    to_silver,
    usable_events,
)
from refinery.sources.documents import feed_documents, parse_records


@dataclass
class StreamTarget:
    """Where a stream writes: its output folder and its checkpoint folder."""

    output: str
    checkpoint: str


def _run(writer, available_now: bool = True) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _file_sink(df: DataFrame, target: StreamTarget, partition_by: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", target.output)
              .option("checkpointLocation", target.checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _run(writer, available_now)


def stream_files_table(spark: SparkSession, path: str, schema: StructType | str,
                       glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in folder ``path``.

    ``glob`` keeps only matching file names (e.g. one table's files in a shared
    landing folder).
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_landing_texts(spark: SparkSession, directory: str) -> DataFrame:
    """A stream of whole landing files as (file_path, modified_at, body) rows."""
    return (spark.readStream.text(directory, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("body")))


def movie_documents_to_bronze(documents: DataFrame, source: str) -> DataFrame:
    """Bronze rows from a stream of feed documents, parsed with the declared schema."""
    payloads = parse_records(feed_documents(documents), RECORD_SCHEMA, "movie", alias=PAYLOAD)
    return payloads.select(
        F.lit(source).alias("datasource"), F.current_timestamp().alias("ingesttime"),
        PAYLOAD, F.lit(NEW).alias("status")).withColumn(
        "p_ingestdate", utc_date("ingesttime"))


def ingest_movie_stream(documents: DataFrame, target: StreamTarget, source: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append one bronze row per movie record of each landed feed file."""
    return _file_sink(movie_documents_to_bronze(documents, source), target,
                      available_now=available_now)


def movie_stream_to_silver(bronze_stream: DataFrame) -> DataFrame:
    """Typed new movies with a runtime, made positive, once per distinct payload.

    The streaming deduplication keeps the seen payloads in the state store, so a
    copy arriving in a later micro-batch (or after a restart) is dropped.
    """
    new = with_status(bronze_stream, NEW).where(field("RunTime").isNotNull())
    unique = new.select(PAYLOAD).dropDuplicates([PAYLOAD])
    return typed_movies(unique, runtime=repaired_runtime())


def silver_movie_stream(bronze_stream: DataFrame, target: StreamTarget,
                        available_now: bool = True) -> StreamingQuery:
    return _file_sink(movie_stream_to_silver(bronze_stream), target,
                      available_now=available_now)


def tracker_lines_to_bronze(raw_stream: DataFrame, source: str) -> DataFrame:
    return raw_stream.select(
        F.lit(source).alias("datasource"), F.current_timestamp().alias("ingesttime"),
        F.lit(NEW).alias("status"), F.col(VALUE)).withColumn(
        "p_ingestdate", utc_date("ingesttime"))


def ingest_tracker_stream(raw_stream: DataFrame, target: StreamTarget, source: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append raw tracker lines to bronze, partitioned by load date."""
    return _file_sink(tracker_lines_to_bronze(raw_stream, source), target,
                      partition_by="p_ingestdate", available_now=available_now)


def silver_tracker_stream(bronze_stream: DataFrame, silver: StreamTarget,
                          quarantine: StreamTarget,
                          available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Split new tracker events into silver and quarantine, each exactly once."""
    parsed = parsed_events(with_status(bronze_stream, NEW))
    q1 = _file_sink(to_silver(parsed), silver, partition_by="p_eventdate",
                    available_now=available_now)
    q2 = _file_sink(to_quarantine(parsed), quarantine, partition_by="p_eventdate",
                    available_now=available_now)
    return q1, q2


def daily_steps_stream(bronze_stream: DataFrame) -> DataFrame:
    """Running events and steps per device and event day over distinct usable events.

    No watermark: a late event still updates its own day, so the state holds every
    seen event text and every open (device, day) total.
    """
    events = usable_events(bronze_stream)
    return events.groupBy("device_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("steps").cast("bigint").alias("total_steps"))


def upsert_daily_steps(bronze_stream: DataFrame, target: StreamTarget,
                       available_now: bool = True) -> StreamingQuery:
    """Write changed daily totals per micro-batch to ``<output>/batch_id=<n>``.

    Each batch folder is overwritten as a whole, so replaying a batch after a
    restart is idempotent; :func:`read_latest_totals` reads the current totals.
    """
    output = target.output.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (daily_steps_stream(bronze_stream).writeStream.outputMode("update")
              .option("checkpointLocation", target.checkpoint).foreachBatch(write_batch))
    return _run(writer, available_now)


def read_latest_totals(spark: SparkSession, output: str,
                       schema: StructType | None = None) -> DataFrame:
    """Current totals: for each (device, day) the row of the latest batch.

    ``schema`` (the stream's result schema) lets an empty output be read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(schema.fields).add("batch_id", "long"))
    updates = reader.parquet(output)
    # One update per key and batch, so both picks come from the same latest row.
    return updates.groupBy("device_id", "event_date").agg(
        F.max_by("events", "batch_id").alias("events"),
        F.max_by("total_steps", "batch_id").alias("total_steps"))
