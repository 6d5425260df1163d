"""Streaming jobs over a folder of input tables, run to completion.

Each job streams an input table (its Parquet files are the arriving files), runs
the stream until everything available is processed, and returns the resulting
sink table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.plans.tracker_model import SILVER_COLUMNS, parsed_events, to_silver
from refinery.session import new_run_folder
from refinery.sources.tables import partition_last
from refinery.streaming.streams import (
    StreamTarget,
    daily_steps_stream,
    ingest_movie_stream,
    ingest_tracker_stream,
    movie_documents_to_bronze,
    movie_stream_to_silver,
    read_latest_totals,
    silver_movie_stream,
    silver_tracker_stream,
    stream_files_table,
    tracker_lines_to_bronze,
    upsert_daily_steps,
)

MOVIE_SOURCE = "files.filmfeed.example"
TRACKER_SOURCE = "feed.steptrack.example"


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Stream the files of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    if schema is None:
        schema = _schema(spark, tables_dir, name)
    # A stream reads a folder, not one file. As a pattern, the path fits a table stored as
    # one file and one stored as a folder of part files.
    return stream_files_table(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(_table_path(tables_dir, name)).schema


def _target(run: str, name: str) -> StreamTarget:
    return StreamTarget(f"{run}/{name}", f"{run}/_checkpoints/{name}")


def movie_files_stream_ingest(spark: SparkSession, tables_dir: str,
                              source: str = MOVIE_SOURCE) -> DataFrame:
    """Stream landed feed files into bronze, once per file across restarts."""
    run = new_run_folder(spark, "movie_files_stream_ingest")
    files = _stream(spark, tables_dir, "movie_files")
    target = _target(run, "movie_bronze")
    ingest_movie_stream(files, target, source)
    schema = movie_documents_to_bronze(files, source).schema
    return spark.read.schema(schema).parquet(target.output)


def movie_stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream new bronze movies into silver, one row per distinct payload."""
    run = new_run_folder(spark, "movie_stream_silver")
    bronze = _stream(spark, tables_dir, "movie_bronze")
    target = _target(run, "movie_silver")
    silver_movie_stream(bronze, target)
    return spark.read.schema(movie_stream_to_silver(bronze).schema).parquet(target.output)


def tracker_stream_ingest(spark: SparkSession, tables_dir: str,
                          source: str = TRACKER_SOURCE) -> DataFrame:
    """Stream raw tracker lines into bronze partitioned by load date."""
    run = new_run_folder(spark, "tracker_stream_ingest")
    raw = _stream(spark, tables_dir, "tracker_raw", "value STRING, source_file STRING")
    target = _target(run, "tracker_bronze")
    ingest_tracker_stream(raw.select("value"), target, source)
    schema = partition_last(tracker_lines_to_bronze(raw.select("value"), source).schema,
                          "p_ingestdate")
    return spark.read.schema(schema).parquet(target.output)


def tracker_stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream new tracker events into silver and quarantine; return silver."""
    run = new_run_folder(spark, "tracker_stream_silver")
    bronze = _stream(spark, tables_dir, "tracker_bronze")
    silver, quarantine = _target(run, "tracker_silver"), _target(run, "tracker_quarantine")
    silver_tracker_stream(bronze, silver, quarantine)
    schema = partition_last(to_silver(parsed_events(bronze)).schema, "p_eventdate")
    return spark.read.schema(schema).parquet(silver.output).select(*SILVER_COLUMNS)


def tracker_stream_daily_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily steps per device over the tracker stream, after all input."""
    run = new_run_folder(spark, "tracker_stream_daily_steps")
    bronze = _stream(spark, tables_dir, "tracker_bronze")
    target = _target(run, "daily_steps")
    upsert_daily_steps(bronze, target)
    return read_latest_totals(spark, target.output, daily_steps_stream(bronze).schema)
