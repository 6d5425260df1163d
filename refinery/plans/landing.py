"""From landing files to silver, file by file and only once.

A ledger in the job's store names every file taken, its modification time and the clock of
its load. It is written before the load's bronze rows, which carry the same clock: a load
that stopped in between has no rows in bronze, so its files are taken again. A file that is
delivered again, with a new modification time, is a new file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans import movie_files, movies, tracker
from refinery.plans.movie_model import PAYLOAD
from refinery.sources.documents import feed_documents, read_landing_texts
from refinery.sources.files import file_manifest
from refinery.sources.tables import TableStore, load_table, read_table

LEDGER = "loaded_files"
FILE = ["file_path", "modified_at"]


def load_once(store: TableStore, table: str, files: DataFrame, load: Callable[[DataFrame, dt.datetime], object],
              at: dt.datetime | None = None) -> int:
    """Loads the ``files`` that ``table`` does not hold yet; returns their number.

    ``files`` has the columns ``file_path, modified_at``. ``load`` gets those to take and the
    load's clock, which the rows it appends to ``table`` must have as ``ingesttime``.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    clock = F.lit(at).cast("timestamp")
    files, ledger = files.select(FILE).distinct(), f"{table}_{LEDGER}"
    if store.exists(ledger) and store.exists(table):
        ended = store.read(table).select("ingesttime").distinct()
        loaded = store.read(ledger).join(ended, "ingesttime", "left_semi").select(FILE)
        files = files.subtract(loaded)
        if files.isEmpty():
            return 0
        if not ended.where(F.col("ingesttime") == clock).isEmpty():
            raise ValueError(f"{table} already has a load with the clock {at}")
    store.append(files.withColumn("ingesttime", clock), ledger, register=False)
    taken = store.read(ledger).where(F.col("ingesttime") == clock).select(FILE).distinct()
    number = taken.count()
    if number:
        load(taken, at)
    return number


def run_movie_landing(store: TableStore, files: DataFrame, source: str = movie_files.DEFAULT_SOURCE,
                      at: dt.datetime | None = None) -> DataFrame:
    """Takes new feed files into bronze, then runs the main movie job; returns silver.

    ``files`` has the columns ``file_path, modified_at, body``. A new key in the records
    widens bronze and silver alike, and is null in the records that lack it.
    """
    feed = feed_documents(files)

    def load(taken: DataFrame, clock: dt.datetime) -> None:
        movie_files.append_documents(store, feed.join(taken, FILE, "left_semi"), source, clock)

    load_once(store, movies.BRONZE, feed, load, at)
    return _movie_silver(store)


def run_movie_folder(store: TableStore, folder: str, source: str = movie_files.DEFAULT_SOURCE,
                     at: dt.datetime | None = None) -> DataFrame:
    """The same for a landing folder, of which only new files are read."""

    def load(taken: DataFrame, clock: dt.datetime) -> None:
        # Only names come to the driver, which lists the files of any read anyway.
        paths = [row.file_path for row in taken.select("file_path").toLocalIterator()]
        movie_files.append_documents(store, read_landing_texts(store.spark, paths), source, clock)

    load_once(store, movies.BRONZE, feed_documents(file_manifest(store.spark, folder, recursive=True)), load, at)
    return _movie_silver(store)


def _movie_silver(store: TableStore) -> DataFrame:
    """The main movie job over the store's bronze."""
    if not store.exists(movies.BRONZE):
        raise ValueError("the landing folder has no feed files, and no earlier load left a bronze table")
    bronze = store.read(movies.BRONZE)
    if store.exists(movies.SILVER):
        movie_files.widen_table(store, store.read(movies.SILVER), bronze.schema[PAYLOAD].dataType, movies.SILVER)
    return movies.run_movie_job(store, bronze).silver


def run_tracker_landing(store: TableStore, lines: DataFrame, users: DataFrame, source: str = tracker.DEFAULT_SOURCE,
                        at: dt.datetime | None = None) -> DataFrame:
    """Takes new files of tracker lines into bronze, then runs the tracker job; returns silver.

    ``lines`` has the columns ``value, source_file``. A line that is no valid event stays in
    bronze with its text.
    """
    files = lines.select(F.col("source_file").alias("file_path"), F.lit(None).cast("timestamp").alias("modified_at"))

    def load(taken: DataFrame, clock: dt.datetime) -> None:
        new = lines.join(taken.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
        store.append(tracker.stamp_raw(new.select("value"), source, clock), tracker.BRONZE, partition_by="p_ingestdate")

    load_once(store, tracker.BRONZE, files, load, at)
    bronze = read_table(store.spark, store.catalog_name(tracker.BRONZE))
    return tracker.run_tracker_job(store, bronze, users, bronze_partition="p_ingestdate")


def movie_landing_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie silver from landed feed files: ingest, validate, repair, mark."""
    return run_movie_landing(TableStore.for_run(spark, "movie_landing_to_silver"),
                             load_table(spark, tables_dir, movie_files.FILES))


def tracker_landing_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker silver from raw landed lines: ingest, keep clean events, repair the others."""
    raw = spark.read.schema(tracker.RAW_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{tracker.RAW}.parquet")
    return run_tracker_landing(TableStore.for_run(spark, "tracker_landing_to_silver"), raw,
                               load_table(spark, tables_dir, tracker.USERS))
