"""The whole film catalogue in one run: landing folder to bronze, silver and gold."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.numbers import int32_or_null
from refinery.operators.status import NEW, tag_status
from refinery.plans import budget, genres, gold, landing, language, movie_files, movies
from refinery.plans.movie_model import field
from refinery.sources.tables import TableStore, load_table


def run_catalogue(store: TableStore, files: DataFrame, source: str = movie_files.DEFAULT_SOURCE,
                  at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Takes new feed files in once, then builds every table of the catalogue from bronze.

    Movie silver grows by what is new. The other tables are written over, from all records
    that the store's bronze holds, so a rerun leaves the same rows.
    """
    silver = landing.run_movie_landing(store, files, source, at)
    bronze = store.read(movies.BRONZE)
    records = tag_status(bronze, NEW)
    built = {name: store.overwrite(rows, name) for name, rows in {
        "language_silver": language.language_rows(records),
        "budget_silver": budget.budget_silver_rows(records),
        "budget_quarantine": budget.budget_split(records).quarantine,
        "genre_silver": genres.genre_rows(records),
        "movie_genre_bridge": genres.bridge_rows(records)}.items()}
    wide = gold.gold_rows(silver, built["budget_silver"], built["language_silver"], built["genre_silver"])
    return {movies.BRONZE: bronze, movies.SILVER: silver, **built, gold.GOLD: store.overwrite(wide, gold.GOLD)}


def table_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and different movie ids of each table, as read back from storage."""
    def counted(name: str, table: DataFrame) -> DataFrame:
        movie = F.col("movie_id") if "movie_id" in table.columns else int32_or_null(field("Id"))
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                         F.count_distinct(movie).alias("movies"))

    return reduce(DataFrame.unionByName, (counted(name, table) for name, table in tables.items()))


def catalogue_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every table of the catalogue from the landed feed files, and reports what each holds."""
    files = load_table(spark, tables_dir, movie_files.FILES)
    return table_report(run_catalogue(TableStore.for_run(spark, "catalogue_full_run"), files))
