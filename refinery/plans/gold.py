"""The catalogue's gold table: one wide row per valid new movie record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.envelope import explode_child
from refinery.operators.keys import HASH
from refinery.plans.budget import budget_silver_rows
from refinery.plans.genres import GENRE_FIELDS
from refinery.plans.language import language_rows
from refinery.plans.movie_incremental import increment_rows
from refinery.plans.movie_model import PAYLOAD, distinct_payloads, new_movies
from refinery.sources.tables import TableStore, load_table

GOLD = "movie_gold"


def gold_rows(movies: DataFrame, budgets: DataFrame, languages: DataFrame, genres: DataFrame) -> DataFrame:
    """Joins the silver tables on the whole payload; movies without budget, language or genres stay.

    All sides are dealt out by one hash of the payload, so each is shuffled once and the
    joined rows stay where they are from join to join.
    """
    def keyed(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.xxhash64(PAYLOAD).alias(HASH), PAYLOAD, *columns)

    key = [HASH, PAYLOAD]
    gathered = keyed(genres, "genre_id", "genre_name").groupBy(key).agg(
        F.sort_array(F.collect_set(F.struct("genre_id", "genre_name"))).alias("genres"))
    joined = (keyed(movies, "movie_id", "Title", "RunTime", "Revenue", "Price")
              .join(keyed(budgets, F.col("budget").alias("Budget")), key, "left")
              .join(keyed(languages, "OriginalLanguage"), key, "left")
              .join(gathered, key, "left"))
    none = F.array().cast(gathered.schema["genres"].dataType)
    return joined.select("movie_id", "Title", "OriginalLanguage", "RunTime", "Budget", "Revenue", "Price",
                         F.coalesce("genres", none).alias("genres"), PAYLOAD)


def build_gold(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Writes the silver tables of the new records and the gold table joined from them, over any earlier ones."""
    records = distinct_payloads(new_movies(bronze))
    genres = explode_child(records, f"{PAYLOAD}.genres", GENRE_FIELDS, keep=[PAYLOAD])
    silver = [store.overwrite(rows, table) for table, rows in {
        "movie_silver": increment_rows(new_movies(bronze)), "budget_silver": budget_silver_rows(bronze),
        "language_silver": language_rows(bronze), "genre_silver": genres}.items()]
    return store.overwrite(gold_rows(*silver), GOLD)


def movie_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold table of the new movie records with a runtime."""
    return build_gold(TableStore.for_run(spark, GOLD), load_table(spark, tables_dir, "movie_bronze"))
