"""Original language of new movie records: silver table and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.numbers import int32_or_null
from refinery.operators.quality import ordered
from refinery.plans.movie_model import PAYLOAD, field, new_movies
from refinery.sources.tables import TableStore, load_table

BRONZE = "movie_bronze"


def normalized_code(code: Column) -> Column:
    """A language code without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(code, r"^\s+|\s+$", ""))


def language_rows(bronze: DataFrame) -> DataFrame:
    """Distinct (movie_id, movie_title, OriginalLanguage, payload) of new records."""
    return new_movies(bronze).select(PAYLOAD).dropDuplicates().select(
        int32_or_null(field("Id")).alias("movie_id"),
        field("Title").alias("movie_title"),
        field("OriginalLanguage").alias("OriginalLanguage"),
        F.col(PAYLOAD))


def language_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language silver table (full rebuild), highest movie id first."""
    store = TableStore.for_run(spark, "language_silver")
    out = store.overwrite(language_rows(load_table(spark, tables_dir, BRONZE)),
                          "language_silver")
    return ordered(out, "movie_id", descending=True)


def language_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids and distinct records per original language as delivered."""
    payloads = new_movies(load_table(spark, tables_dir, BRONZE)).select(PAYLOAD).dropDuplicates()
    return payloads.groupBy(field("OriginalLanguage").alias("OriginalLanguage")).agg(
        F.count_distinct(int32_or_null(field("Id"))).alias("movies"),
        F.count(F.lit(1)).alias("payloads"))


def language_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language codes as delivered, normalized, with row and record counts."""
    new = new_movies(load_table(spark, tables_dir, BRONZE))
    per_payload = new.groupBy(field("OriginalLanguage").alias("language"), PAYLOAD).agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_payload.groupBy("language").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("payloads")).select(
        "language",
        normalized_code(F.col("language")).alias("normalized"),
        "rows", "payloads")


def language_dimension(bronze: DataFrame) -> DataFrame:
    """One row per normalized language code of new records.

    variants = the delivered spellings, sorted; rows = new rows; payloads =
    distinct new payloads. A payload carries one language value, so its distinct
    count per normalized code is the sum over spellings.
    """
    new = new_movies(bronze)
    delivered = field("OriginalLanguage")
    per_payload = new.groupBy(delivered.alias("spelling"), PAYLOAD).agg(
        F.count(F.lit(1)).alias("_rows"))
    per_spelling = per_payload.groupBy("spelling").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_payloads"))
    return per_spelling.groupBy(normalized_code(F.col("spelling")).alias("language")).agg(
        F.array_sort(F.collect_list("spelling")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_payloads").cast("bigint").alias("payloads"))


def movie_language_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized language codes with their delivered spellings and counts."""
    return language_dimension(load_table(spark, tables_dir, BRONZE))
