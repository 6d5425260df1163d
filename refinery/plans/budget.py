"""Movie budgets: floor rule, quarantine table and floor repair.

Budgets below 1,000,000 are quarantined with their original value for review and
appear in budget silver raised to the floor; records without a budget go to
neither. Both tables are full rebuilds (overwrite), so a rerun never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.numbers import int32_or_null, truncate_to_long
from refinery.operators.quality import audit, ordered, repair_floor, reunite, split
from refinery.plans.movie_model import BUDGET_FLOOR, PAYLOAD, field, new_movies
from refinery.sources.tables import TableStore, load_table

BRONZE = "movie_bronze"


def budget_rows(bronze: DataFrame) -> DataFrame:
    """Distinct (movie_id, movie_title, budget, payload) rows of new records.

    Every typed column is a function of the payload, so the payloads are
    deduplicated alone (a hash aggregate) and the columns derived afterwards.
    """
    return new_movies(bronze).select(PAYLOAD).dropDuplicates().select(
        int32_or_null(field("Id")).alias("movie_id"),
        field("Title").alias("movie_title"),
        truncate_to_long(field("Budget")).alias("budget"),
        F.col(PAYLOAD))


def budget_split(bronze: DataFrame):
    return split(budget_rows(bronze), F.col("budget") >= BUDGET_FLOOR)


def budget_silver_rows(bronze: DataFrame) -> DataFrame:
    parts = budget_split(bronze)
    return reunite(parts.clean, repair_floor(parts.quarantine, "budget", BUDGET_FLOOR))


def budget_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budgets of at least the floor plus lower ones raised to it, one per record."""
    store = TableStore.for_run(spark, "budget_silver")
    out = store.overwrite(budget_silver_rows(load_table(spark, tables_dir, BRONZE)),
                          "budget_silver")
    return ordered(out, "movie_id")


def budget_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records under the budget floor, with their original budget."""
    store = TableStore.for_run(spark, "budget_quarantine")
    rows = budget_split(load_table(spark, tables_dir, BRONZE)).quarantine
    return ordered(store.overwrite(rows, "budget_quarantine"), "movie_id")


def budget_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit of new movie records under the budget floor."""
    new = new_movies(load_table(spark, tables_dir, BRONZE))
    rule = truncate_to_long(field("Budget")) >= BUDGET_FLOOR
    return audit(new.select(PAYLOAD), rule, dedup_cols=[PAYLOAD], with_complete=False)
