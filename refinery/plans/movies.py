"""Movie bronze to silver: type, deduplicate, route by runtime, repair, mark.

The full run, step by step:

1. New bronze rows are typed; distinct payloads with a runtime of at least zero
   are appended to silver (created on the first run).
2. Every bronze row whose payload equals a new row's payload is marked ``loaded``
   (runtime >= 0) or ``quarantined`` (runtime < 0); the marked bronze is written as
   a new version. New rows without a runtime stay ``new``.
3. The quarantined rows of that version are re-read, made positive and
   deduplicated, and appended to silver unless already there.
4. Repaired rows become ``loaded`` in a final bronze version, so a rerun does not
   repair them again; a rerun of the whole job changes no table. Only these rows are
   written again: the marked version keeps them in a folder of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.quality import audit, complete_rows, ordered
from refinery.operators.status import LOADED, QUARANTINED, mark_by_rule, with_status
from refinery.plans.incremental import append_absent
from refinery.plans.language import language_dimension, normalized_code
from refinery.plans.movie_model import (
    PAYLOAD,
    distinct_payloads,
    field,
    new_movies,
    repaired_runtime,
    runtime_rule,
    typed_movies,
)
from refinery.sources.tables import TableStore, load_table

BRONZE = "movie_bronze"
SILVER = "movie_silver"


def runtime_outcome() -> Column:
    """Status a new row's payload earns under the runtime rule (NULL: no decision)."""
    rule = runtime_rule()
    return F.when(rule, F.lit(LOADED)).when(~rule, F.lit(QUARANTINED))


def mark_runtime(bronze: DataFrame) -> DataFrame:
    """Bronze with rows marked ``loaded``/``quarantined`` by the runtime rule."""
    return mark_by_rule(bronze, PAYLOAD, runtime_outcome())


def clean_movies(bronze: DataFrame) -> DataFrame:
    """Distinct typed new movies with a valid runtime."""
    valid = new_movies(bronze).where(runtime_rule())
    return typed_movies(distinct_payloads(valid))


def repaired_movies(marked: DataFrame) -> DataFrame:
    """Distinct typed quarantined movies with the runtime made positive."""
    quarantined = with_status(marked, QUARANTINED)
    return typed_movies(distinct_payloads(quarantined), runtime=repaired_runtime())


def unrouted_movies(bronze: DataFrame) -> DataFrame:
    """Distinct typed new movies without a runtime: neither clean nor quarantined."""
    missing = new_movies(bronze).where(field("RunTime").isNull())
    return typed_movies(distinct_payloads(missing))


def settle_repaired(marked: DataFrame) -> DataFrame:
    """Final statuses: every quarantined row has been repaired, so it is loaded."""
    return marked.withColumn(
        "status", F.when(F.col("status") == QUARANTINED, F.lit(LOADED))
        .otherwise(F.col("status")))


@dataclass
class MovieRun:
    silver: DataFrame
    marked: DataFrame
    repaired: DataFrame
    final: DataFrame
    #: Rows by outcome, counted while the tables were written.
    counts: dict[str, int]


def run_movie_job(store: TableStore, bronze: DataFrame) -> MovieRun:
    """Full run over ``bronze``; writes silver and two bronze versions in ``store``."""
    before = store.written[SILVER]
    append_absent(store, clean_movies(bronze), SILVER, PAYLOAD)
    clean, rows = store.written[SILVER], store.written[BRONZE]
    marked = store.write_open_version(mark_runtime(bronze), BRONZE, F.col("status") == QUARANTINED)
    waiting, settled = store.read_open(BRONZE), store.written[BRONZE]
    repaired = append_absent(store, repaired_movies(waiting), SILVER, PAYLOAD)
    final = store.close_version(settle_repaired(waiting), BRONZE)
    counts = {"bronze_rows": settled - rows, "quarantined_rows": store.written[BRONZE] - settled,
              "clean_movies": clean - before, "repaired_movies": store.written[SILVER] - clean}
    return MovieRun(store.read(SILVER), marked, repaired, final, counts)


def with_clean_language(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Silver with ``OriginalLanguage`` before the payload, as the dimension's normalized code.

    Spellings that the dimension lacks are normalized by the same rule; no row is lost or
    doubled, since a spelling belongs to one code.
    """
    delivered = field("OriginalLanguage")
    codes = dimension.select(F.explode("variants").alias("_spelling"), F.col("language").alias("_code"))
    return silver.join(codes, delivered == F.col("_spelling"), "left").select(
        *[c for c in silver.columns if c != PAYLOAD],
        F.coalesce("_code", normalized_code(delivered)).alias("OriginalLanguage"), PAYLOAD)


# ---- jobs over a folder of input tables -------------------------------------------


def movie_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main movie silver table after a full run, highest movie id first."""
    store = TableStore.for_run(spark, "movie_silver")
    run = run_movie_job(store, load_table(spark, tables_dir, BRONZE))
    return ordered(run.silver, "movie_id", descending=True)


def movie_silver_language_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie silver with normalized original languages, written as a table of its own."""
    store = TableStore.for_run(spark, "movie_silver_language_clean")
    bronze = load_table(spark, tables_dir, BRONZE)
    silver = run_movie_job(store, bronze).silver
    return store.overwrite(with_clean_language(silver, language_dimension(bronze)),
                           "movie_silver_language_clean")


def movie_bronze_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after validation and before repair, written as a new version."""
    store = TableStore.for_run(spark, "movie_bronze_status")
    return store.write_version(mark_runtime(load_table(spark, tables_dir, BRONZE)), BRONZE)


def movie_runtime_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records re-read after marking, repaired and appended to silver."""
    store = TableStore.for_run(spark, "movie_runtime_repair")
    marked = store.write_version(mark_runtime(load_table(spark, tables_dir, BRONZE)), BRONZE)
    return append_absent(store, repaired_movies(marked), SILVER, PAYLOAD)


def movie_bronze_final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after a full run: repaired records are loaded too."""
    store = TableStore.for_run(spark, "movie_bronze_final_status")
    return run_movie_job(store, load_table(spark, tables_dir, BRONZE)).final


def movie_unrouted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New movie records without a runtime, which stay ``new``."""
    return unrouted_movies(load_table(spark, tables_dir, BRONZE))


def movie_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed new records with no missing top-level value, before deduplication."""
    typed = typed_movies(new_movies(load_table(spark, tables_dir, BRONZE)))
    return complete_rows(typed, ["movie_id", "Title", "Overview", "Budget", "Revenue",
                                 "RunTime", "Price"])


def runtime_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit of new movie records under the runtime rule."""
    typed = typed_movies(new_movies(load_table(spark, tables_dir, BRONZE)))
    return audit(typed, runtime_rule(),
                 complete_subset=["movie_id", "Title", "Overview", "Budget", "Revenue",
                                  "RunTime", "Price"],
                 dedup_cols=[PAYLOAD])


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Rows per (status before, status after) for one full run over ``bronze``.

    The final status of a row is a function of its payload and its old status, so
    the transition table is one pass over bronze with the same marking join as the
    run itself, then a small aggregate.
    """
    tagged = bronze.withColumn("status_before", F.col("status"))
    after = settle_repaired(mark_runtime(tagged))
    return after.groupBy("status_before", F.col("status").alias("status_after")).agg(
        F.count(F.lit(1)).alias("rows"))


def movie_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a full movie run moves bronze rows between statuses."""
    return status_transitions(load_table(spark, tables_dir, BRONZE))
