"""From raw documents to training data: the stages of the corpus pipeline, in order.

Each stage reads what the one before it kept, stored as Parquet. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontamination, language_id, queries, repeated_text, sentencepiece_codec, simhash
from refinery.llm.text import use_small_batches
from refinery.session import new_run_folder

#: Share of a text's letter n-grams that its language must account for.
LEAST_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that the corpus labels."""
    use_small_batches(spark)
    model = language_id.fit(docs)
    judged = docs.withColumn("_found", language_id.language_column(spark, model, F.col("text")))
    return judged.where((F.col("_found.lang") != language_id.UNKNOWN)
                        & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)).drop("_found")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    use_small_batches(spark)
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    kept = (groups.where("keeper").groupBy("doc_id", "fingerprint").agg(F.min("text_hash").alias("_kept"))
            .select(F.col("doc_id").alias("_id"), "_kept"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["_id"]) & (hashed["_hash"] == kept["_kept"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).drop("_hash")


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages that repeat earlier text; documents with nothing left go."""
    use_small_batches(spark)
    marked = repeated_text.with_repeats(docs, into="_found")
    cut = marked.withColumn("text", repeated_text.kept_text(F.col("text"), F.col("_found")))
    return (cut.where(F.col("_found").isNull() | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.col("_found").isNull(), F.col("n_chars")).otherwise(F.length("text")))
            .select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark item's question and answer.

    A leak is a matter of the text alone, so rows are matched by its hash: ids may be null or shared.
    """
    use_small_batches(spark)
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    leaks = decontamination.find_leaks(hashed, queries.benchmark_items(spark, tables), doc_id="_hash")
    return hashed.join(leaks.select(F.col("doc_id").alias("_hash")).distinct(), "_hash", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds the piece numbers that a model trains on."""
    use_small_batches(spark)
    return sentencepiece_codec.encode_documents(docs, queries.tokenizer_model())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored under the shared work folder."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
