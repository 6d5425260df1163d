"""The operators applied to the tables of a folder: documents, labels, benchmark and pages.

Every function takes a session and the folder, and covers the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (
    decontamination,
    language_id,
    license_scan,
    line_runs,
    quality_classifier,
    quality_rules,
    repeated_text,
    sentencepiece_codec,
    simhash,
    token_counts,
    url_filter,
    whitening,
)
from refinery.session import ensure_checkpoint_dir, new_run_folder

#: Rules for ``judge_pages``: host, start of the path, and verdict.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
SHINGLE_WORDS = 3
MAX_BITS = 2
MAX_TOKENS = 4096
GOOD_SCORE = 0.7
#: A line is dropped from all documents if so many hold it; documents are counted in so many deliveries.
FREQUENT_LINE_DOCUMENTS = 10
DELIVERIES = 4
#: The result of ``documents_without_frequent_lines``, stated in DuckDB SQL.
FREQUENT_LINES_SQL = Path(__file__).with_name("documents_without_frequent_lines.sql")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def tokenizer_model() -> bytes:
    """The 32k SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark texts as question and answer: the last sentence is the answer."""
    text = F.trim("text")
    parts = r"^((?s:.*)[.!?])\s+(\S(?s:.*))$"
    question = F.regexp_extract(text, parts, 1)
    return _table(spark, tables, "benchmark").select(
        "item_id", F.when(question != "", question).otherwise(text).alias("question"),
        F.regexp_extract(text, parts, 2).alias("answer"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, with the passage and how much of them it holds."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), benchmark_items(spark, tables))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, deciding URL rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = _table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).drop("url")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two of three documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = language_id.fit(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"),
                         language_id.language_column(spark, model, F.col("text")).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three of four."""
    docs, labels = (_table(spark, tables, name) for name in ("documents", "labels"))
    held_out = _fold(4) == 2
    model = quality_classifier.fit(docs, labels.where(~held_out))
    scored = quality_classifier.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece numbers of every document, and the text that they decode to."""
    model = tokenizer_model()
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(docs, model, decoded="decoded")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    docs = _table(spark, tables, "documents")
    return simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of tokens."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    tokens = token_counts.token_count(spark, F.col("text"), tokenizer_model(), token_counts.frequent_words(docs))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that repeat earlier text."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    marked = repeated_text.with_repeats(docs)
    return (marked.select("doc_id", repeated_text.kept_digest(F.col("text"), F.col("repeats")).alias("kept"))
            .select("doc_id", "kept.*"))


def documents_without_frequent_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    runs = line_runs.LineRuns(spark, new_run_folder(spark, "line-runs"), FREQUENT_LINE_DOCUMENTS)
    files = sorted(docs.inputFiles())
    for first in range(min(DELIVERIES, len(files))):
        runs.add(spark.read.schema(docs.schema).parquet(*files[first::DELIVERIES]))
    marked = line_runs.with_frequent_lines(docs, runs.frequent())
    text, dropped = F.coalesce("text", F.lit("")), F.col("frequent_lines")
    return marked.select(
        "doc_id", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(line_runs.without_lines(text, dropped), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding's whitened values, one row per component, and its deviation from the mean.

    Vectors of another size than most are left out, like those with null or infinite entries.
    """
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    size = whitening.vector_size(vectors, "embedding")
    usable = vectors.where(whitening.is_usable(F.col("embedding"), size))
    fitted = whitening.fit(usable, "embedding", size)
    found = usable.select("vec_id", whitening.whitened(F.col("embedding"), fitted).alias("found"))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return (found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error).cast("double").alias("identity_error")))


def quality_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, and whether it passes the fixed and the statistical rules."""
    ensure_checkpoint_dir(spark)
    docs = _table(spark, tables, "documents")
    counted = (docs.select("doc_id", "lang", "source", quality_rules.counts_column(F.col("text")).alias("counts"))
               .select("doc_id", "lang", "source", "counts.*").checkpoint())
    judged = quality_rules.reject_outliers(counted)
    failed = quality_rules.base_failed()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")
