"""Token counts of whole texts, by words that are looked up instead of encoded.

The pieces of the vocabulary never hold a space after another character, so a text's count
is the sum over its words (a word keeps the spaces before it). A broadcast table holds the
counts of the corpus's frequent words; each worker encodes a word it does not know once and
remembers it. Words are never shuffled: the frequent ones come from per-task sketches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
#: Frequent words in the broadcast table, and the longest that is kept there or in a worker:
#: at most about 1 MB in the table and 100 MB in a worker.
FREQUENT_WORDS = 20_000
LONGEST_WORD = 32
SKETCH_WORDS = 50_000
SKETCH_GROUPS = 16
REMEMBERED_WORDS = 600_000

_WORDS = re.compile(r" +[^ ]*")
#: A text's last space is a token of its own; the model gives none for an empty input.
_LONE_SPACE = {"": 1}


@lru_cache(maxsize=2)
def load_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model of a file's bytes, loaded once in each worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def read_model(path: str) -> bytes:
    """Bytes of a model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return file.read()


def spaced_words(text: str) -> list[str]:
    """The text's words, each without the one space that the model puts before every input."""
    text = text.replace(SPACE_MARK, " ")
    if "  " not in text and not text.startswith(" ") and not text.endswith(" "):
        return text.split(" ") if text else []
    return [word[1:] for word in _WORDS.findall(f" {text}")]


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """About the most frequent words between single spaces, over all documents.

    Every task sums its words up in a sketch of bounded size. The sketches are merged in
    groups first, so that no single task reads those of all tasks.
    """
    words = (docs.select(F.explode(F.split(F.col(text), " ")).alias("word"),
                         (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
             .where(F.length("word").between(1, LONGEST_WORD)))
    parts = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {SKETCH_WORDS})").alias("sketch"))
    # With a group key, tasks and tables without words make no sketch at all.
    top = (parts.groupBy(F.lit(0).alias("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {SKETCH_WORDS})").alias("sketch"))
        .select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT_WORDS})").alias("top")).first())
    return [r["item"] for r in top.top] if top else []


def token_count(spark: SparkSession, text: Column, model: bytes, frequent: list[str]) -> Column:
    """Number of tokens of each whole text, equal to encoding it at once; 0 for null or empty.

    ``frequent`` only saves time: words outside it are encoded by the worker that meets them.
    """
    lengths = dict(zip(frequent, map(len, load_model(model).encode(frequent, num_threads=1)))) \
        if frequent else {}
    table = spark.sparkContext.broadcast(lengths)
    content = spark.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, known = load_model(content.value), table.value
        remembered = dict(_LONE_SPACE)
        for texts in batches:
            totals = []
            for value in texts:
                words = spaced_words(value or "")
                counts = list(map(known.get, words))
                missed = [w for w, n in zip(words, counts) if n is None]
                new = [w for w in set(missed) if w not in remembered]
                encoded = dict(zip(new, map(len, encoder.encode(new, num_threads=1)))) if new else {}
                totals.append(sum(n for n in counts if n is not None)
                              + sum(encoded[w] if w in encoded else remembered[w] for w in missed))
                if len(remembered) + len(encoded) > REMEMBERED_WORDS:
                    remembered = dict(_LONE_SPACE)
                remembered.update((w, n) for w, n in encoded.items() if len(w) <= LONGEST_WORD)
            yield pd.Series(totals, dtype="int64")

    return count(text)
