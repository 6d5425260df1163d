"""Lines that many documents share, counted in levelled runs of line hashes.

Deliveries of documents come one after another. The line hashes of each, with the number of
documents that hold them, make a run: sorted, and dealt to buckets by hash. Runs of one level
lie in one bucketed table. Once a level has ``FAN_OUT`` runs they are merged into one run of
the next, bucket by bucket, so every count is rewritten only about log(deliveries) times.
A new delivery is merged with the runs first: lines known to be frequent are settled and
need no further count; the others become the delivery's own run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.text import text_slices

FAN_OUT = 3
SLICE_CHARS = 1 << 22
#: Up to so many frequent lines (16 bytes each) are sent to all workers; more are joined by a shuffle.
SENT_LINES = 1_000_000

_WHITE = b" \t\n\r\x0b\x0c"
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
_LINE = ["line", "more_line"]


def line_keys(text: str | None) -> list[bytes]:
    """Every line without white space at its ends, and with A-Z in lower case."""
    return [line.strip(_WHITE) for line in (text or "").encode("utf-8", "replace").translate(_LOWER).split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """A row of two longs, 128 bits together, per key."""
    found = b"".join(blake2b(key, digest_size=16).digest() for key in keys)
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def _document_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the different lines of each document."""
    for batch in batches:
        for texts in text_slices(batch["text"], SLICE_CHARS):
            keys = [key for text in texts for key in set(line_keys(text)) if key]
            yield pd.DataFrame(_hashes(keys), columns=_LINE)


class LineRuns:
    """Counts of lines over all deliveries so far, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, documents: int):
        """``documents`` is the number of documents from which on a line is frequent."""
        self.spark, self.folder, self.documents = spark, folder, documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        #: Per level, the name of its table and how many runs that holds.
        self.levels: list[tuple[str, int]] = []

    def add(self, batch: DataFrame, text: str = "text") -> None:
        """Counts the lines of a delivery; every row is a document."""
        lines = batch.select(F.col(text).alias("text")).mapInPandas(_document_lines, "line long, more_line long")
        counts = lines.groupBy(_LINE).agg(F.count("*").alias("documents"))
        for table, runs in self.levels:
            if runs:
                settled = self.spark.table(table).where(F.col("documents") >= self.documents)
                counts = counts.join(settled, _LINE, "left_anti")
        self._append(counts, 0)

    def frequent(self) -> DataFrame:
        """Hashes of the lines that at least ``documents`` documents hold."""
        tables = [self.spark.table(table) for table, runs in self.levels if runs]
        if not tables:
            return self.spark.createDataFrame([], "line long, more_line long")
        runs = tables[0]
        for table in tables[1:]:
            runs = runs.unionByName(table)
        return _summed(runs).where(F.col("documents") >= self.documents).select(_LINE)

    def _append(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append(("", 0))
        table, runs = self.levels[level]
        if not runs:
            table = f"line_runs_{level}_{uuid4().hex}"
        (run.write.bucketBy(self.buckets, _LINE).sortBy(_LINE).option("path", f"{self.folder}/{table}")
         .mode("append").saveAsTable(table))
        self.levels[level] = (table, runs + 1)
        if runs + 1 == FAN_OUT:
            self._append(_summed(self.spark.table(table)), level + 1)
            self.levels[level] = ("", 0)


def _summed(runs: DataFrame) -> DataFrame:
    return runs.groupBy(_LINE).agg(F.sum("documents").alias("documents"))


def with_frequent_lines(docs: DataFrame, frequent: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        into: str = "frequent_lines") -> DataFrame:
    """``docs`` with a column ``into``: the numbers, from 0, of the lines that are ``frequent``.

    Null where there are none. Rows may share an id or have none; equal rows get equal numbers.
    """

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in text_slices(batch["_text"], SLICE_CHARS):
                keys = [line_keys(text) for text in texts]
                sizes = [len(k) for k in keys]
                lines = pd.DataFrame(_hashes([key for own in keys for key in own]), columns=_LINE)
                lines["_id"] = np.repeat(batch.loc[texts.index, "_id"].to_numpy(), sizes)
                lines["_hash"] = np.repeat(batch.loc[texts.index, "_hash"].to_numpy(), sizes)
                lines["number"] = np.concatenate([np.arange(size) for size in sizes])
                yield lines

    # Ids as hashes: with the text's own hash they tell any two different rows apart.
    key = {"_id": F.xxhash64(doc_id), "_hash": F.xxhash64(text)}
    lines = (docs.select(F.col(text).alias("_text"), *(column.alias(name) for name, column in key.items()))
             .mapInPandas(numbered, "line long, more_line long, _id long, _hash long, number int"))
    if frequent.count() <= SENT_LINES:
        frequent = F.broadcast(frequent)
    found = (lines.join(frequent, _LINE, "left_semi").groupBy(*key)
             .agg(F.collect_set("number").alias("_numbers")))
    return (docs.withColumns(key).join(found, [*key], "left").withColumn(into, F.col("_numbers"))
            .drop(*key, "_numbers"))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers, its other lines as they were."""

    @F.pandas_udf("string")
    def keep(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        kept = []
        for value, own in zip(texts, dropped):
            if own is not None:
                gone = set(own)
                value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
            kept.append(value)
        return pd.Series(kept, dtype=object)

    return keep(text, numbers)
