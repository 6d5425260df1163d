"""Listing landing files without reading their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Last segment of a path: the file name, without any directory."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def file_manifest(spark: SparkSession, directory: str,
                  contains: str | None = None, recursive: bool = False) -> DataFrame:
    """List the files directly under ``directory``, or at any depth; keep paths containing ``contains``.

    Uses the ``binaryFile`` source and selects only metadata columns, so Spark never
    reads file contents. The listing is a distributed DataFrame, not a driver list.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", recursive)
               .load(directory)
               .select(F.col("path").alias("file_path"), "length",
                       F.col("modificationTime").alias("modified_at")))
    if contains is not None:
        listing = listing.where(F.col("file_path").contains(contains))
    return listing


def manifest_of_texts(files: DataFrame, contains: str | None = "movie_",
                      path_col: str = "file_path", body_col: str = "body",
                      modified_col: str = "modified_at") -> DataFrame:
    """Manifest of files already held as (path, text) rows, e.g. a landing table.

    ``contains`` is tested against the whole path, case-sensitively, so a directory
    name can match. Length is the body's size in UTF-8 bytes; bodies are not parsed.
    """
    out = files
    if contains is not None:
        out = out.where(F.col(path_col).contains(contains))
    return out.select(F.col(path_col).alias("file_path"),
                      F.octet_length(F.col(body_col)).cast("bigint").alias("length"),
                      F.col(modified_col).alias("modified_at"))
