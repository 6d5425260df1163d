"""Whole-file JSON documents: from a landing folder or from (path, text) rows.

A feed delivers one multi-line JSON object per file. Spark cannot split such a file
across tasks, so parallelism comes from the number of files. Documents already held
as rows of a table (``file_path``, ``body``) are parsed record by record; when the
records' schema is not declared it is aggregated from their VARIANT types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructField, StructType

from refinery.functions.json import array_texts, parse_object, single_variant
from refinery.operators.envelope import unnest_envelope
from refinery.sources.files import file_name


def read_documents(spark: SparkSession, paths: str | list[str],
                   glob: str | None = None, schema: StructType | str | None = None,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read whole-file JSON documents (one object per file) from storage.

    ``glob`` filters on the file name only (``pathGlobFilter``). In PERMISSIVE mode a
    truncated document yields no payload rows and no error; pass ``FAILFAST`` to fail.
    """
    reader = spark.read.option("multiLine", True).option("mode", mode)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, list) else [paths])


def read_landing_texts(spark: SparkSession, paths: str | list[str],
                       glob: str | None = None) -> DataFrame:
    """Read each file of landing folders, at any depth, as one (file_path, modified_at, body) row."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"))


def feed_documents(files: DataFrame, name_contains: str = "movie_",
                   path_col: str = "file_path") -> DataFrame:
    """Keep files whose *file name* (not directory) contains ``name_contains``."""
    return files.where(file_name(path_col).contains(name_contains))


#: Names of VARIANT types that differ in a table schema. Quoted field names stay as they are.
_TABLE_TYPES = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<>|\bOBJECT<|\bDECIMAL\(\d+,\d+\)|\bVARIANT\b(?!:)")


def _table_type(found: re.Match) -> str:
    name = found.group()
    if name.startswith("`"):
        return name
    return {"OBJECT<>": "VOID", "OBJECT<": "STRUCT<", "VARIANT": "STRING"}.get(name, "DOUBLE")


def infer_schema(objects: DataFrame, text_col: str) -> StructType:
    """One schema for all texts that are a JSON object, found in one pass; no fields if there are none.

    Fields come in name order. Numbers with a fraction part are doubles, values of mixed
    kinds are text, and what is always null or empty has the type VOID, which
    :func:`settled_type` and a merge with another schema replace.
    """
    docs = objects.select(single_variant(text_col).alias("doc")).where(F.schema_of_variant("doc").startswith("OBJECT<"))
    found = docs.agg(F.count("*").alias("n"), F.schema_of_variant_agg("doc").alias("type")).first()
    if not found.n:
        return StructType()
    inferred = StructType.fromDDL(f"doc {_TABLE_TYPES.sub(_table_type, found.type)}")["doc"].dataType
    return inferred if isinstance(inferred, StructType) else StructType()


def settled_type(data_type: DataType) -> DataType:
    """The type with text in place of VOID, at any depth."""
    if isinstance(data_type, StructType):
        return StructType([StructField(f.name, settled_type(f.dataType)) for f in data_type.fields])
    if isinstance(data_type, ArrayType):
        return ArrayType(settled_type(data_type.elementType))
    return StringType() if isinstance(data_type, NullType) else data_type


def parse_records(documents: DataFrame, schema: StructType | str, array: str,
                  body_col: str = "body", alias: str = "record") -> DataFrame:
    """One row per element of each document's ``array``, parsed against ``schema`` as column ``alias``.

    Documents that are not one JSON object, or have no such array, give no rows; elements
    that are no objects give a NULL record. A document of any size is read, and each of its
    records is parsed by itself, so an odd one does not touch the others.
    """
    texts = unnest_envelope(documents, array_texts(body_col, array), alias)
    return texts.select(parse_object(alias, schema).alias(alias))
