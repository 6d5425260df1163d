"""Landing feed files: manifest, audits, key profile and the bronze ingest.

The landing folder is given as (file_path, modified_at, body) rows, either read
from storage with :func:`refinery.sources.read_landing_texts` or kept as a table.
Only files whose *name* contains ``movie_`` are feed files. A file is taken apart into
the texts of its records first, whatever its size; each record is then parsed by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from refinery.functions.json import array_texts, is_single_object, json_kind, parse_object
from refinery.operators.envelope import stamp_ingest, unnest_envelope
from refinery.operators.keys import join_on_record
from refinery.plans.movie_model import PAYLOAD, RECORD_SCHEMA
from refinery.sources.documents import (
    feed_documents,
    infer_schema,
    parse_records,
    read_landing_texts,
    settled_type,
)
from refinery.sources.files import manifest_of_texts
from refinery.sources.tables import TableStore, load_table

FILES = "movie_files"
BRONZE = "movie_bronze"
FEED_MARK = "movie_"
#: Key of a feed document's array of records.
RECORDS = "movie"
DEFAULT_SOURCE = "files.filmfeed.example"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, FILES)


def file_manifest(spark: SparkSession, tables_dir: str, contains: str = FEED_MARK) -> DataFrame:
    """Landing files whose whole path contains ``contains``, with size and time."""
    return manifest_of_texts(_files(spark, tables_dir), contains)


def _records(files: DataFrame) -> DataFrame:
    """Feed files with ``readable`` and the texts of their ``records``, none for an unreadable file."""
    none = F.array().cast("array<string>")
    return feed_documents(files).select(
        "file_path", "body", is_single_object("body").alias("readable"),
        F.coalesce(array_texts("body", RECORDS), none).alias("records"))


def file_audit(files: DataFrame) -> DataFrame:
    """Per feed file: readable, records, distinct non-null ids, records without id."""
    ids = F.transform("records", lambda r: F.try_variant_get(F.try_parse_json(r), "$.Id", "bigint"))
    return _records(files).select(
        "file_path", "readable", F.size("records").cast("bigint").alias("records"),
        F.size(F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))).cast("bigint")
        .alias("distinct_ids"),
        F.size(F.filter(ids, lambda i: i.isNull())).cast("bigint").alias("null_ids"))


def movie_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: readable or not, records, distinct ids and records without id."""
    return file_audit(_files(spark, tables_dir))


def corrupt_files(files: DataFrame) -> DataFrame:
    """Feed files that give no record, with reason empty, malformed or no_records."""
    reason = (F.when(F.length(F.regexp_replace("body", r"\s", "")) == 0, F.lit("empty"))
              .when(~F.col("readable"), F.lit("malformed"))
              .when(F.size("records") == 0, F.lit("no_records")))
    return _records(files).select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def corrupt_movie_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that yield no record, with the reason, to re-request them."""
    return corrupt_files(_files(spark, tables_dir))


def field_profile(files: DataFrame) -> DataFrame:
    """Per record key: records having it, non-null values, and the JSON kinds seen."""
    record = _records(files).select(F.explode("records").alias("text")).where(F.startswith("text", F.lit("{")))
    entries = record.select(
        F.from_json("text", "map<string,string>").alias("texts"),
        F.explode(F.try_variant_get(F.try_parse_json("text"), "$", "map<string,variant>")).alias("field", "value"))
    kind = json_kind(F.col("value"), F.col("texts")[F.col("field")])
    return entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(kind).alias("non_null"),
        F.array_sort(F.collect_set(kind)).alias("kinds"))


def movie_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key profile of movie records across all feed files."""
    return field_profile(_files(spark, tables_dir))


def _comparable(record: Column) -> Column:
    """A record's usual fields in types that compare by value, with numbers of any kind alike."""
    def number(value: Column) -> Column:
        return value.cast("decimal(38,18)")

    genres = F.transform(record["genres"], lambda g: F.when(
        g.isNotNull(), F.struct(number(g["id"]).alias("id"), g["name"].alias("name"))))
    fields = {"Id": number(record["Id"]), "RunTime": number(record["RunTime"]), "genres": genres}
    # Adding zero turns -0.0 into 0.0.
    fields |= {name: record[name].cast("double") + F.lit(0.0) for name in ("Budget", "Price", "Revenue")}
    fields |= {name: record[name] for name in ("OriginalLanguage", "Overview", "Title")}
    return F.struct(*(column.alias(name) for name, column in sorted(fields.items())))


def reconcile(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per feed file: its records, those that bronze holds in whatever status, and those missing."""
    whole = RECORD_SCHEMA.replace("BIGINT", "DECIMAL(38,18)")
    delivered = _records(files).select("file_path", F.posexplode_outer("records").alias("place", "text")).select(
        "file_path", "place", _comparable(parse_object("text", whole)).alias("record"))
    held = bronze.select(_comparable(F.col(PAYLOAD)).alias("record")).distinct().withColumn("held", F.lit(True))
    found = F.count_if(F.col("held") & F.col("place").isNotNull())
    return join_on_record(delivered, held, "record", how="left").groupBy("file_path").agg(
        F.count("place").alias("records"), found.alias("in_bronze"), (F.count("place") - found).alias("missing"))


def movie_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file, how many records reached bronze, to find files to load again."""
    return reconcile(_files(spark, tables_dir), load_table(spark, tables_dir, BRONZE))


def ingest_documents(spark: SparkSession, files: DataFrame, source: str = DEFAULT_SOURCE,
                     at: dt.datetime | None = None,
                     schema: StructType | None = None,
                     stored: DataType | None = None) -> DataFrame:
    """Bronze rows from feed documents: one per element of each file's movie array.

    Without a declared payload ``schema`` it is inferred over all feed files
    (every key seen, fields in name order, extra keys kept) and widened to hold the
    ``stored`` payload type of a table that will take the rows. Invalid, empty or
    record-less bodies give no rows and no error.
    """
    feed = feed_documents(files)
    if schema is None:
        texts = unnest_envelope(feed, array_texts("body", RECORDS), "record")
        schema = infer_schema(texts, "record")
        if stored is not None:
            schema = merged_type(schema, stored)
        schema = settled_type(schema) if schema.fields else RECORD_SCHEMA
    return stamp_ingest(parse_records(feed, schema, RECORDS, alias=PAYLOAD), PAYLOAD, source, at)


def movie_bronze_ingest(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE,
                        at: dt.datetime | None = None) -> DataFrame:
    """Load the feed files into a registered bronze table (full run: overwrite)."""
    store = TableStore.for_run(spark, "movie_bronze_ingest")
    rows = ingest_documents(spark, _files(spark, tables_dir), source, at)
    return store.overwrite(rows, BRONZE)


def append_documents(store: TableStore, files: DataFrame, source: str = DEFAULT_SOURCE,
                     at: dt.datetime | None = None) -> DataFrame:
    """Append the records of feed documents to the store's bronze, widening its payload for new keys.

    The payload has the usual keys from the start, whether or not the first files do.
    """
    if not store.exists(BRONZE):
        usual = StructType.fromDDL(RECORD_SCHEMA)
        return store.write_version(ingest_documents(store.spark, files, source, at, stored=usual), BRONZE)
    bronze = store.read(BRONZE)
    rows = ingest_documents(store.spark, files, source, at, stored=bronze.schema[PAYLOAD].dataType)
    return append_evolving(store, bronze, rows)


def widen(column: Column, current, target) -> Column:
    """Rebuild ``column`` of type ``current`` as type ``target`` (a superset).

    Struct fields missing from the current type become NULL; arrays and maps are
    rebuilt element-wise, so a nested struct gains new fields too.
    """
    if isinstance(target, StructType) and isinstance(current, StructType):
        have = {f.name: f.dataType for f in current.fields}
        parts = []
        for f in target.fields:
            if f.name in have:
                parts.append(widen(column[f.name], have[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(column.isNull(), F.lit(None)).otherwise(F.struct(*parts))
    if isinstance(target, ArrayType) and isinstance(current, ArrayType):
        return F.transform(column, lambda e: widen(e, current.elementType, target.elementType))
    if current == target:
        return column
    return column.cast(target)


def merged_type(a, b):
    """Smallest type holding both: union of struct fields by name, sorted.

    Different number types become double; VOID gives way to any type.
    """
    if isinstance(a, StructType) and isinstance(b, StructType):
        fa = {f.name: f.dataType for f in a.fields}
        fb = {f.name: f.dataType for f in b.fields}
        names = sorted(set(fa) | set(fb))
        return StructType([StructField(n, merged_type(fa[n], fb[n]) if n in fa and n in fb
                                       else fa.get(n) or fb.get(n)) for n in names])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merged_type(a.elementType, b.elementType))
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        return DoubleType()
    raise TypeError(f"incompatible payload types {a.simpleString()} and {b.simpleString()}")


def append_evolving(store: TableStore, bronze: DataFrame, rows: DataFrame,
                    table: str = BRONZE) -> DataFrame:
    """Append ``rows`` to bronze, widening the payload to hold unknown keys.

    Existing rows are rewritten into a new version (new keys NULL) only if they lack a key
    or the store does not hold them yet; the new rows are appended to that version.
    """
    widened = widen_table(store, bronze, rows.schema[PAYLOAD].dataType, table)
    target = widened.schema[PAYLOAD].dataType
    return store.append(_shaped(rows, target).select(*widened.columns), table)


def _shaped(df: DataFrame, target: DataType) -> DataFrame:
    return df.withColumn(PAYLOAD, widen(F.col(PAYLOAD), df.schema[PAYLOAD].dataType, target))


def widen_table(store: TableStore, rows: DataFrame, payload: DataType, table: str) -> DataFrame:
    """The table of ``rows`` with room for ``payload``; written anew unless the store's table has it."""
    target = merged_type(rows.schema[PAYLOAD].dataType, payload)
    if table in store.tables() and target == rows.schema[PAYLOAD].dataType:
        return rows
    return store.write_version(_shaped(rows, target), table)


def movie_schema_evolution_ingest(spark: SparkSession, tables_dir: str,
                                  source: str = DEFAULT_SOURCE,
                                  at: dt.datetime | None = None) -> DataFrame:
    """Append newly landed feed files to the existing bronze, widening its payload."""
    store = TableStore.for_run(spark, "movie_schema_evolution_ingest")
    bronze = load_table(spark, tables_dir, BRONZE)
    rows = ingest_documents(spark, _files(spark, tables_dir), source, at,
                            stored=bronze.schema[PAYLOAD].dataType)
    return append_evolving(store, bronze, rows)
