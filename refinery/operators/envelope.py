"""Shape changes: unnest a document, stamp ingest metadata, lift and type fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.time import utc_date
from refinery.operators.keys import join_on_record


def unnest_envelope(df: DataFrame, array: str | Column, payload: str = "movies",
                    keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of a document's array, as column ``payload``.

    Other top-level fields are dropped unless named in ``keep``. An empty or NULL
    array yields no rows.
    """
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.explode(arr).alias(payload))


def stamp_ingest(df: DataFrame, payload: str | list[str], source: str,
                 at: object | None = None, with_date: bool = True) -> DataFrame:
    """Add source, load time, status ``new`` and the UTC load date.

    ``at`` fixes the load clock (a ``datetime`` or a Column); by default the query's
    start time is used, which Spark evaluates once per query, so every row of a load
    shares it.
    """
    clock = (F.current_timestamp() if at is None
             else at if isinstance(at, Column) else F.lit(at).cast("timestamp"))
    payload_cols = [payload] if isinstance(payload, str) else list(payload)
    cols = [F.lit(source).alias("datasource"), clock.alias("ingesttime")]
    out = df.select(*cols, *payload_cols, F.lit("new").alias("status"))
    if with_date:
        out = out.withColumn("p_ingestdate", utc_date("ingesttime"))
    return out


def extract_fields(df: DataFrame, payload: str, fields: Iterable[str],
                   keep_payload: bool = True) -> DataFrame:
    """Lift struct fields to top-level columns, keeping the payload beside them."""
    lifted = [F.col(payload)[f].alias(f) for f in fields]
    return df.select(*lifted, *([payload] if keep_payload else []))


def conform(df: DataFrame, spec: Mapping[str, tuple[str | Column, str | None]]) -> DataFrame:
    """Select, order, rename and type columns to a target schema.

    ``spec`` maps each output name to ``(source, type)``; a ``None`` type keeps the
    source type. Values that do not fit the type become NULL (``try_cast``), and
    fractions cast to integers truncate toward zero.
    """
    out = []
    for name, (source, dtype) in spec.items():
        col = F.col(source) if isinstance(source, str) else source
        out.append((col.try_cast(dtype) if dtype else col).alias(name))
    return df.select(*out)


def explode_child(df: DataFrame, path: str, fields: Mapping[str, tuple[str, str | None]],
                  keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of an array inside the payload.

    ``fields`` maps output names to ``(element field, type)``. Empty and NULL arrays
    emit nothing; a repeated element emits repeated rows.
    """
    exploded = df.select(*keep, F.explode(F.col(path)).alias("_element"))
    out = []
    for name, (field, dtype) in fields.items():
        col = F.col("_element")[field]
        out.append((col.try_cast(dtype) if dtype else col).alias(name))
    return exploded.select(*out, *keep)


def parse_payload(df: DataFrame, payload: str, schema: str, keep_payload: bool = True) -> DataFrame:
    """Parse a JSON text column against a DDL schema and expand its fields.

    Malformed text yields NULL fields rather than an error.
    """
    parsed = F.from_json(F.col(payload), schema, {"mode": "PERMISSIVE"}).alias("_parsed")
    return df.select(*([payload] if keep_payload else []), parsed).select(
        *([payload] if keep_payload else []), "_parsed.*")


def with_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    """Add the UTC calendar date of timestamp column ``ts`` as ``name``."""
    return df.withColumn(name, utc_date(ts))


def join_on_payload(left: DataFrame, right: DataFrame, payload: str) -> DataFrame:
    """Inner equi-join on a whole nested struct; NULLs inside the struct compare equal.

    A payload seen d times on each side with g right rows per copy gives d*d*g rows.
    The join is a shuffle hash or sort-merge join on the struct; adaptive execution
    splits a hot payload's partition.
    """
    return join_on_record(left, right, payload, how="inner")
