"""Joins and comparisons keyed by a whole record (a wide struct or a long text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StringType, StructType

HASH = "_key_hash"
DIGEST = "_key_digest"
#: Every value has a text of its own: nulls are written, and times keep their microseconds.
_EXACT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _has_fractions(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_has_fractions(f.dataType) for f in kind.fields)
    return _has_fractions(kind.elementType) if isinstance(kind, ArrayType) else isinstance(kind, (DoubleType, FloatType))


def _one_zero(value: Column, kind: DataType) -> Column:
    """``value`` with every -0.0 as 0.0, since Spark's equality does not tell them apart."""
    if not _has_fractions(kind):
        return value
    if isinstance(kind, StructType):
        fields = [_one_zero(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda v: _one_zero(v, kind.elementType))
    return value + F.lit(0.0).cast(kind)


def record_digest(value: Column, kind: DataType) -> Column:
    """SHA-256 of a record of type ``kind``: equal for equal records only; NULL for a NULL record."""
    if isinstance(kind, StringType):
        return F.unhex(F.sha2(value, 256))
    # The hash tells texts apart that differ in invalid bytes only, which JSON cannot show.
    text = F.to_json(_one_zero(value, kind), _EXACT_JSON)
    return F.unhex(F.sha2(F.concat(F.hex(F.xxhash64(value)), text), 256))


def with_digest(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the hash and the digest of column ``key``, by which records are joined."""
    return df.withColumns({HASH: F.xxhash64(key), DIGEST: record_digest(F.col(key), df.schema[key].dataType)})


def join_on_digest(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join of two tables from :func:`with_digest`, without the hash and the digest."""
    return left.join(right, on=[HASH, DIGEST], how=how).drop(HASH, DIGEST)


def join_on_record(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on column ``key``: an inner, left, left_semi or left_anti join.

    The result is the same as joining on ``key`` alone, but the rows meet by a 64-bit hash
    and a SHA-256 digest of it. So the right side's records stay where they are, only their
    digests are shuffled, and no nested field or long text is compared.
    """
    joined = join_on_digest(with_digest(left, key), with_digest(right, key).drop(key), how)
    return joined.select(key, *[c for c in joined.columns if c != key])


def row_differences(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows of ``before`` that ``after`` lacks, and the reverse; a row counts as often as it occurs.

    The numbers are those of ``exceptAll`` in both directions, from one pass that shuffles
    digests in place of whole rows.
    """
    def digests(df: DataFrame, side: int) -> DataFrame:
        return df.select(record_digest(F.struct(*df.columns), df.schema).alias(DIGEST),
                         F.lit(side).cast("long").alias("_side"))

    surplus = (digests(before, 1).unionByName(digests(after, -1))
               .groupBy(DIGEST).agg(F.sum("_side").alias("_n")))
    found = surplus.agg(F.sum(F.greatest("_n", F.lit(0))).alias("removed"),
                        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("added")).first()
    return found["removed"] or 0, found["added"] or 0
