"""The movie record: payload column, typed silver columns and the two rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.numbers import int32_or_null, truncate_to_long
from refinery.operators.status import NEW, with_status

PAYLOAD = "movies"
RUNTIME_FLOOR = 0
BUDGET_FLOOR = 1_000_000
#: The usual keys of a movie record, for jobs that do not infer them.
RECORD_SCHEMA = (
    "Budget DOUBLE, Id BIGINT, OriginalLanguage STRING, Overview STRING, Price DOUBLE, "
    "Revenue DOUBLE, RunTime BIGINT, Title STRING, genres ARRAY<STRUCT<id: BIGINT, name: STRING>>")


def field(name: str) -> Column:
    return F.col(PAYLOAD)[name]


def runtime_rule() -> Column:
    """Valid runtime: not negative. NULL when the runtime is missing."""
    return field("RunTime") >= RUNTIME_FLOOR


def budget_rule() -> Column:
    """Budget, truncated toward zero, at least the floor. NULL when missing."""
    return truncate_to_long(field("Budget")) >= BUDGET_FLOOR


def new_movies(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose status is exactly ``new``."""
    return with_status(bronze, NEW)


def typed_movies(df: DataFrame, runtime: Column | None = None,
                 keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Typed silver columns beside the payload.

    Id becomes INT (NULL outside 32 bits); Budget and Revenue are truncated toward
    zero to BIGINT, because money above 2^31 exists and a 32-bit cast would corrupt
    it; RunTime INT; Price FLOAT. ``runtime`` overrides the RunTime expression;
    ``keep`` names extra columns to carry after the payload.
    """
    rt = int32_or_null(field("RunTime")) if runtime is None else runtime
    return df.select(
        int32_or_null(field("Id")).alias("movie_id"),
        field("Title").alias("Title"),
        field("Overview").alias("Overview"),
        truncate_to_long(field("Budget")).alias("Budget"),
        truncate_to_long(field("Revenue")).alias("Revenue"),
        rt.alias("RunTime"),
        field("Price").try_cast("float").alias("Price"),
        F.col(PAYLOAD),
        *keep,
    )


def repaired_runtime() -> Column:
    """RunTime made positive: the absolute value of the wide payload value."""
    return int32_or_null(F.abs(field("RunTime")))


def distinct_payloads(df: DataFrame) -> DataFrame:
    """One row per distinct payload (all fields equal, nulls equal)."""
    return df.select(PAYLOAD).dropDuplicates()
