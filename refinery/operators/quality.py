"""Rules, splits, repairs and audits.

A rule is a boolean Column. It splits rows three ways: true goes to the clean side,
false to quarantine, and NULL (the tested value is missing) to neither, so those rows
can be reported as unrouted instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame
    unrouted: DataFrame


def split(df: DataFrame, rule: Column) -> Split:
    """Route rows by ``rule``: true to clean, false to quarantine, NULL to unrouted."""
    return Split(df.where(rule), df.where(~rule), df.where(rule.isNull()))


def split_not_null(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split on whether ``key`` is present; every row lands on exactly one side."""
    present = F.col(key).isNotNull()
    return df.where(present), df.where(~present)


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL or NaN in any (or the named) top-level column.

    NULLs nested inside a struct column do not count; empty strings are values.
    """
    return df.na.drop("any", subset=list(subset) if subset else None)


def dedup(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows equal in all (or the named) columns; nulls compare equal.

    Planned as a partial aggregate before the shuffle and a final one after it, so
    many copies of one row cost one row per map task.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """A one-row DataFrame holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def audit(df: DataFrame, rule: Column, complete_subset: Sequence[str] | None = None,
          dedup_cols: Sequence[str] | None = None, with_complete: bool = True) -> DataFrame:
    """One-row data-quality audit of ``df`` under ``rule``.

    total_rows, complete_rows (no NULL/NaN in ``complete_subset``), distinct_rows
    (over ``dedup_cols`` or all columns), and clean/quarantined/unrouted counts among
    the distinct rows. One grouping pass, then a single aggregate: the distinct rows
    are never collected or counted twice.
    """
    cols = list(dedup_cols) if dedup_cols else df.columns
    flagged = df.select(*cols, rule.alias("_rule"),
                        _complete(df, complete_subset).alias("_complete"))
    per_row = flagged.groupBy(*cols, "_rule").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_complete").cast("long")).alias("_nc"))
    aggs = [F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows")]
    if with_complete:
        aggs.append(F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("complete_rows"))
    aggs += [
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_rule")).cast("bigint").alias("clean_rows"),
        F.count_if(~F.col("_rule")).cast("bigint").alias("quarantined_rows"),
        F.count_if(F.col("_rule").isNull()).cast("bigint").alias("unrouted_rows"),
    ]
    return per_row.agg(*aggs)


def _complete(df: DataFrame, subset: Sequence[str] | None) -> Column:
    names = list(subset) if subset else df.columns
    checks = []
    for field in df.select(*names).schema.fields:
        c = F.col(field.name)
        ok = c.isNotNull()
        if field.dataType.typeName() in ("double", "float"):
            ok = ok & ~F.isnan(c)
        checks.append(ok)
    out = F.lit(True)
    for check in checks:
        out = out & check
    return out


def repair_abs(df: DataFrame, column: str, source: str | Column | None = None,
               dtype: str = "int") -> DataFrame:
    """Replace ``column`` by the absolute value of ``source`` (default: itself).

    ``abs`` is applied to the wide source before the narrowing cast, so the smallest
    integer cannot overflow.
    """
    src = F.col(column) if source is None else (F.col(source) if isinstance(source, str) else source)
    return df.withColumn(column, F.abs(src).try_cast(dtype))


def repair_floor(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Replace ``column`` with ``bound`` on rows that broke a floor rule.

    Apply to the quarantine side only; the payload keeps the original value.
    """
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.lit(bound).cast(dtype))


def repair_by_lookup(df: DataFrame, lookup: DataFrame, column: str, match: str,
                     replacement: str, dtype: str | None = None) -> DataFrame:
    """Substitute a bad key by the lookup's true key, matched on an alternate key.

    Inner join: unmatched rows drop out and a lookup key listed twice yields two
    rows. The lookup is not broadcast by hint because its size grows with the data;
    adaptive execution broadcasts it when its measured size is small.
    """
    left = df.alias("_l")
    right = lookup.select(F.col(match).alias("_match"),
                          F.col(replacement).alias("_replacement")).alias("_r")
    joined = left.join(right, F.col(f"_l.{column}") == F.col("_r._match"), "inner")
    repl = F.col("_r._replacement")
    if dtype:
        repl = repl.try_cast(dtype)
    cols = [repl.alias(column) if c == column else F.col(f"_l.`{c}`") for c in df.columns]
    return joined.select(*cols)


def reunite(clean: DataFrame, repaired: DataFrame) -> DataFrame:
    """Bag union of clean and repaired rows, matched by column name."""
    return clean.unionByName(repaired)


def ordered(df: DataFrame, key: str | Iterable[str], descending: bool = False) -> DataFrame:
    """Global sort: ascending with NULLs first, or descending with NULLs last."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first()
            for k in keys]
    return df.orderBy(*cols)
