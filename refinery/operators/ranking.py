"""Top-k with ties, computed without a global single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank`` = 1 + (rows with a strictly larger ``value``) is <= ``k``.

    The k-th largest value is found with a per-partition top-k (``limit`` after a
    sort, at most k rows per task) used as a scalar subquery; every row at or above
    it qualifies, and at most k distinct values do. Ranks are computed over those
    distinct values only (at most k rows), then attached by a broadcast of that
    bounded table. Rows with a NULL ``value`` are never ranked.
    """
    ranked = df.where(F.col(value).isNotNull())
    kth = (ranked.select(value).orderBy(F.col(value).desc()).limit(k)
           .agg(F.min(value)).scalar())
    top = ranked.where(F.col(value) >= kth)
    per_value = top.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.select(
        value, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(rank_col))
    return top.join(F.broadcast(per_value), on=value, how="inner")


def rank_first(order: list[Column], k: int, df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k.

    ``limit`` after ``orderBy`` plans as a per-task top-k merged into k rows; the
    numbering window then runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")
