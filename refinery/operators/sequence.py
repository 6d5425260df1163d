"""Neighbouring rows in time order without gathering a key into one task.

A plain window ``PARTITION BY key ORDER BY time`` sends every row of a key to one
task, so one hot key (a device sending a third of all events) becomes one giant
sort. Here the time axis is cut into buckets:

1. ``lag``/``lead`` run inside each (key, bucket) window, which is small.
2. Each (key, bucket) is summarised by its first and last row, read off the
   windowed rows without another shuffle.
3. A window over the summaries links each bucket to the previous and next
   non-empty bucket of the key. It holds one row per bucket, bounded by the time
   span divided by the bucket width, not by the number of events.
4. The first and last row of each bucket take their outer neighbour from the
   summary. Steps 1 and 4 share the (key, bucket) hash partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp for buckets ``seconds`` wide."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str], bucket: Column,
                   prev_prefix: str = "prev_", next_prefix: str = "next_") -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` for every column in ``carry``.

    Neighbours are taken within each combination of ``keys`` in ``order`` (which
    must be unique per key, e.g. time then a tie-breaker). ``bucket`` must be
    non-decreasing along ``order``; rows with a NULL bucket get no neighbours from
    other buckets. The first row of a key has NULL ``prev_*``; the last has NULL
    ``next_*``.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    fields = list(dict.fromkeys(order + carry))
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    marker = F.lit(True)
    cols = [F.lag(marker).over(inner).isNull().alias("_first"),
            F.lead(marker).over(inner).isNull().alias("_last")]
    for c in carry:
        cols.append(F.lag(c).over(inner).alias(f"_lag_{c}"))
        cols.append(F.lead(c).over(inner).alias(f"_lead_{c}"))
    local = b.select("*", *cols)

    # First and last row of each (key, bucket), read off the windowed rows. At most
    # two rows per bucket reach this aggregate, and they already sit in the window's
    # (key, bucket) partitioning, so it needs no shuffle of the events.
    row = F.struct(*[F.col(f) for f in fields])
    part = [*keys, "_bucket"]
    ends = local.where(F.col("_first") | F.col("_last")).groupBy(*part).agg(
        F.max(F.when(F.col("_first"), row)).alias("_head"),
        F.max(F.when(F.col("_last"), row)).alias("_tail"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    summary = ends.select(*part, F.lag("_tail").over(outer).alias("_before"),
                          F.lead("_head").over(outer).alias("_after"))

    joined = local.join(summary, on=part, how="left")
    out = [F.col(c) for c in df.columns]
    for c in carry:
        out.append(F.when(F.col("_first"), F.col("_before")[c])
                   .otherwise(F.col(f"_lag_{c}")).alias(f"{prev_prefix}{c}"))
        out.append(F.when(F.col("_last"), F.col("_after")[c])
                   .otherwise(F.col(f"_lead_{c}")).alias(f"{next_prefix}{c}"))
    return joined.select(*out)


def with_session_start(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                       gap_seconds: int, bucket: Column,
                       name: str = "session_start") -> DataFrame:
    """Add the start time of the session each row belongs to.

    A session of a key is a run of rows, in ``order``, whose consecutive
    ``ts`` values are at most ``gap_seconds`` apart. The previous row comes from
    :func:`with_neighbors`; the latest session start at or before each row is
    carried within its (key, bucket) window and, across buckets, through a
    window over one summary row per bucket, so no key is gathered in one task.
    """
    keys, order = list(keys), list(order)
    linked = with_neighbors(df, keys, order, [ts], bucket, prev_prefix="_prev_",
                            next_prefix="_next_")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_prev_{ts}"))
    starts = linked.withColumn("_bucket", bucket).withColumn(
        "_start", F.when(F.col(f"_prev_{ts}").isNull() | (gap > gap_seconds * 1_000_000),
                         F.col(ts)))
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = starts.withColumn("_local_start", F.max("_start").over(so_far))
    per_bucket = starts.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last_start"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bucket",
                                F.max("_last_start").over(before).alias("_carried"))
    joined = local.join(carried, on=[*keys, "_bucket"], how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce("_local_start", "_carried").alias(name))


def with_nearest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 bucket: Column) -> DataFrame:
    """Add ``prev_<value>``/``next_<value>``: the nearest values before and after each row
    that are not null.

    ``keys``, ``order`` and ``bucket`` are as in :func:`with_neighbors`; rows are gathered by
    key and bucket, and only one summary row per bucket by key.
    """
    def latest(column: Column, part: Sequence[str], by: Sequence[Column | str]) -> Column:
        before = Window.partitionBy(*part).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(before)

    part = [*keys, "_bucket"]
    # The following rows are the preceding ones in falling order, which needs one pass a window.
    local = df.withColumn("_bucket", bucket).select(
        "*", latest(F.col(value), part, order).alias("_near_before"),
        latest(F.col(value), part, [F.desc(c) for c in order]).alias("_near_after"))
    known = F.when(F.col(value).isNotNull(), F.struct(*order, value))
    ends = local.groupBy(*part).agg(F.min(known).alias("_head"), F.max(known).alias("_tail"))
    outer = ends.select(*part, latest(F.col("_tail")[value], keys, ["_bucket"]).alias("_far_before"),
                        latest(F.col("_head")[value], keys, [F.desc("_bucket")]).alias("_far_after"))
    return local.join(outer, on=part, how="left").select(
        *[F.col(c) for c in df.columns],
        F.coalesce("_near_before", "_far_before").alias(f"prev_{value}"),
        F.coalesce("_near_after", "_far_after").alias(f"next_{value}"))
