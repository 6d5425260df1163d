"""The bronze status machine: select by status, tag, and merge outcomes back.

Statuses: ``new`` on ingest; ``loaded`` or ``quarantined`` once a job has routed the
record; a repaired record becomes ``loaded``. A record's identity is its whole
payload (or whole event text), never an id field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.keys import DIGEST, HASH, join_on_digest, with_digest

NEW, LOADED, QUARANTINED = "new", "loaded", "quarantined"


def with_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Rows whose status is exactly ``status`` (case and spaces count)."""
    return df.where(F.col(column) == F.lit(status))


def tag_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Add or replace the status column with a constant."""
    return df.withColumn(column, F.lit(status))


STATUSES = (NEW, LOADED, QUARANTINED)


def merge_status(target: DataFrame, outcomes: DataFrame, key: str,
                 status: str = "status", new_status: str = "new_status",
                 statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Set the status of every target row whose ``key`` appears in ``outcomes``.

    Update only: the result has exactly the target's rows and columns, in order;
    unmatched rows keep their status and a NULL key matches nothing. Outcomes are
    reduced to one row per key first; a key given two different statuses, or a
    status outside ``statuses``, raises an error when the plan runs instead of
    multiplying target rows.

    Statuses are reduced as small integer codes, so the reduction is a hash
    aggregate with a map-side partial step: a hot key costs one row per map task.
    Keys are reduced and joined by their digests, so no outcome's record is shuffled.
    The join is an equi-join that adaptive execution may turn into a broadcast
    when the measured outcome side is small, and whose skewed target partitions
    it splits.
    """
    names = F.array(*[F.lit(s) for s in statuses])
    code = F.array_position(names, F.col(new_status)).cast("int")
    checked = F.when(code > 0, code).otherwise(
        F.raise_error(F.concat(F.lit("unknown status: "), F.col(new_status))).cast("int"))
    resolved = (with_digest(outcomes.where(F.col(key).isNotNull() & F.col(new_status).isNotNull()), key)
                .select(HASH, DIGEST, checked.alias("_code"))
                .groupBy(DIGEST)
                .agg(F.min(HASH).alias(HASH), F.min("_code").alias("_lo"), F.max("_code").alias("_hi")))
    resolved = resolved.select(
        HASH, DIGEST,
        F.when(F.col("_lo") != F.col("_hi"),
               F.raise_error(F.concat(F.lit("conflicting statuses for one key: "),
                                      F.element_at(names, F.col("_lo")), F.lit(" / "),
                                      F.element_at(names, F.col("_hi")))))
        .otherwise(F.element_at(names, F.col("_lo"))).cast("string").alias("_merged_status"))
    joined = join_on_digest(with_digest(target, key), resolved, how="left")
    cols = [F.coalesce(F.col("_merged_status"), F.col(status)).alias(status)
            if c == status else F.col(c) for c in target.columns]
    return joined.select(*cols)


def mark_by_rule(bronze: DataFrame, key: str, outcome: Column, status: str = "status",
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Mark every bronze row whose key equals a ``new`` row's key.

    ``outcome`` gives the status a new row's key earns (NULL leaves the rows as
    they are); it must be a function of the key, evaluated after ``prepare`` (e.g.
    parsing) has added the columns it reads. New rows are marked where they are,
    without a join, since their own key decides; only the other rows, typically a
    minority, are shuffled and joined to the distinct new keys' outcomes.
    """
    prepared = prepare if prepare is not None else (lambda df: df)
    is_new = F.col(status) == F.lit(NEW)
    new_rows = prepared(bronze.where(is_new))
    marked_new = new_rows.select(*[
        F.coalesce(outcome, F.col(status)).alias(status) if c == status else F.col(c)
        for c in bronze.columns])
    outcomes = (new_rows.select(key, outcome.alias("new_status"))
                .where(F.col("new_status").isNotNull()))
    others = merge_status(bronze.where(~is_new | F.col(status).isNull()), outcomes, key, status)
    return marked_new.unionByName(others)
