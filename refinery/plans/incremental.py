"""Restart-safe appends keyed by record identity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refinery.operators.keys import join_on_record
from refinery.sources.tables import TableStore


def append_absent(store: TableStore, rows: DataFrame, table: str, key: str,
                  partition_by: str | list[str] | None = None,
                  register: bool = True) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet; return them.

    The increment is first written as its own version in the store (which cuts the
    lineage and survives lost executors), then appended. Re-running after a crash
    anywhere in between finds the already appended keys and adds nothing twice.
    """
    if not store.exists(table):
        # The first append creates the table, which then holds exactly these rows.
        return store.append(rows, table, partition_by=partition_by, register=register)
    columns = rows.columns
    rows = join_on_record(rows, store.read(table).select(key), key, how="left_anti").select(
        *columns)
    increment = store.write_version(rows, f"{table}_increment", register=False)
    store.append(increment, table, partition_by=partition_by, register=register)
    return increment
