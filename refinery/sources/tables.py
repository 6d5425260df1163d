"""Table reads, writes and catalog registration over Parquet.

Parquet has no row-level ``MERGE``: a status change is written as a new version
of the table in a fresh folder, after which the catalog name is pointed at it.
Overwriting a folder that the same plan still reads would destroy the input.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.session import new_run_folder

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by path with an explicit format."""
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by catalog name."""
    return spark.read.table(name)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read line-delimited JSON records with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


#: Conditions under which a folder simply holds no table yet; any other error is a failed read.
_NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema of the Parquet table at ``path``; None if there is none. Failed reads raise."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        if err.getCondition() in _NO_TABLE:
            return None
        raise


def _check_append_schema(spark: SparkSession, df: DataFrame, path: str,
                         existing: StructType | None = None) -> None:
    """Refuse an append whose columns or types differ from the stored table.

    Parquet would accept the files and leave a table whose files disagree.
    ``existing`` saves a listing when the caller knows the stored schema.
    """
    if existing is None:
        existing = stored_schema(spark, path)
        if existing is None:  # the append creates the table
            return
    # Types are compared without nullability, which Parquet does not keep exactly.
    incoming = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stored = {f.name: f.dataType.simpleString() for f in existing.fields}
    if incoming != stored:
        raise ValueError(
            f"append to {path} has schema {df.schema.simpleString()}, "
            f"table has {existing.simpleString()}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: str | list[str] | None = None,
                exclude: list[str] | None = None,
                check_schema: bool = True,
                expected: StructType | None = None,
                rows_per_file: int = 0) -> int:
    """Write ``df`` as Parquet; optionally drop columns and partition the files.

    ``exclude`` names columns to drop first (missing names are ignored). Appends are
    checked against the stored schema unless ``check_schema`` is False. ``rows_per_file``
    bounds the files, so that many tasks can read one partition. Returns the number of
    rows written, which is counted on the way to the files.
    """
    out = df.drop(*(exclude or []))
    if mode == "append" and check_schema:
        _check_append_schema(out.sparkSession, out, path, expected)
    cols = ([partition_by] if isinstance(partition_by, str) else list(partition_by or []))
    if cols:
        # Cluster rows by partition value before the write, so each value is written
        # by few tasks instead of every task writing a small file per value; adaptive
        # execution splits a value that is too large for one task.
        out = out.hint("rebalance", *cols)
    # Counted after any shuffle, in the tasks that write: a repeated map task adds nothing.
    counted = Observation()
    writer = (out.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode(mode)
              .option("maxRecordsPerFile", rows_per_file))
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return counted.get["rows"]


def register_table(spark: SparkSession, name: str, path: str | list[str],
                   partitioned: bool = False) -> None:
    """Point catalog name ``name`` at the Parquet files in ``path``; several folders become a view.

    The old registration is dropped first; an external table's files survive that.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    is_view = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")
    if not isinstance(path, str):
        if len(path) > 1:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in path)
            spark.sql(f"CREATE VIEW {name} AS {parts}")
            return
        path = path[0]
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING PARQUET LOCATION '{location}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def partition_last(schema: StructType, partition_by: str | list[str] | None) -> StructType:
    """Schema a table is read back with: partition columns come last."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    data = [f for f in schema.fields if f.name not in cols]
    parts = [schema[c] for c in cols]
    return StructType(data + parts)


#: Table of a store's finished versions.
VERSION_LOG = "finished_versions"
#: Tells, in folder names, the rows of a version that are still to change from the others.
OPEN = "_open"


class TableStore:
    """Folder of tables for one job, with versioned writes and catalog names.

    ``root`` is a shared folder (object store or distributed file system). Each
    versioned write goes to ``<root>/<table>/v-<n>-<id>`` and then becomes current,
    so a job never overwrites the files it is reading. A version may keep the rows that
    are still to change in a folder of their own; the next one then shares the other folder.

    ``written`` has the rows written to each table through this object.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.written: Counter[str] = Counter()
        self._current: dict[str, list[str]] = {}
        self._open: dict[str, list[str]] = {}
        self._version: dict[str, int] = {}
        self._schema: dict[str, StructType] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "TableStore":
        """A store in a fresh folder under the session's checkpoint directory."""
        return cls(spark, new_run_folder(spark, label))

    def catalog_name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def path(self, table: str) -> str:
        """Fixed location of an append-only table."""
        return f"{self.root}/{table}"

    def tables(self) -> set[str]:
        """Tables that this store has written or found."""
        return set(self._current)

    def exists(self, table: str) -> bool:
        """Whether ``table`` holds data: written in this run, or by an earlier run
        into this store's folder (so a restarted job finds its own appends)."""
        if table in self._current:
            return True
        folders, version = self._newest_version(table) or ([self.path(table)], 0)
        schema = stored_schema(self.spark, folders[0])
        if schema is None:
            return False
        self._version[table] = version
        self._current[table] = folders
        self._schema[table] = schema
        return True

    def _newest_version(self, table: str) -> tuple[list[str], int] | None:
        """Folders and number of the last version that was written to its end, if any."""
        log = f"{self.root}/{VERSION_LOG}"
        if stored_schema(self.spark, log) is None:
            return None
        done = (self.spark.read.parquet(log).where(F.col("table") == table)
                .orderBy(F.desc("version"), F.desc("written")).first())
        return ([f"{self.root}/{table}/{folder}" for folder in done.folders], done.version) if done else None

    def read(self, table: str) -> DataFrame:
        folders = self._current.get(table)
        if folders is None:
            raise KeyError(f"table {table} has not been written in this store")
        # Reading with the known schema also works when a write produced no files.
        return self.spark.read.schema(self._schema[table]).parquet(*folders)

    def write_version(self, df: DataFrame, table: str,
                      partition_by: str | list[str] | None = None,
                      register: bool = True, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and make it current."""
        folder = self._next_folder(table)
        self.written[table] += write_table(df, f"{self.root}/{table}/{folder}", "overwrite", partition_by,
                                           rows_per_file=rows_per_file)
        self._schema[table] = partition_last(df.schema, partition_by)
        return self._finish_version(table, [folder], [], register, bool(partition_by))

    def write_open_version(self, df: DataFrame, table: str, still_open: Column,
                           register: bool = True) -> DataFrame:
        """The same, with the rows for which ``still_open`` is true in a folder of their own.

        :meth:`read_open` reads those rows alone and :meth:`close_version` replaces them.
        """
        folder = self._next_folder(table)
        flag = F.coalesce(still_open, F.lit(False))
        counted = Observation()
        (df.withColumn(OPEN, flag)
         .observe(counted, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(OPEN)).alias("open"))
         .write.partitionBy(OPEN).parquet(f"{self.root}/{table}/{folder}"))
        rows, waiting = counted.get["rows"], counted.get["open"]
        self.written[table] += rows
        self._schema[table] = df.schema
        settled, unsettled = f"{folder}/{OPEN}=false", f"{folder}/{OPEN}=true"
        if rows == waiting:  # a table always has a settled folder, which appends go to
            write_table(self.spark.createDataFrame([], df.schema), f"{self.root}/{table}/{settled}")
        return self._finish_version(table, [settled], [unsettled] if waiting else [], register)

    def read_open(self, table: str) -> DataFrame:
        """The rows that :meth:`write_open_version` put in a folder of their own."""
        if not self._open[table]:
            return self.spark.createDataFrame([], self._schema[table])
        return self.spark.read.schema(self._schema[table]).parquet(*self._open[table])

    def close_version(self, df: DataFrame, table: str, register: bool = True) -> DataFrame:
        """Next version of ``table``: ``df`` in place of the open rows, all others where they are."""
        if not self._open[table]:
            return self.read(table)
        start = len(f"{self.root}/{table}/")
        kept = [path[start:] for path in self._current[table] if path not in self._open[table]]
        folder = self._next_folder(table)
        self.written[table] += write_table(df, f"{self.root}/{table}/{folder}")
        return self._finish_version(table, [*kept, folder], [], register)

    def _next_folder(self, table: str) -> str:
        if table not in self._version:
            self._version[table] = (self._newest_version(table) or ([], 0))[1]
        return f"v-{self._version[table] + 1:05d}-{uuid.uuid4().hex[:8]}"

    def _finish_version(self, table: str, settled: list[str], still_open: list[str], register: bool,
                        partitioned: bool = False) -> DataFrame:
        """Makes written folders the current version. Logged only after the write, so that a
        restarted job never takes up half a version."""
        folders, n = [*settled, *still_open], self._version[table] + 1
        self.spark.range(1).select(
            F.lit(table).alias("table"), F.lit(n).alias("version"),
            F.array(*map(F.lit, folders)).alias("folders"),
            F.current_timestamp().alias("written")).write.mode("append").parquet(f"{self.root}/{VERSION_LOG}")
        self._version[table] = n
        self._current[table] = [f"{self.root}/{table}/{folder}" for folder in folders]
        self._open[table] = [f"{self.root}/{table}/{folder}" for folder in still_open]
        if register:
            register_table(self.spark, self.catalog_name(table), self._current[table], partitioned)
        return self.read(table)

    def append(self, df: DataFrame, table: str,
               partition_by: str | list[str] | None = None,
               register: bool = True, exclude: list[str] | None = None) -> DataFrame:
        """Append ``df`` to the current version of ``table``, or to its fixed location (created if absent).

        ``exclude`` names columns to leave out of the table.
        """
        df = df.drop(*(exclude or []))
        folders = self._current.get(table, [self.path(table)])
        existed = table in self._current
        self.written[table] += write_table(df, folders[0], "append", partition_by, check_schema=existed,
                                           expected=self._schema.get(table))
        self._current[table] = folders
        self._schema.setdefault(table, partition_last(df.schema, partition_by))
        if register:
            register_table(self.spark, self.catalog_name(table), folders,
                           partitioned=bool(partition_by))
        return self.read(table)

    def overwrite(self, df: DataFrame, table: str,
                  partition_by: str | list[str] | None = None,
                  register: bool = True) -> DataFrame:
        """Replace the contents of ``table`` at its fixed location.

        Only for tables the plan of ``df`` does not read; use :meth:`write_version`
        for those.
        """
        path = self.path(table)
        self.written[table] += write_table(df, path, "overwrite", partition_by)
        self._current[table] = [path]
        self._schema[table] = partition_last(df.schema, partition_by)
        if register:
            register_table(self.spark, self.catalog_name(table), path,
                           partitioned=bool(partition_by))
        return self.read(table)
