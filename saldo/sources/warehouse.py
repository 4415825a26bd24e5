"""The warehouse: date-partitioned Parquet tables under one root, registered in the catalog.

Computed tables are refreshed by overwriting whole partitions. Loaded tables are appended to; each
row carries its load batch and is visible only once :mod:`saldo.sources.batch_log` marks the batch
as committed. A load's data, audit and journal rows therefore become visible atomically.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from functools import cache
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    raise_error,
    when,
)

from saldo.functions.dates import is_in_dates
from saldo.periods import OPENING_DAY
from saldo.session import apply_defaults, new_scratch_path
from saldo.sources import paths
from saldo.sources.batch_log import BatchLog, ConcurrentLoadError
from saldo.sources.ledger import Ledger
from saldo.tables import CONTROL_TABLES, CORE_TABLES, LOAD_LOGS, Field, Table

# Lineage columns added to loaded tables: each row's load batch, source file and source record.
BATCH_COLUMN = "load_batch"
LINEAGE_FIELDS = (
    Field(BATCH_COLUMN, "int"),
    Field("source_file", "bigint"),
    Field("source_record", "bigint"),
)

# Partition name used for null dates.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _with_storage_schema(table: Table) -> Table:
    """Return the table definition with all stored columns and the partition column last."""
    fields = (*table.fields, *(LINEAGE_FIELDS if table.loaded else ()))
    return replace(
        table, fields=tuple(sorted(fields, key=lambda f: f.name == table.day_column))
    )


def _select_storage_columns(table: Table, rows: DataFrame) -> DataFrame:
    null_exprs = {
        f.name: f"{f.type}(NULL) AS {f.name}"
        for f in LINEAGE_FIELDS
        if f.name not in rows.columns
    }
    return rows.selectExpr(
        *(null_exprs.get(name, name) for name in _with_storage_schema(table).columns)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: Mapping[str, object]) -> str:
    spec = ", ".join(
        f"{column} = {_quote_sql_string(str(value))}"
        for column, value in partition.items()
    )
    return f"PARTITION ({spec})"


class Warehouse:
    """The tables under ``root``, in catalog schemas named ``prefix`` plus their layer.

    Source balances are as of the end of ``opening_day``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        opening_day: date = OPENING_DAY,
    ) -> None:
        if prefix and not prefix.isidentifier():
            raise ValueError(f"{prefix!r} cannot start the name of a schema")
        apply_defaults(spark)
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        self.prefix = prefix
        self.opening_day = opening_day
        self.batch_log = cache(
            lambda name: BatchLog(spark, f"{self.root}/ctl/batches/{name}")
        )
        self._created: set[Table] = set()
        self._days_listed_at: dict[Table, int] = {}
        if paths.exists(spark, f"{self.root}/ctl/finished_batches"):
            raise ValueError(
                f"{root} has the layout of version 0.1; move its data to a new folder"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        root = new_scratch_path(spark, "warehouse")
        return cls(spark, root, prefix=f"w{root.rpartition('-')[2]}_")

    def name(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def has_files(self, table: Table) -> bool:
        return not paths.is_empty(self.spark, self.location(table))

    def create(self, *tables: Table) -> None:
        """Create the tables if absent, picking up any existing files at their locations."""
        for table in tables:
            if table in self._created:
                continue
            if all(table.layer != other.layer for other in self._created):
                self._create_layer(table.layer)
            if not self.spark.catalog.tableExists(self.name(table)):
                self._create_table(table)
            self._created = self._created | {table}

    def _create_layer(self, layer: str) -> None:
        schema = f"{self.prefix}{layer}"
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(location)}"
        )
        actual_uri = self.spark.catalog.getDatabase(schema).locationUri
        if location not in (actual_uri, unquote(actual_uri)):
            raise ValueError(
                f"schema {schema} lies at {actual_uri}; give this warehouse another prefix"
            )

    def _create_table(self, table: Table) -> None:
        location = self.location(table)
        has_files = self.has_files(table)
        paths.make_folder(self.spark, location)
        partitioning = (
            f"PARTITIONED BY ({table.day_column})" if table.day_column else ""
        )
        # insertInto ignores the writer's partitionOverwriteMode, so set it as a table option.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_with_storage_schema(table).schema}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"{partitioning} LOCATION {_quote_sql_string(location)}"
        )
        if has_files and table.day_column:
            self.spark.catalog.recoverPartitions(self.name(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table. For a loaded table, include only the batches committed so far."""
        return self.read_with_origin(table).select(table.columns)

    def read_with_origin(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but include the ``LINEAGE_FIELDS`` of a loaded table."""
        if not table.loaded:
            return self.scan_files(table)
        log = self.batch_log(table.batch_log)
        marker = log.latest()
        if table.day_column and self._days_listed_at.get(table, 0) < log.last_foreign:
            # Another process has committed a load, so this catalog may be missing partitions.
            self.create(table)
            self.spark.catalog.recoverPartitions(self.name(table))
            self._days_listed_at[table] = marker.sequence
        df = self.scan_files(table)
        if table.name in marker.rewrites:
            staged_df, days = self._rewritten(table, *marker.rewrites[table.name])
            is_unaffected = (
                ~is_in_dates(table.day_column, days) if table.day_column else lit(False)
            )
            df = df.filter(is_unaffected).union(staged_df)
        return df.filter(marker.counts(col(BATCH_COLUMN)))

    def scan_files(self, table: Table) -> DataFrame:
        """Read every row in a table's files, including rows from uncommitted batches."""
        self.create(table)
        # Streams write through their own session, which leaves this session's cache stale.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def ledger(self) -> Ledger:
        return Ledger(self.read, self.opening_day)

    def stored_days(self, table: Table) -> set[date]:
        """Return the table's partition dates, using only catalog metadata."""
        self.create(table)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        partition_values = {row.partition.partition("=")[2] for row in partitions}
        return set(map(date.fromisoformat, partition_values - {NULL_PARTITION}))

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, leaving all others unchanged.

        New files are swapped in only after all of them are written, so a failed job keeps the old
        data. Requested partitions with no rows are truncated. Rows outside ``days`` raise an error.
        """
        column = table.day_column
        range_error = raise_error(
            lit(f"a row for {table.name} lies outside the days to replace")
        )
        rows = rows.withColumn(
            column, when(is_in_dates(column, days), rows[column]).otherwise(range_error)
        )
        existing_days = {day for day in self.stored_days(table) if day in days}
        # Cast to string, since an observed date passes through Java's Julian calendar and time zone.
        day_strings = collect_set(col(column).cast("string"))
        observed = self.write(
            table, rows, overwrite=True, by_day=len(days) > 1, days=day_strings
        )
        for day in sorted(
            existing_days - set(map(date.fromisoformat, observed["days"]))
        ):
            nulls = ", ".join("NULL" for _ in _with_storage_schema(table).columns[:-1])
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} {_partition_clause({column: day})} "
                f"SELECT {nulls} WHERE false"
            )

    def mark_days(self, table: Table, days: Collection[date]) -> None:
        """Register partitions for ``days`` in the catalog, even if they have no rows."""
        missing_days = sorted(set(days) - self.stored_days(table))
        if missing_days:
            clauses = " ".join(
                _partition_clause({table.day_column: day}) for day in missing_days
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        overwrite: bool = False,
        by_day: bool = True,
        **metrics: Column,
    ) -> dict:
        """Append ``rows``, or dynamically overwrite their partitions, in a single job.

        Rows are rebalanced into evenly sized files; ``by_day`` clusters them by date, though a large
        partition is still split across tasks. Returns the row ``count`` and any other ``metrics``.
        """
        self.create(table)
        observation, metrics = Observation(), {"count": count("*"), **metrics}
        (
            _select_storage_columns(table, rows)
            .hint(
                "rebalance",
                *([table.day_column] if table.day_column and by_day else []),
            )
            .observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
            .write.insertInto(self.name(table), overwrite)
        )
        return observation.get

    @contextmanager
    def load_batch(self, batch_log: str = Table.batch_log) -> Iterator[LoadBatch]:
        """Open a batch that appends to several loaded tables atomically.

        Raises :class:`ConcurrentLoadError` if another batch commits first, so anything read inside
        the block is still current when this batch commits.
        """
        batch = LoadBatch(self, batch_log)
        if batch.before.rewrites:
            raise ConcurrentLoadError(
                "a table is being rewritten; if that job died, run it again"
            )
        yield batch
        batch.finish()

    @contextmanager
    def rewrite_batch(self, table: Table) -> Iterator[RewriteBatch]:
        """Open a load batch that can also replace rows in ``table`` and tables sharing its log.

        New rows are staged outside the table, and readers use the staged copy while the table's
        files are overwritten. An interruption at any point therefore loses no data, and the next
        rewrite batch completes the swap. Only one rewrite may run at a time.
        """
        self._swap_in_rewrites(table)
        with paths.temporary_folder(
            self.spark, f"{self.root}/ctl", keep_on_error=True
        ) as staging_dir:
            batch = RewriteBatch(self, table.batch_log, staging_dir)
            yield batch
            batch.finish()
            self._swap_in_rewrites(table)

    def _rewritten(
        self, table: Table, path: str, days: list[str]
    ) -> tuple[DataFrame, list[date]]:
        staged_df = self.spark.read.schema(_with_storage_schema(table).schema).parquet(
            path
        )
        return staged_df, list(map(date.fromisoformat, days))

    def _swap_in_rewrites(self, table: Table) -> None:
        log = self.batch_log(table.batch_log)
        marker = log.latest()
        tables_by_name = {t.name: t for t in (*CORE_TABLES, *CONTROL_TABLES, table)}
        for name, rewrite in marker.rewrites.items():
            staged_df, days = self._rewritten(tables_by_name[name], *rewrite)
            if tables_by_name[name].day_column:
                self.replace_days(tables_by_name[name], staged_df, days)
            else:
                self.write(tables_by_name[name], staged_df, overwrite=True)
        if marker.rewrites:
            log.publish(marker, rewrites={})


class LoadBatch:
    """An atomic append to one or more loaded tables.

    Call it as ``append(table, rows)``, once per table and from any thread; it returns the row count.
    ``before`` is the commit marker at the start of the batch, and ``changes`` go into the next one.
    """

    def __init__(self, warehouse: Warehouse, batch_log: str) -> None:
        self._warehouse = warehouse
        self._log_name = batch_log
        self._log = warehouse.batch_log(batch_log)
        self._appended: dict[Table, int] = {}
        self._number, self._claiming = 0, Lock()
        self.started, self.before = datetime.now(), self._log.latest()
        self.changes: dict = {}

    @property
    def number(self) -> int:
        with self._claiming:
            self._number = self._number or self._log.claim(self.before)
        return self._number

    def __call__(self, table: Table, rows: DataFrame) -> int:
        if (
            table in self._appended
            or not table.loaded
            or table.batch_log != self._log_name
        ):
            raise ValueError(f"{table.name} cannot take these rows in this load batch")
        metrics = {"last_log_id": F.max("log_id")} if table == LOAD_LOGS else {}
        batch_df = rows.withColumn(BATCH_COLUMN, lit(self.number))
        observed = self._warehouse.write(table, batch_df, **metrics)
        if (observed.get("last_log_id") or 0) > self.before.last_log_id:
            self.changes["last_log_id"] = observed["last_log_id"]
        self._appended[table] = observed["count"]
        return observed["count"]

    def finish(self) -> None:
        if not self._appended and not self.changes:
            return
        skipped_batches = range(self.before.last_batch + 1, self.number)
        # Concurrent appends to the same directory can delete each other's uncommitted files.
        if skipped_batches or self._log.is_claimed(self.number + 1):
            for table, expected_count in self._appended.items():
                batch_df = self._warehouse.scan_files(table).filter(
                    col(BATCH_COLUMN) == self.number
                )
                if batch_df.count() != expected_count:
                    raise ConcurrentLoadError(
                        f"another load disturbed the write to {table.name}"
                    )
        abandoned = [*self.before.abandoned, *skipped_batches]
        self._log.publish(
            self.before, last_batch=self.number, abandoned=abandoned, **self.changes
        )


class RewriteBatch(LoadBatch):
    def __init__(self, warehouse: Warehouse, batch_log: str, staging_dir: str) -> None:
        super().__init__(warehouse, batch_log)
        self._folder = staging_dir

    def replace(
        self, table: Table, rows: DataFrame, days: Collection[date] = ()
    ) -> None:
        """Stage ``rows`` to replace the partitions for ``days``, or a whole unpartitioned table.

        Rows keep their ``LINEAGE_FIELDS``; those without a load batch are assigned to this one.
        """
        path = f"{self._folder}/{table.name}"
        batch_number = coalesce(BATCH_COLUMN, lit(self.number))
        _select_storage_columns(table, rows).withColumn(
            BATCH_COLUMN, batch_number
        ).write.parquet(path)
        self.changes.setdefault("rewrites", {})[table.name] = (
            path,
            list(map(str, days)),
        )
