"""Maintain loaded tables: compact small files and roll back files loaded by mistake.

Both operations use :meth:`~saldo.sources.warehouse.Warehouse.rewrite_batch` and are atomic: even
if one is interrupted, readers see either all of the old rows or all of the new ones.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from saldo.functions.dates import is_in_dates
from saldo.operators.versions import collect_distinct_dates
from saldo.plans.audit import timestamp_ntz_literal
from saldo.plans.stages import stage
from saldo.session import work_tables
from saldo.sources.warehouse import Warehouse
from saldo.tables import CORE_TABLES, FILE_JOURNAL, WITHDRAWALS, Table

# A daily partition may have one file, plus one per this many rows, before it needs compaction.
ROWS_PER_FILE = 100_000


def count_files_per_day(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count data ``files`` and ``rows`` per daily partition, or in total if unpartitioned."""
    partition_columns = [table.day_column] if table.day_column else []
    rows_per_file_df = (
        warehouse.scan_files(table)
        .groupBy(*partition_columns, "_metadata.file_path")
        .count()
    )
    return rows_per_file_df.groupBy(*partition_columns).agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )


@stage("compact")
def compact(warehouse: Warehouse, table: Table, before: date | None = None) -> int:
    """Compact a loaded table's fragmented partitions, optionally only those ``before`` a date.

    Other partitions and the audit log are unchanged. Returns the number of files replaced.
    """
    with warehouse.rewrite_batch(table) as batch:
        fragmented_df = count_files_per_day(warehouse, table).filter(
            f"files > 1 + rows div {ROWS_PER_FILE}"
        )
        if table.day_column and before:
            fragmented_df = fragmented_df.filter(col(table.day_column) < before)
        if not (partition_stats := fragmented_df.collect()):
            return 0
        df, days = warehouse.read_with_origin(table), []
        if table.day_column:
            days = [row[table.day_column] for row in partition_stats]
            df = df.filter(is_in_dates(table.day_column, days))
        batch.replace(table, df, days)
    return sum(row.files for row in partition_stats)


@stage("withdraw files")
def withdraw_files(warehouse: Warehouse, files: DataFrame) -> int:
    """Atomically delete the rows loaded from the given ``file_id`` values across all tables.

    Audit rows and journal entries are retained, so a withdrawn file is not reloaded, and each
    withdrawal is recorded once. Files that were rejected, never loaded or already withdrawn are
    ignored. Returns the number of files withdrawn.
    """
    with warehouse.rewrite_batch(WITHDRAWALS) as batch, work_tables(
        warehouse.spark
    ) as materializer:
        to_withdraw_df = materializer(
            warehouse.read(FILE_JOURNAL)
            .filter("loaded")
            .join(files.select("file_id"), "file_id", "semi")
            .join(warehouse.read(WITHDRAWALS), "file_id", "anti")
        )
        target_tables = {
            name
            for (name,) in to_withdraw_df.select("target_table").distinct().collect()
        }
        source_files_df = to_withdraw_df.selectExpr("file_id AS source_file")
        for table in (table for table in CORE_TABLES if table.name in target_tables):
            df, days = warehouse.read_with_origin(table), []
            if table.day_column:
                days = collect_distinct_dates(
                    df.join(source_files_df, "source_file", "semi"), table.day_column
                )
                df = df.filter(is_in_dates(table.day_column, days))
            batch.replace(table, df.join(source_files_df, "source_file", "anti"), days)
        withdrawals_df = to_withdraw_df.withColumn(
            "withdrawn_at", timestamp_ntz_literal(datetime.now())
        )
        return batch(WITHDRAWALS, withdrawals_df) if target_tables else 0
