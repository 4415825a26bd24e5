"""Ingestion, export and warehouse setup queries. Results are read back from storage."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from saldo.functions.dates import arrived_before
from saldo.learning.charsets import guess_single_byte_charsets
from saldo.operators.conform import conform_to_schema
from saldo.operators.versions import collect_distinct_dates
from saldo.periods import ONE_DAY
from saldo.plans.accounts import merge_account_changes
from saldo.plans.ingest import (
    load_files,
    load_rows,
    load_sound_records,
    reconcile_loads,
)
from saldo.plans.setup import create_tables, get_table_inventory, move_in
from saldo.plans.upkeep import compact, count_files_per_day, withdraw_files
from saldo.quality.files import find_duplicate_files
from saldo.session import materialize, new_scratch_path, materialize_to_parquet
from saldo.sources import layouts
from saldo.sources.csv_files import export_csv, open_delivery
from saldo.sources.deliveries import read_deliveries
from saldo.sources.jdbc import Database
from saldo.sources.ledger import read_parquet
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    ACCOUNTS,
    CHART,
    DETAIL_TABLES,
    FILE_JOURNAL,
    LOAD_LOGS,
    POSTINGS,
    QUARANTINE,
    RATES,
    SOURCE_BALANCES,
    STAGED_ACCOUNTS,
    Table,
)

EXTRACT_TABLES = [layout.table for layout in layouts.EXTRACT_LAYOUTS]


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    move_in(
        warehouse, {table: read_parquet(spark, data_dir, table) for table in tables}
    )
    return warehouse


def _load_and_read_table(
    warehouse: Warehouse, data_dir: str, layout: layouts.FileLayout
) -> DataFrame:
    load_files(warehouse, read_deliveries(warehouse.spark, data_dir), [layout])
    return warehouse.read(layout.table)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart, balance, posting and account files, and return each file's load status."""
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, read_deliveries(spark, data_dir))
    return warehouse.read(FILE_JOURNAL).select(
        "file_id", "target_table", "loaded", "row_count"
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, stop: date = date(2018, 2, 15)
) -> DataFrame:
    """Load the files received before ``stop``, rerun twice with all files, and reconcile."""
    warehouse = Warehouse.scratch(spark)
    files = read_deliveries(spark, data_dir)
    for batch in (files.filter(arrived_before("received_at", stop)), files, files):
        load_files(warehouse, batch)
    return reconcile_loads(warehouse, EXTRACT_TABLES)


def load_posting_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posting files and return the posting table."""
    return _load_and_read_table(
        Warehouse.scratch(spark), data_dir, layouts.POSTING_LAYOUT
    )


def load_account_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account files and return the account table."""
    return _load_and_read_table(
        Warehouse.scratch(spark), data_dir, layouts.ACCOUNT_LAYOUT
    )


def load_ledger_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart files and return the chart of accounts."""
    return _load_and_read_table(
        Warehouse.scratch(spark), data_dir, layouts.CHART_LAYOUT
    )


def load_balance_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the balance files to the existing source balances and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir, [SOURCE_BALANCES])
    return _load_and_read_table(warehouse, data_dir, layouts.BALANCE_LAYOUT)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rate files to the existing exchange rates and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir, [RATES])
    return _load_and_read_table(warehouse, data_dir, layouts.RATE_LAYOUT)


def import_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the delivered Form 101 files into the copy of the report table and return it."""
    return _load_and_read_table(
        Warehouse.scratch(spark), data_dir, layouts.REPORT_LAYOUT
    )


def load_guessed_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account and chart files using their detected charsets and return the records."""
    warehouse = Warehouse.scratch(spark)
    files = read_deliveries(spark, data_dir)
    detected_charsets = guess_single_byte_charsets(files)
    target_layouts = (layouts.ACCOUNT_LAYOUT, layouts.CHART_LAYOUT)
    load_files(
        warehouse, files.join(detected_charsets, "file_id", "left"), target_layouts
    )
    records = _union_all(
        warehouse.read_with_origin(table).withColumn("target_table", lit(table.name))
        for table in (ACCOUNTS, CHART)
    ).withColumnsRenamed({"source_file": "file_id", "source_record": "record_number"})
    metadata_columns = ("file_id", "record_number", "target_table", "guessed_charset")
    return records.join(detected_charsets, "file_id", "left").select(
        *metadata_columns, *ACCOUNTS.columns, *CHART.columns
    )


def withdraw_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, roll back the duplicate files twice, and return the four extract tables."""
    warehouse = Warehouse.scratch(spark)
    files = read_deliveries(spark, data_dir)
    load_files(warehouse, files)
    duplicate_files = find_duplicate_files(files)
    withdraw_files(warehouse, duplicate_files)
    withdraw_files(warehouse, duplicate_files)
    return _union_all(
        warehouse.read(table).select(lit(table.name).alias("table_name"), "*")
        for table in (POSTINGS, SOURCE_BALANCES, ACCOUNTS, CHART)
    )


def compact_posting_table(
    spark: SparkSession, data_dir: str, stop: date = date(2018, 2, 15)
) -> DataFrame:
    """Load postings in weekly batches and compact the table.

    Return each posting with its date partition's file counts before and after compaction.
    """
    warehouse = Warehouse.scratch(spark)
    postings = read_parquet(spark, data_dir, POSTINGS)
    for week_start in collect_distinct_dates(
        postings, trunc(col("loaded_at").cast("date"), "week")
    ):
        pending = postings.filter(~arrived_before("loaded_at", week_start))
        load_rows(
            warehouse,
            POSTINGS,
            pending.filter(arrived_before("loaded_at", week_start + 7 * ONE_DAY)),
        )

    def snapshot_file_counts(column_name: str) -> DataFrame:
        counts = count_files_per_day(warehouse, POSTINGS).select(
            "oper_date", col("files").alias(column_name)
        )
        return materialize_to_parquet(counts, new_scratch_path(spark, "file-counts"))

    counts_before = snapshot_file_counts("files_before")
    for cutoff_date in (stop, None, None):
        compact(warehouse, POSTINGS, before=cutoff_date)
    postings_with_counts = warehouse.read(POSTINGS).join(counts_before, "oper_date")
    return postings_with_counts.join(snapshot_file_counts("files_after"), "oper_date")


def quarantine_posting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the posting files and return the quarantined records."""
    warehouse = Warehouse.scratch(spark)
    load_sound_records(warehouse, read_deliveries(spark, data_dir))
    return warehouse.read(QUARANTINE).drop("record_text")


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, import the existing data, rerun setup, and return the table inventory."""
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    tables = (*DETAIL_TABLES, LOAD_LOGS)
    move_in(
        warehouse, {table: read_parquet(spark, data_dir, table) for table in tables}
    )
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    create_tables(reopened)
    return get_table_inventory(reopened)


def append_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four extract tables in full and return the existing and new audit log entries."""
    warehouse = create_seeded_warehouse(spark, data_dir, [LOAD_LOGS])
    for table in EXTRACT_TABLES:
        load_rows(warehouse, table, read_parquet(spark, data_dir, table))
    return warehouse.read(LOAD_LOGS).drop("start_time", "end_time")


def conform_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged account rows to the account schema, reporting each invalid row's first error."""
    return conform_to_schema(
        read_parquet(spark, data_dir, STAGED_ACCOUNTS), ACCOUNTS.fields
    )


def account_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged changes and return the account table with each row's merge outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir, [ACCOUNTS])
    return merge_account_changes(
        warehouse, read_parquet(spark, data_dir, STAGED_ACCOUNTS)
    )


def export_table_csv(
    spark: SparkSession, data_dir: str, table: Table = STAGED_ACCOUNTS
) -> DataFrame:
    """Export a table to CSV, overwrite it with a second export, and read the files back."""
    df = read_parquet(spark, data_dir, table)
    export_dir = new_scratch_path(spark, "export")
    export_csv(df, export_dir)
    export_csv(df, export_dir)
    with open_delivery(
        spark, export_dir, layouts.FileLayout.of_export(table)
    ) as exported_rows:
        return materialize(exported_rows)


def database_append_and_read(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the accounts to a database table and read it back in parallel.

    ``database`` defaults to an embedded database, which works only in a local Spark session.
    """
    database = database or Database.embedded(spark)
    database.append(read_parquet(spark, data_dir, ACCOUNTS), ACCOUNTS.name)
    return database.read(spark, ACCOUNTS.name, "account_rk")
