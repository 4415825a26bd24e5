"""Ingest data into the detail layer. Every load is append-only, audited and atomic."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from saldo.functions.amounts import or_zero
from saldo.functions.charsets import FALLBACK_CHARSET
from saldo.operators.conform import validate_rows, get_values_or_fail
from saldo.operators.skew import add_sequence_numbers
from saldo.plans.audit import audit_rows, timestamp_ntz_literal
from saldo.plans.stages import stage
from saldo.session import Materializer, cached, run_concurrently, work_tables
from saldo.sources.csv_files import open_delivery
from saldo.sources.deliveries import (
    get_accepted_rows,
    validate_records,
    filter_files_by_layout,
    parse_files,
)
from saldo.sources.file_scans import ScannedFiles, scanned_files
from saldo.sources.layouts import (
    ARRIVAL_COLUMN,
    EXTRACT_LAYOUTS,
    POSTING_LAYOUT,
    FileLayout,
)
from saldo.sources.warehouse import LoadBatch, Warehouse
from saldo.tables import FILE_JOURNAL, LOAD_LOGS, QUARANTINE, Table

log = logging.getLogger(__name__)

FILE_STATUS_COLUMNS = ("file_id", "file_name", "target_table", "reason", "records")
LINEAGE_COLUMN_MAP = {"file_id": "source_file", "record_number": "source_record"}


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _exclude_known_files(
    files: DataFrame, known_files: DataFrame, materializer: Materializer
) -> DataFrame | None:
    """Return the files whose id is not in ``known_files``, or None if there are none."""
    # Join only the ids to the journal. The materialized result is small and of known size, and is
    # then used to filter the rows that hold the file contents.
    new_ids_df = materializer(
        files.select("file_id").join(known_files, "file_id", "anti")
    )
    min_id, max_id = new_ids_df.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is None:
        log.info("no new files")
        return None
    return files.filter(col("file_id").between(min_id, max_id)).join(
        new_ids_df, "file_id", "semi"
    )


def _get_inline_files(files: DataFrame) -> list[DataFrame]:
    """Return the files with inline ``content``, or an empty list if that column is missing."""
    if "content" not in files.columns:
        return []
    return [files.filter(isnull("path")) if "path" in files.columns else files]


@contextmanager
def _scan_files_by_layout(
    files: DataFrame, layouts: Sequence[FileLayout], fallback_charset: str
) -> Iterator[list[ScannedFiles]]:
    """Yield one scan for each layout that has files referenced by ``path``."""
    with ExitStack() as stack:
        scans = []
        for layout in layouts if "path" in files.columns else ():
            layout_files_df = filter_files_by_layout(files, [layout]).filter(
                isnotnull("path")
            )
            if not layout_files_df.isEmpty():
                scans.append(
                    stack.enter_context(
                        scanned_files(layout_files_df, layout, fallback_charset)
                    )
                )
        yield scans


@stage("load files")
def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    layouts: Sequence[FileLayout] = EXTRACT_LAYOUTS,
    fallback_charset: str = FALLBACK_CHARSET,
) -> None:
    """Append each file that targets one of the layouts' tables, or reject the entire file.

    Each row of ``files`` holds either inline ``content`` or the ``path`` of a file of any size.
    Each accepted file gets an audit row. Every file is recorded in the file journal, with the
    reason if it was rejected. Files already in the journal are skipped, so rerunning an interrupted
    call loads only the missing files.
    """
    warehouse.create(*(layout.table for layout in layouts), LOAD_LOGS, FILE_JOURNAL)
    with warehouse.load_batch() as append, ExitStack() as stack:
        materializer, new_files_df = stack.enter_context(
            work_tables(warehouse.spark)
        ), filter_files_by_layout(files, layouts)
        if warehouse.has_files(FILE_JOURNAL):
            new_files_df = _exclude_known_files(
                new_files_df, warehouse.read(FILE_JOURNAL), materializer
            )
        if new_files_df is None:
            return
        status_dfs = []
        dfs_by_layout = {layout: [] for layout in layouts}
        for inline_df in _get_inline_files(new_files_df):
            parsed_df = stack.enter_context(
                cached(parse_files(inline_df, layouts, fallback_charset))
            )
            status_dfs.append(parsed_df.select(*FILE_STATUS_COLUMNS))
            for layout in layouts:
                dfs_by_layout[layout].append(get_accepted_rows(parsed_df, layout))
        for scan in stack.enter_context(
            _scan_files_by_layout(new_files_df, layouts, fallback_charset)
        ):
            status_dfs.append(materializer(scan.verdicts()))
            rejected_files_df = status_dfs[-1].filter(isnotnull("reason"))
            records_df = scan.records.drop("record_text", "column_name", "reason")
            dfs_by_layout[scan.layout].append(
                records_df.join(rejected_files_df, "file_id", "anti")
            )
        if status_dfs:
            _store_files(warehouse, append, _union_all(status_dfs), dfs_by_layout)


def _store_files(
    warehouse: Warehouse,
    append: LoadBatch,
    file_statuses: DataFrame,
    rows: dict[FileLayout, list[DataFrame]],
) -> None:
    is_accepted = isnull("reason")
    journal_df = add_sequence_numbers(
        file_statuses, "file_id", is_accepted, "log_id"
    ).withColumns(
        {
            "loaded": is_accepted,
            "row_count": when(is_accepted, col("records")),
            "log_id": col("log_id") + append.before.last_log_id,
        }
    )
    write_jobs = (
        partial(
            append, layout.table, _union_all(dfs).withColumnsRenamed(LINEAGE_COLUMN_MAP)
        )
        for layout, dfs in rows.items()
        if dfs
    )
    file_count, *_ = run_concurrently(
        warehouse.spark, partial(append, FILE_JOURNAL, journal_df), *write_jobs
    )
    accepted_count = append(
        LOAD_LOGS, audit_rows(journal_df.filter(is_accepted), append.started)
    )
    if accepted_count < file_count:
        journal_name = warehouse.name(FILE_JOURNAL)
        log.warning(
            "rejected %d of %d files; %s says why",
            file_count - accepted_count,
            file_count,
            journal_name,
        )


def _write_audit_log(
    warehouse: Warehouse,
    append: LoadBatch,
    table: Table,
    row_count: int,
    start_time: datetime,
) -> int:
    """Write a single audit row for the batch and return its ``log_id``."""
    log_id = append.before.last_log_id + 1
    load_df = warehouse.spark.sql(
        "SELECT ? AS log_id, ? AS target_table, ? AS row_count",
        [log_id, table.name, row_count],
    )
    append(LOAD_LOGS, audit_rows(load_df, start_time))
    return log_id


@stage("load rows")
def load_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame | Callable[[], DataFrame]
) -> int:
    """Append typed rows to any table as one audited load, and return the number of rows written.

    Pass ``rows`` as a callable if it depends on the contents of a loaded table: it is evaluated
    inside the batch, which fails if a concurrent load commits first. Computed tables do not use
    batches; their rows become visible when the write job commits, and are audited afterwards.
    """
    start_time = datetime.now()
    build_rows = rows if callable(rows) else lambda: rows
    if not table.loaded:
        row_count = warehouse.write(table, build_rows())["count"]
    with warehouse.load_batch() as append:
        if table.loaded:
            row_count = append(table, build_rows())
        if table != LOAD_LOGS:
            _write_audit_log(warehouse, append, table, row_count, start_time)
    return row_count


@stage("load CSV")
def load_csv(
    warehouse: Warehouse,
    path: str,
    layout: FileLayout,
    fallback_charset: str = FALLBACK_CHARSET,
) -> int:
    """Append all files at a path as one audited load. Any invalid record fails the entire load."""
    with open_delivery(warehouse.spark, path, layout, fallback_charset) as df:
        return load_rows(warehouse, layout.table, _with_arrival_time(df))


def import_table(warehouse: Warehouse, path: str, table: Table) -> int:
    """Atomically append a CSV export of any table, including the marts and the report."""
    return load_csv(warehouse, path, FileLayout.of_export(table))


@stage("load foreign rows")
def load_foreign_rows(warehouse: Warehouse, layout: FileLayout, rows: DataFrame) -> int:
    """Append rows from another system, matched by column name and validated like file records."""
    column_names = [name.lower() for name in rows.columns]
    schema_errors = [
        f"missing {name}"
        for name in layout.required_columns
        if name not in column_names
    ]
    if not layout.exact_header:
        schema_errors += [
            f"unknown {name}" for name in column_names if name not in layout.columns
        ]
    if schema_errors:
        raise ValueError(f"columns: {', '.join(schema_errors)}")
    string_df = rows.toDF(*column_names).select(
        [col(name).cast("string") for name in column_names]
    )
    typed_df = get_values_or_fail(
        validate_rows(string_df, layout.fields), layout.table.name
    )
    return load_rows(warehouse, layout.table, _with_arrival_time(typed_df))


def _with_arrival_time(rows: DataFrame) -> DataFrame:
    if ARRIVAL_COLUMN in rows.columns:
        return rows
    return rows.withColumn(ARRIVAL_COLUMN, timestamp_ntz_literal(datetime.now()))


@stage("load sound records")
def load_sound_records(
    warehouse: Warehouse,
    files: DataFrame,
    layout: FileLayout = POSTING_LAYOUT,
    fallback_charset: str = FALLBACK_CHARSET,
) -> None:
    """Append the files' valid records as one audited load, and quarantine the invalid ones.

    The files are marked as loaded in the journal, and files already loaded, fully or partially, are
    skipped. Files with an invalid header are excluded, as their fields cannot be mapped to columns.
    """
    warehouse.create(layout.table, QUARANTINE)
    with warehouse.load_batch() as append, ExitStack() as stack:
        materializer = stack.enter_context(work_tables(warehouse.spark))
        loaded_files_df = warehouse.read(FILE_JOURNAL).filter("loaded")
        if (
            new_files_df := _exclude_known_files(
                filter_files_by_layout(files, [layout]), loaded_files_df, materializer
            )
        ) is None:
            return
        record_dfs = [
            validate_records(inline_df, layout, fallback_charset)
            for inline_df in _get_inline_files(new_files_df)
        ]
        scans = stack.enter_context(
            _scan_files_by_layout(new_files_df, [layout], fallback_charset)
        )
        records_df = materializer(
            _union_all([*record_dfs, *(scan.records for scan in scans)])
        )
        is_valid = isnull("reason")
        append(QUARANTINE, records_df.filter(~is_valid))
        row_count = append(
            layout.table,
            records_df.filter(is_valid).withColumnsRenamed(LINEAGE_COLUMN_MAP),
        )
        journal_columns = {
            "loaded": lit(True),
            "reason": lit(None),
            "log_id": lit(
                _write_audit_log(
                    warehouse, append, layout.table, row_count, append.started
                )
            ),
        }
        counts_df = records_df.groupBy("file_id").agg(
            count_if(is_valid).alias("row_count")
        )
        append(
            FILE_JOURNAL,
            new_files_df.join(counts_df, "file_id").withColumns(journal_columns),
        )


def load_valid_records_from_rejected(
    warehouse: Warehouse, files: DataFrame, layout: FileLayout
) -> None:
    """Run :func:`load_sound_records` on the subset of ``files`` that was previously rejected."""
    rejected_files_df = warehouse.read(FILE_JOURNAL).filter("NOT loaded")
    load_sound_records(
        warehouse, files.join(rejected_files_df, "file_id", "semi"), layout
    )


def read_file_audit(warehouse: Warehouse) -> DataFrame:
    """Return the audit rows of file loads, each with its ``file_id``."""
    journal_df = warehouse.read(FILE_JOURNAL).select("log_id", "file_id")
    return warehouse.read(LOAD_LOGS).join(journal_df, "log_id")


def reconcile_loads(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return loaded and rejected file counts, and actual and audited row counts, per table."""
    table_names = [table.name for table in tables]
    counts_df = warehouse.read(FILE_JOURNAL).select(
        "target_table",
        col("loaded").cast("bigint").alias("files_loaded"),
        (~col("loaded")).cast("bigint").alias("files_rejected"),
    )
    audit_counts_df = warehouse.read(LOAD_LOGS).select(
        lower("table_name").alias("target_table"),
        col("row_count").alias("audited_rows"),
    )
    counts_df = counts_df.unionByName(audit_counts_df, allowMissingColumns=True)
    for table in tables:
        row_count_df = warehouse.read(table).agg(
            lit(table.name).alias("target_table"), count("*").alias("table_rows")
        )
        counts_df = counts_df.unionByName(row_count_df, allowMissingColumns=True)
    measures = ("files_loaded", "files_rejected", "table_rows", "audited_rows")
    return (
        counts_df.filter(col("target_table").isin(table_names))
        .groupBy("target_table")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in measures))
    )
