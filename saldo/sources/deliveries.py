"""Parse delivered CSV files, stored as one binary value per row, into typed records.

Each file has its own encoding and header and is accepted or rejected independently. Decoding,
splitting, casting and validation all happen within the file's row, so parsing is a single scan
with no shuffle. Files on a file system, regardless of size, are handled by
:mod:`saldo.sources.file_scans`, which applies the same rules line by line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from saldo.functions.charsets import (
    FALLBACK_CHARSET,
    decode_text,
    detect_encoding,
    enable_decoding,
)
from saldo.functions.csv_text import first_record, split_fields, split_records
from saldo.operators.conform import (
    build_error_sql,
    build_first_error_sql,
    build_typed_values_sql,
)
from saldo.sources.layouts import ALL_LAYOUTS, ARRIVAL_COLUMN, FileLayout
from saldo.sources.ledger import read_parquet
from saldo.tables import DELIVERIES, Field


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deliveries table, repartitioning it if it has fewer partitions than cores."""
    files = read_parquet(spark, folder, DELIVERIES)
    cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_id")
        if files.rdd.getNumPartitions() < cores
        else files
    )


def filter_files_by_layout(
    files: DataFrame, layouts: Sequence[FileLayout]
) -> DataFrame:
    return files.filter(
        col("target_table").isin([layout.table.name for layout in layouts])
    )


def _case_by_layout_sql(
    layouts: Sequence[FileLayout], build_sql: Callable[[FileLayout], str]
) -> str:
    """Build a CASE expression on ``target_table`` with one ``build_sql`` branch per layout."""
    cases = (
        f"WHEN '{layout.table.name}' THEN {build_sql(layout)}" for layout in layouts
    )
    return f"CASE target_table {' '.join(cases)} END"


def _split_by_separator_sql(
    layouts: Sequence[FileLayout], split: Callable[[str, str], str], text: str
) -> str:
    """Build SQL that splits on the target table's separator, or the default for unknown targets."""
    result = split(text, FileLayout.separator)
    for separator in sorted(
        {layout.separator for layout in layouts} - {FileLayout.separator}
    ):
        targets = (
            f"'{layout.table.name}'"
            for layout in layouts
            if layout.separator == separator
        )
        result = f"if(target_table IN ({', '.join(targets)}), {split(text, separator)}, {result})"
    return result


def record_fields_sql(record: str, layouts: Sequence[FileLayout] = ALL_LAYOUTS) -> str:
    """Build SQL that splits a CSV record into fields."""
    return _split_by_separator_sql(layouts, split_fields, record)


def resolve_single_byte_charset(files: DataFrame, fallback: str) -> Column:
    """Return the charset for non-Unicode files: ``guessed_charset`` if set, else the fallback."""
    charset_columns = ["guessed_charset"] if "guessed_charset" in files.columns else []
    return coalesce(*charset_columns, lit(fallback))


def with_text(files: DataFrame, fallback: str = FALLBACK_CHARSET) -> DataFrame:
    """Add each file's ``encoding`` and decoded ``text``."""
    enable_decoding(files.sparkSession)
    content = col("content")
    charset = resolve_single_byte_charset(files, fallback)
    return files.withColumns(
        {
            "encoding": detect_encoding(content, charset),
            "text": decode_text(content, charset),
        }
    )


def with_header(
    decoded_files: DataFrame, layouts: Sequence[FileLayout] = ALL_LAYOUTS
) -> DataFrame:
    """Add ``header``, an array of each file's column names, or null if the file has no records."""
    return decoded_files.selectExpr(
        "*", f"{_split_by_separator_sql(layouts, first_record, 'text')} AS first_record"
    ).selectExpr(
        "* EXCEPT (first_record)",
        f"if(first_record != '', {record_fields_sql('first_record', layouts)}, NULL) AS header",
    )


def with_records(
    decoded_files: DataFrame, layouts: Sequence[FileLayout] = ALL_LAYOUTS
) -> DataFrame:
    """Add each file's raw data ``records`` and a ``has_empty_line`` flag."""
    return decoded_files.selectExpr(
        "*", f"{_split_by_separator_sql(layouts, split_records, 'text')} AS all_lines"
    ).selectExpr(
        "* EXCEPT (all_lines)",
        "slice(array_remove(all_lines, ''), 2, size(all_lines)) AS records",
        "array_contains(all_lines, '') AS has_empty_line",
    )


def _header_names_sql(layout: FileLayout) -> str:
    return "header" if layout.exact_header else "transform(header, name -> lower(name))"


def _header_errors_sql(layout: FileLayout) -> str:
    def string_array_sql(names: list[str]) -> str:
        return f"CAST(array({', '.join(map(repr, names))}) AS array<string>)"

    def error_array_sql(error_type: str, names: str) -> str:
        return f"transform({names}, name -> struct('{error_type}' AS problem, name AS column_name))"

    checks = {
        "missing": f"array_except({string_array_sql(layout.required_columns)}, names)"
    }
    if not layout.exact_header:
        duplicates = (
            "filter(names, (name, index) -> array_position(names, name) <= index)"
        )
        checks["unknown"] = f"array_except(names, {string_array_sql(layout.columns)})"
        checks["repeated"] = f"array_distinct({duplicates})"
    errors = ", ".join(
        error_array_sql(error_type, names) for error_type, names in checks.items()
    )
    return f"if(names IS NULL, {error_array_sql('no_header', 'array(string(NULL))')}, concat({errors}))"


def _column_positions_sql(layout: FileLayout) -> str:
    positions = (
        f"int(array_position(names, '{column}')) - 1" for column in layout.columns
    )
    return f"array({', '.join(positions)})"


def resolve_header_columns(
    files: DataFrame, layouts: Sequence[FileLayout]
) -> DataFrame:
    """Resolve each file's ``header`` against the schema of its target table.

    ``problems`` lists the distinct header errors as ``(problem, column_name)`` pairs.
    ``positions`` holds the field index of each table column, or -1 if the column is missing.
    """
    return files.selectExpr(
        "*", f"{_case_by_layout_sql(layouts, _header_names_sql)} AS names"
    ).selectExpr(
        "*",
        f"{_case_by_layout_sql(layouts, _header_errors_sql)} AS problems",
        f"{_case_by_layout_sql(layouts, _column_positions_sql)} AS positions",
    )


def parse_headers(
    files: DataFrame, layouts: Sequence[FileLayout], fallback: str = FALLBACK_CHARSET
) -> DataFrame:
    """Decode the layouts' files and apply :func:`resolve_header_columns` to their first record."""
    return resolve_header_columns(
        with_header(
            with_text(filter_files_by_layout(files, layouts), fallback), layouts
        ),
        layouts,
    )


def build_record_validation_steps(layout: FileLayout) -> tuple[str, ...]:
    """Build SQL steps that parse a raw ``record`` into typed ``values`` and its first error.

    The error is stored in ``fault``. Each step's output is the ``record`` input of the next.
    """

    def build_field_exprs(array: str) -> dict[Field, str]:
        return {
            field: f"get({array}, positions[{n}])"
            for n, field in enumerate(layout.fields)
        }

    error_sql = f"""CASE
        WHEN size(record.texts) > size(names) THEN {build_error_sql(None, "surplus_field")}
        WHEN {layout.strict} AND size(record.texts) < size(names)
            THEN {build_error_sql(None, "missing_field")}
        ELSE {build_first_error_sql(build_field_exprs("record.texts"), "record.values")}
    END"""
    return (
        split_fields("record", layout.separator),
        f"struct(record AS texts, {build_typed_values_sql(build_field_exprs('record'))} AS values)",
        f"struct(record.values, {error_sql} AS fault)",
    )


def _validate_records_sql(layout: FileLayout) -> str:
    """Build SQL for an array of each record's typed ``values`` and first error (``fault``)."""
    # Use one transform per step, since Spark does not eliminate common subexpressions in lambdas.
    steps = build_record_validation_steps(layout)
    validated = reduce(
        lambda array, step: f"transform({array}, record -> {step})", steps, "records"
    )
    return f"if(size(problems) = 0, {validated}, NULL)"


def error_message_sql(record_number: str, reason: str, column_name: str) -> str:
    return (
        f"concat_ws(' ', 'record', ({record_number}) || ':', {reason}, {column_name})"
    )


def rejection_reason_sql(layout: FileLayout, first_record_error: str) -> str:
    """Build SQL for a file's rejection reason, which is null if the file is accepted."""
    header_errors = (
        "transform(problems, each -> concat_ws(' ', each.problem, each.column_name))"
    )
    return f"""CASE
        WHEN {layout.strict} AND encoding NOT IN ('ascii', 'utf-8') THEN 'encoding: ' || encoding
        WHEN size(problems) > 0 THEN 'header: ' || array_join({header_errors}, ', ')
        WHEN {layout.strict} AND has_empty_line THEN 'empty line'
        ELSE {first_record_error}
    END"""


def _file_rejection_sql(layout: FileLayout) -> str:
    message = error_message_sql("index + 1", "fault.reason", "fault.column_name")
    errors = f"transform({layout.table.name}.fault, (fault, index) -> nvl2(fault, {message}, NULL))"
    return rejection_reason_sql(layout, f"get(array_compact({errors}), 0)")


def parse_files(
    files: DataFrame, layouts: Sequence[FileLayout], fallback: str = FALLBACK_CHARSET
) -> DataFrame:
    """Parse and validate the files that target the layouts' tables, returning one row per file.

    The result has ``file_id``, ``file_name``, ``target_table``, ``received_at``, the rejection
    ``reason`` (null if accepted), the ``records`` count, and one column per table for
    :func:`get_accepted_rows`. Cache the result before filtering it: predicate pushdown would
    otherwise parse each file again to evaluate the filter.
    """
    table_exprs = {
        layout.table.name: _case_by_layout_sql([layout], _validate_records_sql)
        for layout in layouts
    }
    return (
        with_records(parse_headers(files, layouts, fallback), layouts)
        .selectExpr("*", *(f"{expr} AS {table}" for table, expr in table_exprs.items()))
        .selectExpr(
            "file_id",
            "file_name",
            "target_table",
            "received_at",
            f"{_case_by_layout_sql(layouts, _file_rejection_sql)} AS reason",
            "bigint(size(records)) AS records",
            *(f"{table}.values AS {table}" for table in table_exprs),
        )
    )


def get_accepted_rows(parsed_files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return a layout's accepted, typed records with file ID, record number and arrival time."""
    records = posexplode(when(isnull("reason"), col(layout.table.name)))
    return parsed_files.select("file_id", "received_at", records).selectExpr(
        "file_id",
        f"received_at AS {ARRIVAL_COLUMN}",
        "bigint(pos + 1) AS record_number",
        "col.*",
    )


def validate_records(
    files: DataFrame, layout: FileLayout, fallback: str = FALLBACK_CHARSET
) -> DataFrame:
    """Validate each record in a layout's files independently, returning one row per record.

    Files with an invalid header are skipped. An invalid record has a ``reason``, the offending
    ``column_name``, and its raw ``record_text``.
    """
    return (
        with_records(parse_headers(files, [layout], fallback), [layout])
        .selectExpr("*", f"{_validate_records_sql(layout)} AS checked")
        .select("file_id", "received_at", posexplode(arrays_zip("records", "checked")))
        .select(
            "file_id",
            col("received_at").alias(ARRIVAL_COLUMN),
            (col("pos") + 1).cast("bigint").alias("record_number"),
            when(isnotnull("col.checked.fault"), col("col.records")).alias(
                "record_text"
            ),
            "col.checked.fault.*",
            "col.checked.values.*",
        )
    )
