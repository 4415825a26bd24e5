"""Read CSV deliveries and write CSV exports of any size. A delivery is a file or a directory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saldo.functions.amounts import format_plain_decimal
from saldo.functions.charsets import FALLBACK_CHARSET, enable_decoding
from saldo.session import work_tables
from saldo.sources import paths
from saldo.sources.file_scans import discover_files, scanned_files
from saldo.sources.layouts import FileLayout

# Matches the file names that an export writes to its output directory.
EXPORT_FILE_PATTERN = re.compile(r"part-\d+-.*\.csv|_SUCCESS|_temporary")

# On local disk, Hadoop writes checksum sidecar files and would reject a manually edited export.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's default format has only millisecond precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def scan_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    encoding: str = "utf-8",
    *,
    multiline: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read a delivery, taking column names from its header. Empty fields are null.

    Columns are strings unless ``infer_types`` is set; inference turns the code ``036`` into 36.
    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    enable_decoding(spark)
    return spark.read.csv(
        path,
        header=True,
        sep=separator,
        encoding=encoding,
        multiLine=multiline,
        escape='"',
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
        inferSchema=infer_types,
        enforceSchema=False,
    )


@contextmanager
def open_delivery(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    fallback_charset: str = FALLBACK_CHARSET,
) -> Iterator[DataFrame]:
    """Yield a delivery's typed rows, detecting the encoding and header per file.

    A validation error in any file fails the job that reads the rows, so writing them is
    all-or-nothing.
    """
    files = discover_files(spark, [(path, layout.table.name)])
    if files.isEmpty():
        raise FileNotFoundError(f"{path} holds no file")
    with scanned_files(files, layout, fallback_charset) as scanned:
        yield scanned.rows_or_fail()


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as UTF-8, comma-separated files with a header, overwriting any previous export.

    All values round-trip, except that empty strings and nulls are both written as empty fields.
    The new rows are materialized before a previous export is overwritten, so a failing query
    leaves it intact. Raise ``FileExistsError`` if the path contains anything other than an export.
    """
    existing_files = paths.list_entry_names(df.sparkSession, folder)
    if unexpected := [
        name for name in existing_files if not EXPORT_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected[0]}"
        )
    # Reference columns by position, since a query result can have arbitrary column names.
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    formatted_df = renamed_df.withColumns(
        {
            name: format_plain_decimal(col(name))
            for name, dtype in renamed_df.dtypes
            if dtype == "double"
        }
    )
    with work_tables(df.sparkSession) as materialize:
        _write_csv(
            (materialize(formatted_df) if existing_files else formatted_df).toDF(
                *df.columns
            ),
            folder,
        )


def _write_csv(df: DataFrame, folder: str) -> None:
    # A record with a single unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    df.write.format("csv").save(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        nullValue=empty_value,
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=f"{TIMESTAMP_FORMAT}XXX",
        timestampNTZFormat=TIMESTAMP_FORMAT,
        **NO_CHECKSUM_OPTIONS,
    )
