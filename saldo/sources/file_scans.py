"""Parse delivered CSV files of any size line by line, directly from the file system.

Files are read as lines of raw bytes, which Spark splits across tasks. A single profiling job then
determines each file's encoding, header and record count. Header and record validation rules are
shared with :mod:`saldo.sources.deliveries`, so the same bytes produce the same result.

A line is not always a record: UTF-16 characters can contain line-feed bytes, and quoted fields can
contain line breaks. Only files where profiling detects this are reassembled sequentially, each by
a single task that sorts on disk and holds one record in memory at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    endswith,
    expr,
    lag,
    last,
    lead,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    startswith,
    struct,
    substr,
    when,
)

from saldo.functions.charsets import BYTE_ORDER_MARKS, decode_utf16, enable_decoding
from saldo.functions.csv_text import has_unclosed_quote, split_fields
from saldo.operators.skew import join_salted
from saldo.session import Materializer, cached, work_tables
from saldo.sources import paths
from saldo.sources.deliveries import (
    resolve_header_columns,
    error_message_sql,
    build_record_validation_steps,
    rejection_reason_sql,
    resolve_single_byte_charset,
)
from saldo.sources.layouts import ARRIVAL_COLUMN, FileLayout

UTF_16_ENCODINGS = ("utf-16le", "utf-16be")

# Maximum number of file paths to broadcast, at a few hundred bytes each.
MAX_BROADCAST_FILES = 100_000

# Sentinel ``line`` value for a file's first row after continuations are merged.
FIRST = -1


@dataclass(frozen=True)
class ScannedFiles:
    """Result of scanning the files for one layout.

    ``summaries`` holds file metadata, repeated per block. ``records`` holds the records of files
    with a valid header. An invalid record has a ``reason``, the offending ``column_name``, and its
    raw ``record_text``.
    """

    layout: FileLayout
    summaries: DataFrame
    records: DataFrame

    def verdicts(self) -> DataFrame:
        """Return one row per file with its ``records`` count and rejection ``reason``, if any."""
        message = expr(error_message_sql("record_number", "reason", "column_name"))
        first_errors = (
            self.records.filter("reason IS NOT NULL")
            .groupBy("file_id")
            .agg(min_by(message, "record_number").alias("first_fault"))
        )
        reason = f"{rejection_reason_sql(self.layout, 'first_fault')} AS reason"
        files = self.summaries.dropDuplicates(["file_id"])
        return files.join(first_errors, "file_id", "left").selectExpr(
            "file_id", "file_name", "target_table", reason, "records"
        )

    def rows_or_fail(self) -> DataFrame:
        """Return the typed rows of all files. Any validation error fails the job reading them."""

        def row_or_raise_sql(error_sql: str, values: str) -> str:
            return f"if(reason IS NULL, {values}, raise_error('rejected: ' || {error_sql})) AS row"

        columns = ", ".join(self.layout.columns)
        message = error_message_sql("record_number", "reason", "column_name")
        rows = self.records.selectExpr(row_or_raise_sql(message, f"struct({columns})"))
        rejections = self.summaries.selectExpr(
            "file_name", f"{rejection_reason_sql(self.layout, 'NULL')} reason"
        )
        null_row = f"CAST(NULL AS {rows.dtypes[0][1]})"
        failures = rejections.dropna().selectExpr(
            row_or_raise_sql("reason || ' in ' || file_name", null_row)
        )
        return rows.union(failures).select("row.*")


def discover_files(
    spark: SparkSession, sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """List the files for each ``(path or glob, target table)``, with a ``path`` instead of content.

    The file ID is a hash of the target table, path and modification time, so resubmitting a file
    is idempotent and a modified file counts as a new delivery.
    """
    files_by_id = {}
    for pattern, target in sources:
        for file in paths.list_data_files(spark, pattern):
            file_key = f"{target}\n{file.path}\n{file.modified_millis}".encode()
            file_id = int.from_bytes(hashlib.sha256(file_key).digest()[:8], signed=True)
            files_by_id[file_id] = {
                "file_id": file_id,
                "target_table": target,
                **file._asdict(),
            }
    int_columns = ("file_id", "size", "modified_millis")
    string_columns = ("target_table", "path", "uri")
    schema = pa.schema(
        dict.fromkeys(int_columns, pa.int64())
        | dict.fromkeys(string_columns, pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(files_by_id.values()), schema)
    ).selectExpr(
        "* EXCEPT (modified_millis)",
        "path AS file_name",
        "CAST(timestamp_millis(modified_millis) AS timestamp_ntz) AS received_at",
    )


def read_byte_lines(files: DataFrame) -> DataFrame:
    """Read raw lines as ``(file_id, block, line, place, bytes)``, where a block is a file split.

    Within a block, ``line`` increases with every line, and ``place`` by 1 per non-empty line.
    """
    file_paths = [path for (path,) in files.select("path").collect()]
    file_ids = files.select("uri", "file_id")
    raw_lines = files.sparkSession.read.text(
        list(map(paths.literal_pattern, file_paths)), lineSep="\n"
    )
    return (
        raw_lines.selectExpr(
            "_metadata.file_path uri", "_metadata.file_block_start block", "value"
        )
        .withColumns(
            {
                "line": monotonically_increasing_id(),
                "place": when(
                    ~col("value").isin("", "\r"), monotonically_increasing_id()
                ),
            }
        )
        .join(
            broadcast(file_ids) if len(file_paths) <= MAX_BROADCAST_FILES else file_ids,
            "uri",
            "left",
        )
        .selectExpr(
            "nvl(file_id, raise_error('not among the listed files: ' || uri)) AS file_id",
            "block",
            "line",
            "place",
            "binary(value) AS bytes",
        )
    )


def _decode_line_sql(line: str) -> str:
    """Build SQL that decodes a line from a non-UTF-16 file."""
    return f"if(startswith(encoding, 'utf-'), make_valid_utf8({line}), decode({line}, encoding))"


def _strip_trailing_cr_sql(text: str) -> str:
    return rf"regexp_replace({text}, r'\r\z', '')"


def _summarize_blocks(
    lines: DataFrame, files: DataFrame, layout: FileLayout, fallback: str
) -> DataFrame:
    """Return file-level metadata, with one row per block or a single row for an empty file.

    ``shift`` is the offset that converts a line's ``place`` into its record number. It does not
    apply to files flagged ``in_order``, which must be parsed sequentially.
    """
    as_text = "string(bytes)"
    # Quote and separator bytes are unambiguous in both UTF-8 and single-byte charsets.
    unclosed_quote = has_unclosed_quote("decode(bytes, 'iso-8859-1')", layout.separator)
    block_stats = lines.groupBy("file_id", "block").agg(
        *map(
            expr,
            (
                "count(*) AS lines",
                "count(place) AS filled",
                "min(place) AS first_place",
                "sum(length(bytes) + 1) AS scanned",
                "min_by(bytes, place) AS first_filled",
                "min_by(substr(bytes, 1, 2), line) AS opening",
                "max_by(substr(bytes, -1), line) AS closing",
                f"""bool_or(contains({as_text}, '"') AND {unclosed_quote}) AS continued""",
                # Including collect_set makes Spark use hash instead of sort-based aggregation.
                f"array_min(collect_set(is_valid_utf8({as_text}))) AS is_utf8",
            ),
        )
    )
    file_window = "OVER (PARTITION BY file_id)"
    running_window = "OVER (PARTITION BY file_id ORDER BY block)"
    bom_cases = " ".join(
        f"WHEN opening = X'{BYTE_ORDER_MARKS[e].hex()}' THEN '{e}'"
        for e in UTF_16_ENCODINGS
    )
    # The scanned byte count excludes a UTF-8 BOM and assumes a line feed after the last line.
    encoding = f"""CASE {bom_cases} WHEN unscanned IN (2, 3) THEN 'utf-8-bom'
        WHEN NOT is_utf8 THEN charset ELSE 'utf-8' END"""
    # A carriage return at the very end of a file is data, not part of a line terminator.
    needs_reassembly = (
        f"encoding IN {UTF_16_ENCODINGS} OR continued OR unended AND closing = X'0D'"
    )
    return (
        files.withColumn("charset", resolve_single_byte_charset(files, fallback))
        .join(block_stats, "file_id", "left")
        .selectExpr(
            *(
                "file_id",
                "file_name",
                "target_table",
                "received_at",
                "charset",
                "block",
            ),
            f"sum(filled) {running_window} - filled - first_place AS shift",
            f"sum(filled) {file_window} - 1 AS records",
            f"sum(lines - filled) {file_window} > 0 AS has_empty_line",
            f"size - nvl(sum(scanned) {file_window}, 0) AS unscanned",
            f"min_by(first_filled, nvl2(first_place, block, NULL)) {file_window} AS first_filled",
            f"min_by(opening, block) {file_window} AS opening",
            f"max_by(closing, block) {file_window} AS closing",
            f"bool_or(continued) {file_window} AS continued",
            f"bool_and(is_utf8) {file_window} AS is_utf8",
        )
        .selectExpr("*", f"{encoding} AS encoding", "unscanned IN (-1, 2) AS unended")
        .selectExpr(
            "* EXCEPT (first_filled, opening, closing, continued, is_utf8, charset, unscanned)",
            f"{_strip_trailing_cr_sql(_decode_line_sql('first_filled'))} AS first_record",
            f"({needs_reassembly}) IS TRUE AS in_order",
        )
    )


def _merge_continuations(fragments: DataFrame, is_start: Column) -> DataFrame:
    """Concatenate consecutive ``text`` fragments per file, starting a new row at ``is_start``."""
    start_line = F.max(when(is_start, col("line"))).over(
        Window.partitionBy("file_id").orderBy("line")
    )
    sorted_texts = sort_array(collect_list(struct("line", "text")))["text"]
    return (
        fragments.withColumn("start", coalesce(start_line, lit(FIRST)))
        .groupBy("file_id", "encoding", "start")
        .agg(concat_ws("", sorted_texts).alias("text"))
        .withColumnRenamed("start", "line")
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode lines into ``(file_id, encoding, line, text)``, preserving line terminators."""
    line_window = Window.partitionBy("file_id").orderBy("line")
    is_unterminated = col("unended") & lead("line").over(line_window).isNull()
    restored_bytes = concat(
        "bytes", when(is_unterminated, lit(b"")).otherwise(lit(b"\n"))
    )
    fragments = lines.withColumn("bytes", restored_bytes)
    is_utf16 = col("encoding").isin(*UTF_16_ENCODINGS)
    is_utf16le = col("encoding") == UTF_16_ENCODINGS[0]
    non_utf16_lines = fragments.filter(~is_utf16).withColumn(
        "text", expr(_decode_line_sql("bytes"))
    )

    # In UTF-16, byte 0A is a line feed only if the other byte of its code unit is zero.
    is_odd_offset = (
        F.sum(length("bytes")).over(line_window) - length("bytes")
    ) % 2 == 1
    is_line_start = when(
        is_utf16le, is_odd_offset & startswith("bytes", lit(b"\0"))
    ).otherwise(~is_odd_offset & endswith(lag("bytes").over(line_window), lit(b"\0\n")))
    has_carryover_byte = is_utf16le & col("opens")
    realigned = concat(
        when(has_carryover_byte, substr("bytes", lit(2))).otherwise(col("bytes")),
        when(lead(has_carryover_byte).over(line_window), lit(b"\0")).otherwise(
            lit(b"")
        ),
    )
    utf16_lines = fragments.filter(is_utf16).withColumn("opens", is_line_start)
    utf16_lines = _merge_continuations(
        utf16_lines.withColumn("text", realigned.cast("string")), col("opens")
    )
    without_bom = expr(f"substr(binary(text), if(line = {FIRST}, 3, 1))")
    le_text, be_text = (
        decode_utf16(without_bom, charset) for charset in UTF_16_ENCODINGS
    )
    utf16_lines = utf16_lines.withColumn(
        "text", when(is_utf16le, le_text).otherwise(be_text)
    )
    return utf16_lines.union(non_utf16_lines.select(utf16_lines.columns))


def _assemble_records(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Assemble lines into ``(file_id, record_number, text)`` records.

    The header is record 0. Empty lines are included.
    """
    line_window = Window.partitionBy("file_id").orderBy("line")
    # Each line preserves the quote state, toggles it, or resets it regardless of the prior state.
    from_unquoted, from_quoted = (
        expr(has_unclosed_quote(text, layout.separator))
        for text in ("text", """'"' || text""")
    )
    toggle_count = F.sum((col("outside") > col("inside")).cast("int")).over(line_window)
    reset_state = when(
        col("outside") == col("inside"), col("outside").cast("int") + toggle_count
    )
    quote_states = (
        _decode_lines(lines)
        .withColumns({"outside": from_unquoted, "inside": from_quoted})
        .withColumns({"flips": toggle_count, "settled": reset_state})
        .withColumn("settled", last("settled", ignorenulls=True).over(line_window))
        .withColumn(
            "opens", lag(expr("(flips + nvl(settled, 0)) % 2 = 0")).over(line_window)
        )
    )
    without_line_end = regexp_replace("text", r"\r?\n\z", "")
    return (
        _merge_continuations(quote_states, col("opens"))
        .withColumn(
            "text", when(from_unquoted, col("text")).otherwise(without_line_end)
        )
        .withColumn("record_number", count_if(col("text") != "").over(line_window) - 1)
        .select("file_id", "record_number", "text")
    )


def _with_resolved_header(files: DataFrame, layout: FileLayout) -> DataFrame:
    header = split_fields("first_record", layout.separator)
    return resolve_header_columns(
        files.selectExpr("*", f"{header} AS header"), [layout]
    ).drop("header")


def _validate_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Cast and validate each data record independently, skipping files with an invalid header."""
    rows = records.filter("record_number > 0 AND size(problems) = 0").withColumn(
        "record", col("text")
    )
    for step in build_record_validation_steps(layout):
        rows = rows.withColumn("record", expr(step))
    return rows.selectExpr(
        "file_id",
        f"received_at AS {ARRIVAL_COLUMN}",
        "record_number",
        "nvl2(record.fault, text, NULL) AS record_text",
        # A generator blocks predicate pushdown, so downstream filters do not repeat the validation.
        "inline(array(record))",
    ).select(
        "file_id", ARRIVAL_COLUMN, "record_number", "record_text", "fault.*", "values.*"
    )


def _parse_ordered_records(
    lines: DataFrame, files: DataFrame, layout: FileLayout, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return file summaries with recomputed headers and counts, and the records joined to them."""
    file_lines = lines.join(files.select("file_id", "encoding", "unended"), "file_id")
    records = materialize(_assemble_records(file_lines, layout))
    counts = records.groupBy("file_id").agg(
        F.max("record_number").alias("records"),
        expr("bool_or(text = '') AS has_empty_line"),
    )
    records = records.filter("text != ''")
    headers = records.filter("record_number = 0").selectExpr(
        "file_id", "text AS first_record"
    )
    summaries = files.drop("records", "has_empty_line", "first_record")
    summaries = summaries.join(counts, "file_id", "left").join(
        headers, "file_id", "left"
    )
    resolved_files = materialize(_with_resolved_header(summaries, layout))
    return resolved_files, join_salted(records, resolved_files, ["file_id"])


@contextmanager
def scanned_files(
    files: DataFrame, layout: FileLayout, fallback: str
) -> Iterator[ScannedFiles]:
    """Parse files from :func:`discover_files`, all of which must target the layout's table."""
    spark = files.sparkSession
    enable_decoding(spark)
    with work_tables(spark) as materialize, cached(read_byte_lines(files)) as lines:
        block_summaries = _summarize_blocks(lines, files, layout, fallback)
        observation = Observation()
        resolved_blocks = _with_resolved_header(block_summaries, layout)
        blocks = materialize(
            resolved_blocks.observe(observation, bool_or("in_order").alias("in_order"))
        )

        summaries = blocks.filter("NOT in_order")
        records = lines.join(summaries, ["file_id", "block"]).selectExpr(
            "*",
            "place + shift AS record_number",
            f"{_strip_trailing_cr_sql(_decode_line_sql('bytes'))} AS text",
        )
        validated_records = _validate_records(records, layout)
        if observation.get["in_order"]:
            sequential_files = (
                blocks.filter("in_order")
                .select(block_summaries.columns)
                .dropDuplicates(["file_id"])
            )
            sequential_files, sequential_records = _parse_ordered_records(
                lines, materialize(sequential_files), layout, materialize
            )
            summaries = summaries.unionByName(sequential_files)
            validated_records = validated_records.union(
                _validate_records(sequential_records, layout)
            )

        yield ScannedFiles(layout, summaries, validated_records)
