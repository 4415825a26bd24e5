"""Data quality checks that run on source files without loading them into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
)

from saldo.functions.amounts import HALF_KOPECK, or_zero
from saldo.functions.values import DOUBLE_PATTERN, is_full_match, parse_value
from saldo.operators.skew import join_salted, add_running_totals
from saldo.session import materialize
from saldo.sources.deliveries import (
    get_accepted_rows,
    parse_headers,
    filter_files_by_layout,
    parse_files,
    record_fields_sql,
    with_header,
    with_records,
    with_text,
)
from saldo.sources.layouts import ALL_LAYOUTS, REPORT_LAYOUT
from saldo.tables import FORM_101, FORM_101_AMOUNTS, FORM_101_MEASURES


def detect_encodings(files: DataFrame) -> DataFrame:
    """Return each file's encoding and its byte, character and Cyrillic character counts."""
    cyrillic_text = regexp_replace("text", r"[^\x{400}-\x{4FF}]++", "")
    return with_text(files).select(
        "file_id",
        "encoding",
        length("content").cast("bigint").alias("byte_count"),
        length("text").cast("bigint").alias("char_count"),
        length(cyrillic_text).cast("bigint").alias("cyrillic_count"),
    )


def find_header_errors(files: DataFrame) -> DataFrame:
    """Report each file's ``missing``, ``unknown`` or ``repeated`` columns, or ``no_header``."""
    # Use inline_outer: with inline, Spark infers a filter that decodes each file many times.
    return (
        parse_headers(files, ALL_LAYOUTS)
        .select("file_id", inline_outer("problems"), "target_table")
        .filter(isnotnull("problem"))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from its values, without using a declared schema.

    ``loses_zeros`` flags numeric columns in which schema inference would drop a leading zero.
    """
    # Include the header as record 0, so that a column without values still produces a row.
    records_sql = f"concat(array(header), transform(records, record -> {record_fields_sql('record')}))"
    counts_df = (
        with_records(with_header(with_text(files)))
        .selectExpr("file_id", f"posexplode({records_sql}) AS (record, fields)")
        .selectExpr("file_id", "record", "posexplode(fields) AS (index, text)")
        .selectExpr(
            "file_id",
            "index",
            "if(record = 0, text, NULL) AS name",
            "if(record > 0 AND text != '', text, NULL) AS value",
        )
        .groupBy("file_id", "index", "name")
        .agg(
            count("value").alias("values"),
            count(expr(parse_value("value", "bigint"))).alias("integers"),
            count_if(expr(is_full_match("value", DOUBLE_PATTERN))).alias("numbers"),
            count_if(col("value").rlike(r"\A0[0-9]")).alias("padded"),
        )
    )
    value_count = F.sum("values")
    is_numeric = (value_count > 0) & (F.sum("numbers") == value_count)
    inferred_type = (
        when(value_count == 0, "empty")
        .when(F.sum("integers") == value_count, "bigint")
        .when(is_numeric, "double")
        .otherwise("string")
    )
    return (
        counts_df.groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            F.max("name").alias("column_name"),
            value_count.alias("value_count"),
            inferred_type.alias("inferred_type"),
            (is_numeric & (F.sum("padded") > 0)).alias("loses_zeros"),
        )
        .filter(isnotnull("column_name"))
    )


def _with_arrival_rank(files: DataFrame, *keys: str) -> DataFrame:
    """Add ``copy_number``: each file's row number in arrival order, partitioned by ``keys``."""
    return add_running_totals(
        files, keys, ["received_at", "file_id"], {"copy_number": lit(1)}
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file for the same table, along with the original's id.

    Files are compared by length and SHA-256 to avoid shuffling their contents.
    """
    dedup_keys = ["target_table", "byte_count", "digest"]
    fingerprints_df = materialize(
        files.select(
            "file_id",
            "received_at",
            "target_table",
            length("content").cast("bigint").alias("byte_count"),
            sha2("content", 256).alias("digest"),
        )
    )
    duplicates_df = (
        fingerprints_df.groupBy(*dedup_keys)
        .agg(
            F.min(struct("received_at", "file_id")).alias("first"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        _with_arrival_rank(
            join_salted(fingerprints_df, duplicates_df, dedup_keys), *dedup_keys
        )
        .filter("copy_number > 1")
        .select(
            "file_id",
            "target_table",
            col("first.file_id").alias("first_file_id"),
            col("copy_number").cast("int"),
            "byte_count",
        )
    )


def diff_report_versions(files: DataFrame) -> DataFrame:
    """Return the Form 101 amounts that differ between consecutive valid files of the same name."""
    key_columns = [name for name in FORM_101.columns if name not in FORM_101_AMOUNTS]
    parsed_df = materialize(parse_files(files, [REPORT_LAYOUT]))
    versions_df = _with_arrival_rank(
        parsed_df.filter(isnull("reason")).select(
            "file_id", "file_name", "received_at"
        ),
        "file_name",
    )
    # Pair n compares version n with version n - 1, so each version appears in up to two pairs.
    version_pairs_df = (
        versions_df.selectExpr(
            "file_name",
            "stack(2, copy_number, file_id, NULL, copy_number + 1, NULL, file_id) AS (n, new, old)",
        )
        .groupBy("file_name", "n")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .dropna()
        .select("new", "old", explode(array("new", "old")).alias("file_id"))
    )

    def get_version_value(amount: str, version: str):
        return expr(f"max({amount}) FILTER (WHERE file_id = {version})").alias(
            f"{version}_value"
        )

    measure_structs = (
        struct(
            lit(amount).alias("measure"),
            get_version_value(amount, "old"),
            get_version_value(amount, "new"),
        )
        for amount in FORM_101_AMOUNTS
    )
    return (
        get_accepted_rows(parsed_df, REPORT_LAYOUT)
        .join(version_pairs_df, "file_id")
        .groupBy("new", "old", *key_columns)
        .agg(array(*measure_structs).alias("figures"))
        .select(
            col("new").alias("file_id"),
            col("old").alias("previous_file_id"),
            *key_columns,
            inline("figures"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def consolidate_reports(files: DataFrame) -> DataFrame:
    """Sum the valid report files by period, ledger account and account type.

    Duplicate files are dropped, then only the latest file with each name is used.
    ``unbalanced_records`` counts the records in which any total differs from the sum of its rouble
    and foreign currency amounts.
    """
    reports_df = filter_files_by_layout(files, [REPORT_LAYOUT])
    parsed_df = materialize(parse_files(reports_df, [REPORT_LAYOUT]))
    latest_versions_df = (
        parsed_df.filter(isnull("reason"))
        .join(find_duplicate_files(reports_df), "file_id", "anti")
        .groupBy("file_name")
        .agg(F.max(struct("received_at", "file_id"))["file_id"].alias("file_id"))
    )
    discrepancies = (
        F.abs(
            or_zero(f"{measure}_total")
            - (or_zero(f"{measure}_rub") + or_zero(f"{measure}_val"))
        )
        for measure in FORM_101_MEASURES
    )
    return (
        get_accepted_rows(
            parsed_df.join(latest_versions_df, "file_id", "semi"), REPORT_LAYOUT
        )
        .groupBy("from_date", "to_date", "ledger_account", "characteristic")
        .agg(
            count_distinct("file_id").alias("file_count"),
            count("*").alias("record_count"),
            count_if(greatest(*discrepancies) > HALF_KOPECK).alias(
                "unbalanced_records"
            ),
            *(F.sum(amount).alias(amount) for amount in FORM_101_AMOUNTS),
        )
    )
