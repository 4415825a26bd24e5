"""Test the queries that decode delivered files against the pure-Python reference implementation."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from itertools import batched, pairwise

import pytest

from saldo.queries import loading, quality, reports, reports_sql, streams
from saldo.tables import (
    ACCOUNTS,
    CHART,
    DELIVERIES,
    DETAIL_TABLES,
    FORM_101_AMOUNTS,
    FORM_101_COPY,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
)
from tests import plain_loader
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    january_date,
    read_stored_rows,
    make_account_version,
    write_folder,
)

EXTRACT_TARGETS = [table.name for table in (CHART, SOURCE_BALANCES, POSTINGS, ACCOUNTS)]


@pytest.fixture
def files(data_dir):
    return read_stored_rows(data_dir, DELIVERIES)


@pytest.fixture
def verdicts(files):
    """Return each extract's file ID, target table and row count (None if it is rejected)."""
    extracts = [file for file in files if file["target_table"] in EXTRACT_TARGETS]
    return [
        (file["file_id"], file["target_table"], None if rows is None else len(rows))
        for file, rows in zip(extracts, map(plain_loader.accepted_rows, extracts))
    ]


def expected_rows_after_load(data_dir, files, table):
    existing = [tuple(row.values()) for row in read_stored_rows(data_dir, table)]
    return existing + plain_loader.loaded_rows(files, table)


def test_each_extract_is_loaded_or_rejected(spark, data_dir, verdicts):
    expected = [
        (file_id, target, count is not None, count)
        for file_id, target, count in verdicts
    ]
    assert {is_loaded for _, _, is_loaded, _ in expected} == {True, False}
    assert_same_rows(loading.ingest_extracts(spark, data_dir), expected)


def test_resumed_load_stores_and_audits_each_file_once(spark, data_dir, verdicts):
    expected = []
    for table in EXTRACT_TARGETS:
        row_counts = [count for _, target, count in verdicts if target == table]
        num_rejected = row_counts.count(None)
        total_rows = sum(filter(None, row_counts))
        expected.append(
            (
                table,
                len(row_counts) - num_rejected,
                num_rejected,
                total_rows,
                total_rows,
            )
        )
    assert_same_rows(loading.ingest_resume(spark, data_dir), expected)


def test_streaming_audit_matches_batch_load(spark, data_dir, verdicts):
    expected = [
        (file_id, target.upper(), count)
        for file_id, target, count in verdicts
        if count is not None
    ]
    assert_same_rows(streams.stream_extract_ingest(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, table",
    [
        (loading.load_posting_extracts, POSTINGS),
        (loading.load_account_extracts, ACCOUNTS),
        (loading.load_ledger_extracts, CHART),
        (loading.import_report_files, FORM_101_COPY),
    ],
)
def test_loading_into_an_empty_table(result, files, table):
    assert_same_rows(result, plain_loader.loaded_rows(files, table), tolerance=0)


@pytest.mark.parametrize(
    "query, table",
    [
        (loading.load_balance_extracts, SOURCE_BALANCES),
        (loading.load_exchange_rates, RATES),
    ],
)
def test_loading_appends_to_existing_rows(result, data_dir, files, table):
    assert_same_rows(
        result, expected_rows_after_load(data_dir, files, table), tolerance=0
    )


def test_month_close_report_includes_newly_loaded_rows(
    spark, data_dir, files, tmp_path
):
    rows_by_table = {
        table: expected_rows_after_load(data_dir, files, table)
        for table in DETAIL_TABLES
    }
    report_df = reports.month_close(spark, data_dir)
    assert_matches_sql(
        report_df,
        write_folder(tmp_path, rows_by_table),
        reports_sql.JANUARY_FORM_101_COPY,
    )


def test_february_close_in_new_warehouse_backfills_january(spark, odd_dir, tmp_path):
    files = read_stored_rows(odd_dir, DELIVERIES)
    rows_by_table = {
        table: expected_rows_after_load(odd_dir, files, table)
        for table in DETAIL_TABLES
    }
    report_df = reports.month_close(spark, odd_dir, date(2018, 3, 1))
    assert_matches_sql(
        report_df,
        write_folder(tmp_path, rows_by_table),
        reports_sql.FEBRUARY_FORM_101_COPY,
    )


def test_second_close_preserves_january_and_carries_its_balance_forward(
    spark, tmp_path
):
    header = "oper_date;credit_account_rk;debet_account_rk;debet_amount\n"
    late_extract = header + "2018-01-20;1;2;1000\n2018-02-09;1;2;7"
    rows_by_table = {
        ACCOUNTS: [make_account_version(1, january_date(1), number="30102")],
        SOURCE_BALANCES: [(january_date(1), 1, None, 10.0)],
        DELIVERIES: [
            make_delivery(1, POSTINGS, header + "2018-01-09;1;2;5"),
            make_delivery(2, POSTINGS, late_extract, received_at=datetime(2018, 2, 1)),
        ],
    }
    report_df = reports.second_month_close(spark, write_folder(tmp_path, rows_by_table))
    balances_df = report_df.selectExpr(
        "month(to_date)", "balance_in_total", "balance_out_total"
    )
    assert_same_rows(balances_df, [(1, 10.0, 15.0), (1, 10.0, 15.0), (2, 15.0, 22.0)])


def deduplicate_deliveries(files):
    """Return the earliest delivery per target table and content, in arrival order."""
    earliest_by_key = {}
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        earliest_by_key.setdefault((file["target_table"], file["content"]), file)
    return list(earliest_by_key.values())


@pytest.mark.parametrize("query", [loading.withdraw_loaded_files])
def test_withdrawing_duplicate_files_matches_deduplicated_load(result, files):
    stored_rows = result.collect()
    unique_files = deduplicate_deliveries(files)
    assert len(unique_files) < len(files)
    for table in (POSTINGS, SOURCE_BALANCES, ACCOUNTS, CHART):
        table_rows = [row for row in stored_rows if row.table_name == table.name]
        actual = [tuple(row[name] for name in table.columns) for row in table_rows]
        assert_same_rows(
            actual, plain_loader.loaded_rows(unique_files, table), tolerance=0
        )


@pytest.mark.parametrize("query", [loading.compact_posting_table])
def test_compaction_preserves_postings_and_writes_one_file_per_day(result, data_dir):
    rows = result.collect()
    source_rows = read_stored_rows(data_dir, POSTINGS)
    assert_same_rows(
        [row[:-2] for row in rows], [tuple(row.values()) for row in source_rows], 0
    )
    load_weeks_by_date = defaultdict(set)
    for row in rows:
        load_weeks_by_date[row.oper_date].add(row.loaded_at.isocalendar()[:2])
    assert all(
        row.files_before >= len(load_weeks_by_date[row.oper_date]) for row in rows
    )
    assert {row.files_after for row in rows} == {1}


@pytest.mark.parametrize("query", [reports.consolidate_report_files])
def test_consolidation_sums_latest_valid_version_of_each_file(result, files):
    latest_versions = {}
    for file in deduplicate_deliveries(files):
        if file["target_table"] == FORM_101_COPY.name:
            if (rows := plain_loader.accepted_rows(file)) is not None:
                latest_versions[file["file_name"]] = rows
    records_by_key = defaultdict(list)
    for file_name, rows in latest_versions.items():
        for row in rows:
            records_by_key[row[:2] + row[3:5]].append((file_name, row[5:]))

    def has_total_mismatch(amounts):
        amount_groups = batched((amount or 0 for amount in amounts), 3)
        return any(
            abs(total - (rub + val)) > 0.005 for rub, val, total in amount_groups
        )

    expected = []
    for key, records in records_by_key.items():
        file_names, amounts = zip(*records)
        non_null_amounts = (
            [value for value in column if value is not None] for column in zip(*amounts)
        )
        sums = (math.fsum(values) if values else None for values in non_null_amounts)
        expected.append(
            (
                *key,
                len(set(file_names)),
                len(file_names),
                sum(map(has_total_mismatch, amounts)),
                *sums,
            )
        )
    assert_same_rows(result, expected)


def test_charset_detection_preserves_account_types_and_names(spark, tmp_path):
    accounts_csv = (
        "data_actual_date;account_rk;char_type\n2018-01-01;1;А\n\n2018-01-01;2;П"
    )
    chart_csv = "ledger_name;characteristic\nКасса кредитных организаций;А"
    charsets = ["utf-8", "windows-1251", "koi8-r", "ibm866"]
    files = [
        make_delivery(10 * charset_index + table_index, table, text.encode(charset))
        for charset_index, charset in enumerate(charsets)
        for table_index, (table, text) in enumerate(
            {ACCOUNTS: accounts_csv, CHART: chart_csv}.items()
        )
    ]
    loaded_df = loading.load_guessed_charsets(
        spark, write_folder(tmp_path, {DELIVERIES: files})
    )
    records = [(0, 1, "А"), (0, 2, "П"), (1, 1, "Касса кредитных организаций")]
    expected = [
        (
            10 * charset_index + table_index,
            record_number,
            None if charset == "utf-8" else charset,
            text,
        )
        for charset_index, charset in enumerate(charsets)
        for table_index, record_number, text in records
    ]
    columns = (
        "file_id",
        "record_number",
        "guessed_charset",
        "nvl(char_type, ledger_name)",
    )
    assert_same_rows(loaded_df.selectExpr(*columns), expected)


def test_quarantine_lists_each_invalid_record(spark, data_dir, files):
    expected = [
        (file["file_id"], record_number, *error)
        for file in files
        if file["target_table"] == POSTINGS.name
        for record_number, (_, error) in enumerate(
            plain_loader.validate_records(file) or [], 1
        )
        if error
    ]
    assert expected
    assert_same_rows(loading.quarantine_posting_records(spark, data_dir), expected)


def test_detects_file_encodings(spark, data_dir, files):
    expected = []
    for file in files:
        encoding, text = plain_loader.decode(file["content"])
        cyrillic_count = sum(0x400 <= ord(character) <= 0x4FF for character in text)
        expected.append(
            (file["file_id"], encoding, len(file["content"]), len(text), cyrillic_count)
        )
    assert_same_rows(quality.detect_file_encodings(spark, data_dir), expected)


def test_reports_header_errors(spark, data_dir, files):
    expected = [
        (file["file_id"], *error, file["target_table"])
        for file in files
        if file["target_table"] in plain_loader.LAYOUTS
        for error in plain_loader.find_header_errors(file)
    ]
    assert_same_rows(quality.check_extract_headers(spark, data_dir), expected)


def infer_column_type(values):
    if not values:
        return "empty", False
    if not all(map(plain_loader.NUMBER_PATTERN.fullmatch, values)):
        return "string", False
    is_bigint = all(plain_loader.parse(value, "bigint") is not None for value in values)
    return "bigint" if is_bigint else "double", any(
        re.match("0[0-9]", value) for value in values
    )


def test_infers_column_types(spark, data_dir, files):
    expected = []
    for file in files:
        header, *records = plain_loader.read_records(file) or [[]]
        for index, name in enumerate(header):
            values = [
                value
                for record in records
                for value in record[index : index + 1]
                if value
            ]
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    name,
                    len(values),
                    *infer_column_type(values),
                )
            )
    assert_same_rows(quality.infer_extract_types(spark, data_dir), expected)


def get_max_amounts(rows):
    max_amounts = {}
    for row in rows:
        for measure, value in zip(FORM_101_AMOUNTS, row[5:]):
            if value is not None:
                key = (*row[:5], measure)
                max_amounts[key] = max(value, max_amounts.get(key, value))
    return max_amounts


def test_diffs_consecutive_report_versions(spark, data_dir, files):
    versions_by_name = defaultdict(list)
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        if file["target_table"] == FORM_101_COPY.name:
            rows = plain_loader.accepted_rows(file)
            if rows is not None:
                versions_by_name[file["file_name"]].append(
                    (file["file_id"], get_max_amounts(rows))
                )
    expected = [
        (new_id, old_id, *key, old.get(key), new.get(key))
        for versions in versions_by_name.values()
        for (old_id, old), (new_id, new) in pairwise(versions)
        for key in {*old, *new}
        if old.get(key) != new.get(key)
    ]
    assert expected
    assert_same_rows(
        quality.report_edit_differences(spark, data_dir), expected, tolerance=0
    )
