"""Tests for file ingestion. All files are synthetic, and many are intentionally malformed."""

from datetime import datetime

import pytest

from saldo.plans import ingest
from saldo.plans.accounts import merge_account_changes
from saldo.plans.setup import move_in
from saldo.plans.stages import StageFailed
from saldo.sources.file_scans import discover_files
from saldo.sources.layouts import (
    ACCOUNT_LAYOUT,
    ALL_LAYOUTS,
    BALANCE_LAYOUT,
    CHART_LAYOUT,
    POSTING_LAYOUT,
    RATE_LAYOUT,
    REPORT_LAYOUT,
)
from saldo.tables import (
    ACCOUNTS,
    BALANCE_MART,
    CHART,
    DELIVERIES,
    FILE_JOURNAL,
    FORM_101_COPY,
    LOAD_LOGS,
    POSTINGS,
    QUARANTINE,
    RATES,
    REJECTED_ACCOUNTS,
    SOURCE_BALANCES,
    STAGED_ACCOUNTS,
)
from tests.support import (
    assert_same_rows,
    make_delivery,
    with_failing_column,
    make_dataframe,
    january_date,
    reopen_warehouse,
    make_account_version,
)

CHARSETS = ["utf-8", "utf-8-sig", "utf-16", "windows-1251"]
BALANCES_CSV = "on_date;account_rk\n2018-01-01;1\n02.01.2018;2\n"
ACCOUNT_CSV = (
    "CHAR_TYPE;account_rk;Data_Actual_Date;currency_code\r\nП;1;01.01.2018;036\r\n"
)
ACCOUNT_ROW = make_account_version(1, january_date(1), char_type="П", code="036")


def load_deliveries(warehouse, *files, **options):
    ingest.load_files(
        warehouse,
        make_dataframe(warehouse.spark, DELIVERIES, files),
        ALL_LAYOUTS,
        **options,
    )


def test_journal_records_rejection_reason_per_file(warehouse):
    expected_reasons = {
        (SOURCE_BALANCES, "\n"): "header: no_header",
        (SOURCE_BALANCES, "on_date;ON_DATE;x"): (
            "header: missing account_rk, unknown x, repeated on_date"
        ),
        (SOURCE_BALANCES, BALANCES_CSV + "\n2018-01-03;3;"): "record 3: surplus_field",
        (
            SOURCE_BALANCES,
            BALANCES_CSV + "2018-01-03\n;",
        ): "record 3: missing account_rk",
        (
            SOURCE_BALANCES,
            BALANCES_CSV.replace("02.01", "30.02"),
        ): "record 2: malformed on_date",
        (
            ACCOUNTS,
            ACCOUNT_CSV.replace("036", "0366"),
        ): "record 1: too_long currency_code",
        (FORM_101_COPY, "chapter\n1".encode("utf-8-sig")): "encoding: utf-8-bom",
        (FORM_101_COPY, "chapter\n1\n\n"): "empty line",
        (FORM_101_COPY, "chapter,to_date\n1"): "record 1: missing_field",
    }
    load_deliveries(
        warehouse,
        *(
            make_delivery(file_id, *file)
            for file_id, file in enumerate(expected_reasons)
        ),
    )
    journal = warehouse.read(FILE_JOURNAL).orderBy("file_id").collect()
    assert [row.reason for row in journal] == list(expected_reasons.values())
    for table in (LOAD_LOGS, SOURCE_BALANCES, ACCOUNTS, FORM_101_COPY):
        assert warehouse.read(table).isEmpty()


def test_audit_ids_continue_from_last_id_without_gaps(spark, warehouse):
    move_in(
        warehouse,
        {LOAD_LOGS: make_dataframe(spark, LOAD_LOGS, [(40, None, None, None, None)])},
    )
    started_at = datetime.now()
    load_deliveries(
        warehouse,
        *(
            make_delivery(n, SOURCE_BALANCES, BALANCES_CSV * (1 + n % 2))
            for n in range(40)
        ),
    )
    audit_rows = ingest.read_file_audit(warehouse).collect()
    assert sorted(row.log_id for row in audit_rows) == list(range(41, 61))
    assert sorted(row.file_id for row in audit_rows) == list(range(0, 40, 2))
    assert {(row.table_name, row.row_count) for row in audit_rows} == {
        ("FT_BALANCE_F", 2)
    }
    assert all(
        started_at <= row.start_time < row.end_time <= datetime.now()
        for row in audit_rows
    )


def test_retry_after_failed_audit_write_does_not_duplicate_rows(warehouse, monkeypatch):
    files = [
        make_delivery(file_id, SOURCE_BALANCES, BALANCES_CSV) for file_id in (1, 2)
    ]
    load_deliveries(warehouse, files[0])
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="load files"):
        original_audit_rows = ingest.audit_rows
        patch.setattr(
            ingest,
            "audit_rows",
            lambda *args: with_failing_column(original_audit_rows(*args), "row_count"),
        )
        load_deliveries(warehouse, *files)
    assert warehouse.read(SOURCE_BALANCES).count() == 2

    reopened_warehouse = reopen_warehouse(warehouse)
    load_deliveries(reopened_warehouse, *files)
    totals_df = ingest.reconcile_loads(reopened_warehouse, [SOURCE_BALANCES, CHART])
    assert_same_rows(
        totals_df, [(SOURCE_BALANCES.name, 2, 0, 4, 4), (CHART.name, 0, 0, 0, 0)]
    )


def test_discovered_files_load_once_with_same_rows_in_every_encoding(
    spark, warehouse, tmp_path
):
    for charset in CHARSETS:
        (tmp_path / f"{charset}.csv").write_bytes(ACCOUNT_CSV.encode(charset))
    overlapping_globs = [
        (f"{tmp_path}/{pattern}", ACCOUNTS.name) for pattern in ("*.csv", "utf*")
    ]
    for _ in range(2):
        ingest.load_files(warehouse, discover_files(spark, overlapping_globs))
    assert_same_rows(warehouse.read(ACCOUNTS), [ACCOUNT_ROW] * len(CHARSETS))


def test_loads_file_with_custom_fallback_charset(warehouse):
    load_deliveries(
        warehouse,
        make_delivery(1, ACCOUNTS, ACCOUNT_CSV.encode("koi8-r")),
        fallback_charset="koi8-r",
    )
    assert_same_rows(warehouse.read(ACCOUNTS), [ACCOUNT_ROW])


def test_loads_very_long_quoted_field(warehouse):
    name = 'счёт "a";\r\n' * 50_000
    load_deliveries(
        warehouse,
        make_delivery(
            1, CHART, 'ledger_name;chapter\n"' + name.replace('"', '""') + '";А'
        ),
    )
    assert_same_rows(warehouse.read(CHART), [("А", None, name, None)])


def test_reprocessing_loads_valid_records_once_and_quarantines_invalid_ones(
    spark, warehouse
):
    header = "oper_date;credit_account_rk;debet_account_rk\n"
    rejected_file = make_delivery(
        5, POSTINGS, header + "2018-01-09;1;2\n\n2018-01-09;x;2\n"
    )
    accepted_file = make_delivery(6, POSTINGS, header + "2018-01-09;1;2\n")
    load_deliveries(warehouse, rejected_file, accepted_file)
    files_df = make_dataframe(spark, DELIVERIES, [rejected_file, accepted_file])
    for _ in range(2):
        ingest.load_valid_records_from_rejected(warehouse, files_df, POSTING_LAYOUT)
    valid_row = (january_date(9), 1, 2, None, None, None, datetime(2018, 1, 15))
    assert_same_rows(warehouse.read(POSTINGS), [valid_row, valid_row])
    assert_same_rows(
        warehouse.read(QUARANTINE),
        [(5, 2, "credit_account_rk", "malformed", "2018-01-09;x;2")],
    )
    audit_df = warehouse.read(LOAD_LOGS).select("log_id", "row_count")
    assert_same_rows(audit_df, [(1, 1), (2, 1)])


def test_reprocessing_rejected_file_without_invalid_records_is_idempotent(
    spark, warehouse, tmp_path
):
    (tmp_path / "report.csv").write_bytes("chapter\nА".encode("utf-8-sig"))
    files_df = discover_files(spark, [(str(tmp_path), FORM_101_COPY.name)])
    ingest.load_files(warehouse, files_df, [REPORT_LAYOUT])
    assert warehouse.read(FORM_101_COPY).isEmpty()
    for _ in range(2):
        ingest.load_valid_records_from_rejected(warehouse, files_df, REPORT_LAYOUT)
    assert_same_rows(warehouse.read(FORM_101_COPY).select("chapter"), [("А",)])


def test_file_is_not_reloaded_after_record_level_load(spark, warehouse):
    file = make_delivery(1, SOURCE_BALANCES, BALANCES_CSV)
    ingest.load_sound_records(
        warehouse, make_dataframe(spark, DELIVERIES, [file]), BALANCE_LAYOUT
    )
    load_deliveries(warehouse, file)
    assert warehouse.read(SOURCE_BALANCES).count() == 2


def test_bulk_load_detects_encoding_and_header_per_file(warehouse, tmp_path):
    (tmp_path / "a.csv").write_bytes("ledger_name\nКасса".encode())
    (tmp_path / "b [1]*.csv").write_bytes(
        "chapter;ledger_name\n;Касса".encode("windows-1251")
    )
    (tmp_path / "в%20.csv").write_bytes("LEDGER_NAME\r\nКасса\r\n".encode("utf-16"))
    ingest.load_csv(warehouse, str(tmp_path), CHART_LAYOUT)
    assert_same_rows(warehouse.read(CHART), [(None, None, "Касса", None)] * 3)


def test_mart_import_appends_rows_and_imported_days_can_be_replaced(
    spark, warehouse, tmp_path
):
    (tmp_path / "mart.csv").write_text("on_date,account_rk\n2018-01-01,1\n2018-01-02,1")
    for _ in range(2):
        assert ingest.import_table(warehouse, str(tmp_path), BALANCE_MART) == 2
    warehouse.replace_days(
        BALANCE_MART, make_dataframe(spark, BALANCE_MART, []), [january_date(2)]
    )
    assert_same_rows(
        warehouse.read(BALANCE_MART), [(january_date(1), 1, None, None)] * 2
    )


@pytest.mark.parametrize("charset", CHARSETS)
def test_bulk_load_maps_columns_by_name_and_writes_one_audit_row(
    warehouse, tmp_path, charset
):
    for part in "ab":
        (tmp_path / f"{part}.csv").write_bytes(
            (ACCOUNT_CSV + "А;2;2018-01-02").encode(charset)
        )
    assert ingest.load_csv(warehouse, str(tmp_path), ACCOUNT_LAYOUT) == 4
    assert_same_rows(
        warehouse.read(ACCOUNTS),
        [ACCOUNT_ROW, make_account_version(2, january_date(2), code=None)] * 2,
    )
    audit_df = warehouse.read(LOAD_LOGS).select("log_id", "table_name", "row_count")
    assert_same_rows(audit_df, [(1, "MD_ACCOUNT_D", 4)])


@pytest.mark.parametrize("charset", CHARSETS)
def test_bulk_load_without_string_columns(warehouse, tmp_path, charset):
    (tmp_path / "balances.csv").write_bytes(BALANCES_CSV.encode(charset))
    assert ingest.load_csv(warehouse, str(tmp_path), BALANCE_LAYOUT) == 2


def test_bulk_load_of_rates_ignores_unknown_and_duplicate_columns(warehouse, tmp_path):
    header = ",".join(["fault", *RATES.columns, "code_iso_num"])
    (tmp_path / "rates.csv").write_text(f"{header}\nx,2018-01-09,,11,5.5,036,999")
    ingest.load_csv(warehouse, str(tmp_path), RATE_LAYOUT)
    assert_same_rows(warehouse.read(RATES), [(january_date(9), None, 11, 5.5, "036")])


@pytest.mark.parametrize(
    "parts",
    [
        [""],
        ["on_date\n2018-01-01"],
        ["on_date;account_rk;note\n"],
        ["on_date;account_rk;ON_DATE\n"],
        [BALANCES_CSV, BALANCES_CSV + "2018-01-03;3;4"],
        [BALANCES_CSV, BALANCES_CSV + "2018-01-03"],
        [BALANCES_CSV, BALANCES_CSV + "2018-01-03;3.0"],
        [BALANCES_CSV, "account_rk;on_date\n2018-01-01;1"],
    ],
)
def test_single_validation_error_rejects_entire_bulk_load(warehouse, tmp_path, parts):
    for index, text in enumerate(parts):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(StageFailed):
        ingest.load_csv(warehouse, str(tmp_path), BALANCE_LAYOUT)
    assert (
        warehouse.read(SOURCE_BALANCES).isEmpty()
        and warehouse.read(LOAD_LOGS).isEmpty()
    )


def test_account_upsert_is_idempotent(spark, warehouse):
    existing_rows = [
        make_account_version(1, january_date(1)),
        make_account_version(1, january_date(1)),
        make_account_version(2, january_date(1)),
        make_account_version(2, january_date(1)),
    ]
    move_in(warehouse, {ACCOUNTS: make_dataframe(spark, ACCOUNTS, existing_rows)})
    invalid_row = (3, "2018-01-01", "soon", "1", "", "А", "", "810")
    staged_rows = [
        (1, "2018-01-01", "2018-01-05", "1", "", "А", "", "810"),
        (2, "01.01.2018", "", "+1", "", "П", "", "036"),
        invalid_row,
        (4, "2018-01-02", None, "1", None, "А", None, "810"),
    ]
    merged_rows = [
        ACCOUNT_ROW,
        make_account_version(1, january_date(2)),
        *existing_rows[2:],
    ]
    for outcomes in ("updated inserted kept kept", "updated updated kept kept"):
        result = merge_account_changes(
            warehouse, make_dataframe(spark, STAGED_ACCOUNTS, staged_rows)
        )
        expected = [
            (*row, outcome) for row, outcome in zip(merged_rows, outcomes.split())
        ]
        assert_same_rows(result, expected)
        assert_same_rows(
            warehouse.read(REJECTED_ACCOUNTS),
            [(*invalid_row, "data_actual_end_date", "malformed")],
        )
