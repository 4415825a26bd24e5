"""Check marts and reports against hand-calculated results for a synthetic eight-account ledger."""

from datetime import date

import pytest

from saldo.operators.turnover import account_currency_turnover
from saldo.periods import Period
from saldo.plans.marts import build_marts
from saldo.plans.reports import export_report, import_report, refresh_reports
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    ACCOUNTS,
    BALANCE_MART,
    CHART,
    FORM_101,
    FORM_101_COPY,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    TURNOVER_MART,
)
from tests.support import assert_same_rows, january_date, make_ledger, make_posting

NEW_YEARS_EVE = date(2017, 12, 31)

INPUT_ROWS_BY_TABLE = {
    ACCOUNTS: [
        (january_date(1), january_date(31), 1, "30102810000000000001", "А", 34, "810"),
        (january_date(1), january_date(31), 2, "30102840000000000002", "А", 35, "840"),
        (january_date(1), None, 3, "40702643000000000003", "П", 34, "643"),
        (january_date(1), january_date(10), 4, "40817810000000000004", "П", 34, "810"),
        (january_date(20), january_date(31), 4, "40817810000000000004", "П", 34, "810"),
        (january_date(1), january_date(31), 5, "20202810000000000005", "X", 34, "810"),
        (january_date(1), january_date(31), 6, "47423000000000000006", "А", None, None),
        (date(2017, 1, 1), NEW_YEARS_EVE, 7, "30102810000000000007", "А", 34, "810"),
        (january_date(15), january_date(31), 8, "45201810000000000008", "А", 34, "810"),
    ],
    SOURCE_BALANCES: [
        (NEW_YEARS_EVE, 1, 34, 1000.0),
        (NEW_YEARS_EVE, 2, 35, 10.0),
        (NEW_YEARS_EVE, 3, 34, 500.0),
        (NEW_YEARS_EVE, 4, 34, 70.0),
        (NEW_YEARS_EVE, 5, 34, 9.0),
        (date(2017, 12, 30), 6, None, 40.0),
        (NEW_YEARS_EVE, 7, 34, 3.0),
        (NEW_YEARS_EVE, 8, 34, 25.0),
    ],
    RATES: [
        (NEW_YEARS_EVE, january_date(8), 35, 50.0, "840"),
        (january_date(9), january_date(31), 35, 60.0, "840"),
    ],
    POSTINGS: [
        make_posting(january_date(9), 1, 3, 100.0, 30.0),
        make_posting(january_date(9), 1, 3, 20.0, 5.0),
        make_posting(january_date(10), 1, 3, 10.0, None),
        make_posting(january_date(9), 2, 1, 2.0, 5.0),
        make_posting(january_date(10), 2, 1, 1.0, 3.0),
        make_posting(january_date(9), 3, 1, 200.0, 50.0),
        make_posting(january_date(15), 4, 1, 8.0, 0.0),
        make_posting(january_date(25), 4, 1, 6.0, 1.0),
        make_posting(january_date(9), 99, 1, 7.0, 7.0),
        make_posting(date(2018, 2, 1), 1, 3, 999.0, 0.0),
    ],
    CHART: [("А", None, None, None), (" 40702 ", "40702", None, None)],
}


def make_report_line(chapter, ledger_account, characteristic, amounts):
    parsed_amounts = (
        None if amount == "-" else float(amount) for amount in amounts.split()
    )
    return (
        january_date(1),
        january_date(31),
        chapter,
        ledger_account,
        characteristic,
        *parsed_amounts,
    )


DEDUPLICATED_REPORT_LINES = [
    make_report_line("", "20202", "X", "9 0 9  - 0 -  - 0 -  - 0 -"),
    make_report_line("40702", "40702", "П", "500 0 500  50 0 50  200 0 200  650 0 650"),
    make_report_line("", "45201", "А", "25 0 25  - 0 -  - 0 -  0 0 0"),
    make_report_line("", "47423", "А", "0 0 40  0 0 -  0 0 -  0 0 40"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return make_ledger(spark, INPUT_ROWS_BY_TABLE)


@pytest.fixture(scope="module")
def built(spark, ledger):
    warehouse = Warehouse.scratch(spark)
    build_marts(
        warehouse,
        ledger,
        Period(january_date(1), january_date(31)),
        account_currency_turnover,
    )
    return warehouse


def test_turnover(built):
    expected = [
        (january_date(9), 1, 120.0, 120.0, 35.0, 35.0),
        (january_date(10), 1, 10.0, 10.0, None, None),
        (january_date(9), 2, 2.0, 120.0, 5.0, 300.0),
        (
            january_date(10),
            2,
            1.0,
            1.0,
            3.0,
            3.0,
        ),  # No exchange rate starts on this date
        (january_date(9), 3, 200.0, 200.0, 50.0, 50.0),
        (january_date(15), 4, 8.0, 8.0, 0.0, 0.0),
        (january_date(25), 4, 6.0, 6.0, 1.0, 1.0),
        (january_date(9), 99, 7.0, 7.0, 7.0, 7.0),  # Account is missing from ACCOUNTS
    ]
    assert_same_rows(built.read(TURNOVER_MART), expected)


def test_balances(built):
    rows = set(map(tuple, built.read(BALANCE_MART).collect()))
    assert len(rows) == 202
    assert rows >= {
        (NEW_YEARS_EVE, 2, 10.0, 500.0),
        (NEW_YEARS_EVE, 6, 40.0, 40.0),  # The source balance date is ignored
        (january_date(9), 1, 915.0, 915.0),
        (
            january_date(9),
            2,
            13.0,
            680.0,
        ),  # Rouble balance accumulates separately (not 13 * 60)
        (january_date(10), 4, 70.0, 70.0),
        (
            january_date(20),
            4,
            0.0,
            0.0,
        ),  # Balance resets after a gap between account versions
        (january_date(31), 1, 905.0, 905.0),
        (january_date(31), 2, 15.0, 682.0),
        (january_date(31), 3, 650.0, 650.0),
        (january_date(31), 4, 5.0, 5.0),
        (january_date(31), 5, None, None),
        (january_date(31), 6, 40.0, 40.0),
        (
            january_date(31),
            8,
            0.0,
            0.0,
        ),  # Opened mid-month, so the opening balance is not carried forward
    }


def test_default_report_overcounts_amounts(built, ledger):
    refresh_reports(built, ledger, [date(2018, 2, 1)])
    overcounted_lines = [
        make_report_line(
            "", "30102", "А", "2000 1000 3000  35 303 338  130 121 251  1810 1364 3174"
        ),
        make_report_line("", "40817", "П", "280 0 280  2 0 2  28 0 28  20 0 20"),
    ]
    assert_same_rows(
        built.read(FORM_101), DEDUPLICATED_REPORT_LINES + overcounted_lines
    )


def test_count_once_report_deduplicates_amounts(built, ledger):
    refresh_reports(built, ledger, [date(2018, 2, 28)], count_once=True)
    corrected_lines = [
        make_report_line(
            "", "30102", "А", "1000 500 1500  35 303 338  130 121 251  905 682 1587"
        ),
        make_report_line("", "40817", "П", "70 0 70  1 0 1  14 0 14  5 0 5"),
    ]
    assert_same_rows(built.read(FORM_101), DEDUPLICATED_REPORT_LINES + corrected_lines)


def test_import_reflects_edits_to_exported_csv(built, ledger, tmp_path):
    refresh_reports(built, ledger, [date(2018, 2, 1)])
    export_report(built, str(tmp_path))
    for csv_path in tmp_path.glob("*.csv"):
        csv_path.write_bytes(csv_path.read_bytes().replace(b"3174.0", b"3175.5"))
    assert import_report(built, str(tmp_path)) == 6
    edited_row = built.read(FORM_101_COPY).filter("ledger_account = '30102'").first()
    assert (edited_row.chapter, edited_row.balance_out_total) == (None, 3175.5)
