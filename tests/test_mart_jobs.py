"""Tests for reruns, restarts and failure handling in the mart and report jobs."""

import logging
from datetime import date

import pytest

from saldo.operators.balances import explode_daily_balances
from saldo.periods import Period
from saldo.plans import marts, reports
from saldo.plans.stages import StageFailed
from saldo.queries import analytics
from saldo.queries import marts as mart_queries
from saldo.queries import marts_sql, reports_sql
from saldo.queries.dates import FEBRUARY, JANUARY, MARCH, QUARTER, REPORT_DATES
from saldo.sources.ledger import Ledger
from saldo.tables import (
    ACCOUNTS,
    BALANCE_MART,
    FORM_101,
    FORM_101_COPY,
    SOURCE_BALANCES,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_failing_column,
    january_date,
    make_ledger,
    reopen_warehouse,
    make_account_version,
)

FIRST_DAYS = Period(january_date(1), january_date(4))
FIRST_DAYS_BALANCES_SQL = (
    f"{marts_sql.JANUARY_BALANCES} WHERE on_date <= DATE '{FIRST_DAYS.end}'"
)


@pytest.fixture
def ledger(spark, odd_dir):
    return Ledger.from_folder(spark, odd_dir)


def read_computed_balances(warehouse):
    return warehouse.read(BALANCE_MART).filter("on_date >= DATE '2018-01-01'")


def test_daily_runs_match_backfill_and_rerun_is_idempotent(warehouse, ledger, odd_dir):
    for day in FIRST_DAYS:
        marts.build_marts(warehouse, ledger, Period.day(day))
    assert_matches_sql(
        read_computed_balances(warehouse), odd_dir, FIRST_DAYS_BALANCES_SQL
    )
    marts.build_marts(warehouse, ledger, FIRST_DAYS)
    assert_matches_sql(
        read_computed_balances(warehouse), odd_dir, FIRST_DAYS_BALANCES_SQL
    )


def test_monthly_runs_match_full_quarter(warehouse, ledger, odd_dir):
    for month, report_date in zip((JANUARY, FEBRUARY, MARCH), REPORT_DATES):
        marts.build_marts(warehouse, ledger, month)
        reports.refresh_reports(warehouse, ledger, [report_date])
    assert_matches_sql(warehouse.read(FORM_101), odd_dir, reports_sql.QUARTER_FORM_101)


def test_daily_balance_rolls_forward_from_opening_day(spark, odd_dir):
    expected_sql = (
        f"{marts_sql.JANUARY_BALANCES} WHERE on_date = DATE '{january_date(15)}'"
    )
    assert_matches_sql(
        mart_queries.daily_balance(spark, odd_dir, january_date(15)),
        odd_dir,
        expected_sql,
    )


def test_february_balance_breakdown_matches_subset_of_quarter(spark, odd_dir):
    quarter_rows = analytics.balance_workings(spark, odd_dir, QUARTER).collect()
    expected = [row for row in quarter_rows if row.on_date in FEBRUARY]
    assert_same_rows(analytics.balance_workings(spark, odd_dir, FEBRUARY), expected)


def test_custom_opening_day_is_supported_and_earlier_days_are_rejected(
    spark, warehouse
):
    rows_by_table = {
        ACCOUNTS: [make_account_version(1, january_date(1))],
        SOURCE_BALANCES: [(january_date(3), 1, None, 5.0)],
    }
    ledger = Ledger(make_ledger(spark, rows_by_table).read, opening_day=january_date(3))
    with pytest.raises(ValueError, match="opening day"):
        marts.build_marts(warehouse, ledger, FIRST_DAYS)
    marts.build_marts(warehouse, ledger, Period.day(january_date(5)))
    assert_same_rows(
        warehouse.read(BALANCE_MART),
        [(january_date(day), 1, 5.0, 5.0) for day in (3, 4, 5)],
    )


def test_spans_explode_to_daily_balances(spark, data_dir):
    daily_df = explode_daily_balances(mart_queries.running_balance(spark, data_dir))
    assert_matches_sql(
        daily_df.select(BALANCE_MART.columns), data_dir, marts_sql.QUARTER_BALANCES
    )


def test_resume_backfill_does_not_rewrite_completed_files(warehouse, ledger, odd_dir):
    two_days = Period(january_date(1), january_date(2))
    assert marts.resume_backfill(warehouse, ledger, two_days) == two_days
    completed_files = set(warehouse.read(BALANCE_MART).inputFiles())

    reopened_warehouse = reopen_warehouse(warehouse)
    assert marts.resume_backfill(reopened_warehouse, ledger, FIRST_DAYS) == Period(
        january_date(3), january_date(4)
    )
    assert marts.resume_backfill(reopened_warehouse, ledger, FIRST_DAYS) is None
    assert completed_files < set(reopened_warehouse.read(BALANCE_MART).inputFiles())
    assert_matches_sql(
        read_computed_balances(reopened_warehouse), odd_dir, FIRST_DAYS_BALANCES_SQL
    )


@pytest.mark.parametrize("since", [date(2018, 2, 1), date(2030, 1, 1)])
def test_restate_leaves_up_to_date_marts_unchanged(warehouse, ledger, odd_dir, since):
    marts.build_marts(warehouse, ledger, FIRST_DAYS)
    rows = marts.restate(warehouse, ledger, FIRST_DAYS, since).collect()
    assert bool(rows) == (since.year == 2018)
    assert_same_rows([row[:4] for row in rows], [row[:2] + row[4:] for row in rows])
    assert_matches_sql(
        read_computed_balances(warehouse), odd_dir, FIRST_DAYS_BALANCES_SQL
    )


def test_day_without_accounts_counts_as_completed(spark, warehouse):
    ledger = make_ledger(spark, {ACCOUNTS: [make_account_version(1, january_date(3))]})
    marts.build_marts(warehouse, ledger, FIRST_DAYS)
    assert (
        marts.resume_backfill(reopen_warehouse(warehouse), ledger, FIRST_DAYS) is None
    )


def test_jobs_fail_when_previous_day_is_missing(warehouse, ledger):
    marts.store_opening_balances(warehouse, ledger)
    with pytest.raises(StageFailed, match="no 2018-01-02"):
        marts.build_marts(warehouse, ledger, Period.day(january_date(3)))
    with pytest.raises(StageFailed, match="no 2018-01-31"):
        reports.refresh_reports(warehouse, ledger, [date(2018, 2, 1)])


def test_backfill_warns_on_ambiguous_input(warehouse, ledger, caplog):
    with caplog.at_level(logging.WARNING, "saldo"):
        marts.backfill(warehouse, ledger, FIRST_DAYS)
    assert all(message in caplog.text for message in marts.AMBIGUITY_MESSAGES.values())


def test_failed_stage_aborts_backfill(warehouse, ledger):
    failing_ledger = ledger.with_postings(
        with_failing_column(ledger.postings, "credit_amount")
    )
    with pytest.raises(StageFailed) as exc_info:
        marts.backfill(warehouse, failing_ledger, FIRST_DAYS)
    assert exc_info.value.stage == "turnover"
    assert read_computed_balances(warehouse).isEmpty()


def test_import_is_skipped_after_failed_export(warehouse, tmp_path):
    (tmp_path / "edited.csv").write_text("chapter\nstale\n")
    with pytest.raises(StageFailed) as exc_info:
        reports.copy_report(warehouse, str(tmp_path))
    assert exc_info.value.stage == "export report"
    assert warehouse.read(FORM_101_COPY).isEmpty()
    assert reports.import_report(warehouse, str(tmp_path)) == 1
