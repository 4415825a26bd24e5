"""Queries for Form 101 reporting and the month-end close."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saldo.functions.dates import arrived_before, is_late
from saldo.operators.balances import (
    compute_balances_before,
    get_balances_on,
    compute_ledger_balance_spans,
)
from saldo.operators.form101 import summarize_accounts, form_101_counted_once
from saldo.operators.turnover import credit_side_turnover
from saldo.operators.versions import collect_distinct_dates
from saldo.periods import Period
from saldo.plans.ingest import import_table
from saldo.plans.marts import build_marts, refresh_turnover
from saldo.plans.month_close import close_month
from saldo.plans.reports import copy_report, refresh_reports
from saldo.quality.files import consolidate_reports
from saldo.queries.dates import JANUARY, JANUARY_REPORT_DATE, REPORT_DATES
from saldo.queries.loading import create_seeded_warehouse
from saldo.session import new_scratch_path
from saldo.sources.csv_files import export_csv
from saldo.sources.deliveries import read_deliveries
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    BALANCE_MART,
    DETAIL_TABLES,
    FORM_101,
    FORM_101_COPY,
    TURNOVER_MART,
)


def _build_marts_and_reports(
    warehouse: Warehouse, ledger: Ledger, report_dates: Sequence[date]
) -> None:
    build_marts(
        warehouse, ledger, ledger.books_through(Period.month_before(max(report_dates)))
    )
    refresh_reports(warehouse, ledger, report_dates)


def _compute_marts(ledger: Ledger, month: Period) -> tuple[DataFrame, DataFrame]:
    """Compute the balances and turnover for a monthly report without writing the marts."""
    closing_balances = get_balances_on(
        compute_ledger_balance_spans(ledger, month), [month.end]
    )
    balances = compute_balances_before(ledger, month).union(
        closing_balances.select(BALANCE_MART.columns)
    )
    return balances, credit_side_turnover(ledger)


def f101_quarter(
    spark: SparkSession, data_dir: str, report_dates: Sequence[date] = REPORT_DATES
) -> DataFrame:
    """Build the marts, then write Form 101 for the month before each report date in one run."""
    warehouse = Warehouse.scratch(spark)
    _build_marts_and_reports(
        warehouse, Ledger.from_folder(spark, data_dir), report_dates
    )
    return warehouse.read(FORM_101)


def f101_report(
    spark: SparkSession, data_dir: str, report_date: date = JANUARY_REPORT_DATE
) -> DataFrame:
    """Build the marts, then write Form 101 as filed for the month before ``report_date``."""
    return f101_quarter(spark, data_dir, [report_date])


def f101_export_import(
    spark: SparkSession, data_dir: str, report_date: date = JANUARY_REPORT_DATE
) -> DataFrame:
    """Round-trip the stored Form 101 through CSV and return the imported copy table."""
    warehouse = Warehouse.scratch(spark)
    _build_marts_and_reports(
        warehouse, Ledger.from_folder(spark, data_dir), [report_date]
    )
    copy_report(warehouse, new_scratch_path(spark, "export"))
    return warehouse.read(FORM_101_COPY)


def replace_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report January and February from on-time postings, then restate January from all postings."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    on_time_ledger = ledger.with_postings(ledger.postings.filter(~is_late()))
    _build_marts_and_reports(warehouse, on_time_ledger, REPORT_DATES[:2])
    _build_marts_and_reports(warehouse, ledger, [JANUARY_REPORT_DATE])
    refresh_reports(warehouse, ledger, [JANUARY_REPORT_DATE])
    return warehouse.read(FORM_101)


def month_close(
    spark: SparkSession, data_dir: str, report_date: date = JANUARY_REPORT_DATE
) -> DataFrame:
    """Close the month from the detail tables and delivered files, and return the Form 101 copy."""
    warehouse = create_seeded_warehouse(spark, data_dir, DETAIL_TABLES)
    files = read_deliveries(spark, data_dir)
    close_month(warehouse, files, report_date, new_scratch_path(spark, "export"))
    return warehouse.read(FORM_101_COPY)


def second_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close January, then February, and return the Form 101 copy.

    The January close uses only the files received before its report date.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, DETAIL_TABLES)
    files = read_deliveries(spark, data_dir)
    export_folder = new_scratch_path(spark, "export")
    jan_report_date, feb_report_date = REPORT_DATES[:2]
    close_month(
        warehouse,
        files.filter(arrived_before("received_at", jan_report_date)),
        jan_report_date,
        export_folder,
    )
    close_month(warehouse, files, feb_report_date, export_folder)
    return warehouse.read(FORM_101_COPY)


def restore_marts_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both marts and Form 101 to another warehouse via CSV and return their union."""
    source = Warehouse.scratch(spark)
    target = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    tables = (TURNOVER_MART, BALANCE_MART, FORM_101)
    _build_marts_and_reports(source, ledger, [JANUARY_REPORT_DATE])
    refresh_turnover(
        source, ledger, set(collect_distinct_dates(ledger.postings)) - set(JANUARY)
    )
    for table in tables:
        export_folder = new_scratch_path(spark, "export")
        export_csv(source.read(table), export_folder)
        import_table(target, export_folder, table)
    restored = (
        target.read(table).withColumn("table_name", lit(table.name)) for table in tables
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), restored
    )
    return combined.select(
        "table_name", *TURNOVER_MART.columns, "balance_out", *FORM_101.columns
    )


def consolidate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest version of each delivered Form 101 file into one report per period."""
    return consolidate_reports(read_deliveries(spark, data_dir))


def f101_report_counted_once(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Compute Form 101 without double-counting accounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    balances, turnover = _compute_marts(ledger, month)
    return form_101_counted_once(
        ledger.accounts, ledger.chart, balances, turnover, [month]
    )


def account_period_summary(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Return the opening balance, turnover and closing balance of each account in Form 101."""
    ledger = Ledger.from_folder(spark, data_dir)
    return summarize_accounts(
        ledger.accounts, *_compute_marts(ledger, month), [month]
    ).select(
        "account_rk",
        "balance_in",
        "turnover_rows",
        "turn_deb",
        "turn_cre",
        "balance_out",
    )
