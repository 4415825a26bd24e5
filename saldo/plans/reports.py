"""Write Form 101, export it to CSV and import the export into its copy table."""

from collections.abc import Iterable
from datetime import date

from saldo.operators.form101 import form_101, form_101_counted_once
from saldo.periods import Period
from saldo.plans.ingest import load_csv
from saldo.plans.stages import stage
from saldo.sources.csv_files import export_csv
from saldo.sources.layouts import REPORT_LAYOUT
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.tables import BALANCE_MART, FORM_101, TURNOVER_MART


@stage("Form 101")
def refresh_reports(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dates: Iterable[date],
    count_once: bool = False,
) -> None:
    """Rebuild the report for the month before each report date from the stored marts.

    Reports for other months are unchanged.
    """
    warehouse.create(FORM_101)
    months = sorted({Period.month_before(report_date) for report_date in report_dates})
    if not months:
        return
    required_days = {day for month in months for day in (month.eve, month.end)}
    missing_days = required_days - warehouse.stored_days(BALANCE_MART)
    if missing_days:
        raise ValueError(f"the balance mart has no {min(missing_days)}")
    build_report = form_101_counted_once if count_once else form_101
    balances_df = warehouse.read(BALANCE_MART)
    turnover_df = warehouse.read(TURNOVER_MART)
    report_df = build_report(
        ledger.accounts, ledger.chart, balances_df, turnover_df, months
    )
    warehouse.replace_days(FORM_101, report_df, [month.start for month in months])


@stage("export report")
def export_report(warehouse: Warehouse, folder: str) -> None:
    """Export the entire report table to CSV, overwriting any previous export."""
    export_csv(warehouse.read(FORM_101), folder)


def import_report(warehouse: Warehouse, path: str) -> int:
    """Atomically append a report export, which may have been edited, to the copy table."""
    return load_csv(warehouse, path, REPORT_LAYOUT)


def copy_report(warehouse: Warehouse, folder: str) -> int:
    """Export the report and import it. A failed export raises, so stale data is never imported."""
    export_report(warehouse, folder)
    return import_report(warehouse, folder)
