"""Run the month-end close pipeline, from file ingestion to report export."""

from datetime import date

from pyspark.sql import DataFrame

from saldo.periods import Period
from saldo.plans.ingest import load_files
from saldo.plans.marts import backfill
from saldo.plans.reports import copy_report, refresh_reports
from saldo.plans.setup import create_tables
from saldo.sources.layouts import DETAIL_LAYOUTS
from saldo.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse, files: DataFrame, report_date: date, export_folder: str
) -> None:
    """Close the month before ``report_date``.

    Loads the new extracts and rates, builds both marts, overwrites the month's Form 101, exports
    the report and appends the export to the copy table. The first failure aborts the run with
    :class:`~saldo.plans.stages.StageFailed`, after which the call can be retried.
    """
    create_tables(warehouse)
    load_files(warehouse, files, DETAIL_LAYOUTS)
    ledger = warehouse.ledger()
    backfill(warehouse, ledger, Period.month_before(report_date))
    refresh_reports(warehouse, ledger, [report_date])
    copy_report(warehouse, export_folder)
