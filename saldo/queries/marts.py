"""Queries that build the daily turnover and balance marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import arrived_before, is_in_dates
from saldo.operators import turnover
from saldo.operators.balances import compute_ledger_balance_spans
from saldo.operators.versions import collect_distinct_dates
from saldo.periods import ONE_DAY, OPENING_DAY, Period
from saldo.plans import marts
from saldo.queries.dates import JANUARY, QUARTER
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.tables import BALANCE_MART, TURNOVER_MART

CORRECTED_DAYS = Period(date(2018, 1, 9), date(2018, 1, 10))


def _read_balances(warehouse: Warehouse, period: Period) -> DataFrame:
    return warehouse.read(BALANCE_MART).filter(is_in_dates("on_date", period))


def opening_balance(
    spark: SparkSession, data_dir: str, day: date = OPENING_DAY
) -> DataFrame:
    """Seed the balance mart with the source opening balances and their rouble equivalents."""
    warehouse = Warehouse.scratch(spark)
    marts.store_opening_balances(warehouse, Ledger.from_folder(spark, data_dir, day))
    return warehouse.read(BALANCE_MART)


def daily_turnover(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 9)
) -> DataFrame:
    """Build the turnover mart for one day."""
    warehouse = Warehouse.scratch(spark)
    marts.refresh_turnover(
        warehouse, Ledger.from_folder(spark, data_dir), Period.day(day)
    )
    return warehouse.read(TURNOVER_MART)


def daily_balance(
    spark: SparkSession, data_dir: str, day: date = JANUARY.start
) -> DataFrame:
    """Return one day of the balance mart, rolled forward from the opening balances."""
    warehouse = Warehouse.scratch(spark)
    period = Period.day(day)
    marts.build_marts(warehouse, Ledger.from_folder(spark, data_dir), period)
    return _read_balances(warehouse, period)


def turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the turnover mart from the first posting date to the last."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    posting_dates = collect_distinct_dates(ledger.postings)
    if posting_dates:
        marts.refresh_turnover(
            warehouse, ledger, Period(posting_dates[0], posting_dates[-1])
        )
    return warehouse.read(TURNOVER_MART)


def mart_backfill(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Backfill both marts for the period and return the daily balances of all valid accounts."""
    warehouse = Warehouse.scratch(spark)
    marts.backfill(warehouse, Ledger.from_folder(spark, data_dir), period)
    return _read_balances(warehouse, period)


def mart_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUARTER,
    stop: date = date(2018, 2, 15),
) -> DataFrame:
    """Simulate an interrupted backfill, resume it and return the period's balances.

    The first run writes the turnover for ``stop`` but not that day's balances.
    """
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    first_day = ledger.books_through(period).start
    marts.store_opening_balances(warehouse, ledger)
    marts.refresh_turnover(warehouse, ledger, Period(first_day, stop))
    if stop > first_day:
        marts.refresh_balances(warehouse, ledger, Period(first_day, stop - ONE_DAY))

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    marts.resume_backfill(reopened_warehouse, ledger, period)
    return _read_balances(reopened_warehouse, period)


def replace_mart_days(
    spark: SparkSession, data_dir: str, days: Period = CORRECTED_DAYS
) -> DataFrame:
    """Build the full turnover mart, then recompute and overwrite the given days.

    The overwrite uses only the postings loaded before ``days.end``.
    """
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    marts.refresh_turnover(warehouse, ledger, collect_distinct_dates(ledger.postings))
    filtered_ledger = ledger.with_postings(
        ledger.postings.filter(arrived_before("loaded_at", days.end))
    )
    marts.refresh_turnover(warehouse, filtered_ledger, days)
    marts.refresh_turnover(warehouse, filtered_ledger, days)
    return warehouse.read(TURNOVER_MART)


def late_posting_restatement(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Close a period with the postings loaded by its end, then restate it for late arrivals."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    close_date = period.end + ONE_DAY
    on_time_postings = ledger.postings.filter(arrived_before("loaded_at", close_date))
    marts.build_marts(warehouse, ledger.with_postings(on_time_postings), period)
    return marts.restate(warehouse, ledger, period, since=close_date)


def running_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's balances over the period, one row per change rather than per day."""
    return compute_ledger_balance_spans(Ledger.from_folder(spark, data_dir), period)


def double_entry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover with debits and credits booked to their respective accounts."""
    return turnover.double_entry_turnover(Ledger.from_folder(spark, data_dir))


def interval_rate_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover at the rate valid on each day, so weekend rates don't default to 1."""
    return turnover.interval_rate_turnover(Ledger.from_folder(spark, data_dir))


def account_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover using the credit account's currency rather than the posting's."""
    return turnover.account_currency_turnover(Ledger.from_folder(spark, data_dir))
