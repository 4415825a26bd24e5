"""Build the daily turnover and balance marts.

Each job overwrites whole days, so it is idempotent. A date range of any length is computed in a
single query plan.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saldo.functions.dates import arrived_before, is_in_dates
from saldo.operators.balances import (
    compute_balance_spans,
    explode_daily_balances,
    get_opening_balances,
)
from saldo.operators.turnover import TurnoverMethod, credit_side_turnover, entries
from saldo.operators.versions import collect_distinct_dates
from saldo.periods import Period
from saldo.plans.stages import stage
from saldo.quality.keys import find_ambiguous_keys
from saldo.session import materialize, run_concurrently, work_tables
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.tables import BALANCE_MART, TURNOVER_MART

log = logging.getLogger(__name__)

AMBIGUITY_MESSAGES = {
    "rate": "rates in use are given more than once",
    "opening": "accounts have several opening balances",
    "version": "accounts have overlapping versions",
}


@stage("opening balances")
def store_opening_balances(warehouse: Warehouse, ledger: Ledger) -> None:
    """Seed the balance mart with the source balances for the opening day."""
    warehouse.create(BALANCE_MART)
    warehouse.replace_days(
        BALANCE_MART, get_opening_balances(ledger), [ledger.opening_day]
    )
    warehouse.mark_days(BALANCE_MART, [ledger.opening_day])


@stage("turnover")
def refresh_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    days: Collection[date],
    method: TurnoverMethod = credit_side_turnover,
) -> None:
    """Recompute turnover for a period or any set of days, using only those days' postings."""
    warehouse.create(TURNOVER_MART)
    warehouse.replace_days(TURNOVER_MART, method(ledger.booked_on(days)), days)


@stage("balances")
def refresh_balances(
    warehouse: Warehouse, ledger: Ledger, period: Period, only: DataFrame | None = None
) -> None:
    """Roll the previous day's stored balances forward through a period using the turnover mart.

    If ``only`` is given, only its ``account_rk`` values are recomputed; other rows are unchanged.
    """
    if period.eve not in warehouse.stored_days(BALANCE_MART):
        raise ValueError(f"the balance mart has no {period.eve} to go on from")
    existing_df = warehouse.read(BALANCE_MART)
    turnover_df = warehouse.read(TURNOVER_MART)
    input_dfs = [
        ledger.accounts,
        existing_df.filter(col("on_date") == period.eve),
        turnover_df,
    ]
    if only is not None:
        input_dfs = [df.join(only, "account_rk", "semi") for df in input_dfs]
    balances_df = explode_daily_balances(
        compute_balance_spans(*input_dfs, period)
    ).select(BALANCE_MART.columns)
    if only is not None:
        unchanged_df = existing_df.filter(is_in_dates("on_date", period)).join(
            only, "account_rk", "anti"
        )
        balances_df = balances_df.unionByName(unchanged_df)
    warehouse.replace_days(BALANCE_MART, balances_df, period)
    warehouse.mark_days(BALANCE_MART, period)


@stage("key check")
def check_keys(ledger: Ledger, period: Period, strict: bool = False) -> None:
    """Log warnings for ambiguous keys in the input, or raise ``ValueError`` if ``strict``."""
    ambiguous_df = find_ambiguous_keys(ledger.booked_on(period), period)
    counts = dict(ambiguous_df.groupBy("kind").count().collect())
    findings = [
        f"{counts[kind]} {text}"
        for kind, text in AMBIGUITY_MESSAGES.items()
        if kind in counts
    ]
    if findings and strict:
        raise ValueError("; ".join(findings))
    for finding in findings:
        log.warning("%s; the greatest value counts", finding)


def build_marts(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    method: TurnoverMethod = credit_side_turnover,
) -> None:
    """Build the turnover and balance marts for a period.

    Starts from the stored balances for the day before the period. An empty mart is built from the
    ledger's opening day, and a gap between the stored days and the period raises an error.
    """
    warehouse.create(TURNOVER_MART, BALANCE_MART)
    full_period = ledger.books_through(period)
    if period != full_period and not warehouse.stored_days(BALANCE_MART):
        period = full_period
    jobs = [partial(refresh_turnover, warehouse, ledger, period, method)]
    if period == full_period:
        jobs.append(partial(store_opening_balances, warehouse, ledger))
    run_concurrently(warehouse.spark, *jobs)
    refresh_balances(warehouse, ledger, period)


def backfill(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    method: TurnoverMethod = credit_side_turnover,
) -> None:
    """Run :func:`build_marts` and log warnings for ambiguous keys in the input."""
    run_concurrently(
        warehouse.spark,
        partial(build_marts, warehouse, ledger, period, method),
        partial(check_keys, ledger, period),
    )


def resume_backfill(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    method: TurnoverMethod = credit_side_turnover,
) -> Period | None:
    """Resume an interrupted backfill. Return the period processed, or None if already complete.

    A day is complete once its balances are stored, since they are written after its turnover.
    """
    completed_days = warehouse.stored_days(BALANCE_MART)
    first_missing_day = next((day for day in period if day not in completed_days), None)
    if first_missing_day is None:
        return None
    remaining_period = Period(first_missing_day, period.end)
    build_marts(warehouse, ledger, remaining_period, method)
    return remaining_period


def _read_balances_since(
    warehouse: Warehouse, start_dates_df: DataFrame, period: Period
) -> DataFrame:
    """Read the given accounts' balances within a period, from each account's ``first_day`` on."""
    return (
        warehouse.read(BALANCE_MART)
        .filter(is_in_dates("on_date", period))
        .join(start_dates_df, "account_rk")
        .filter("on_date >= first_day")
        .select(BALANCE_MART.columns)
    )


def restate(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    since: date,
    method: TurnoverMethod = credit_side_turnover,
) -> DataFrame:
    """Restate an already built period with late postings that arrived on or after ``since``.

    Recomputes turnover for the days with late-arriving postings, and the affected accounts'
    balances from the earliest such day to the end of the period. Returns the old and new balances
    of each credited account, starting on the date of its first late posting.
    """
    late_postings_df = ledger.booked_on(period).postings.filter(
        ~arrived_before("loaded_at", since)
    )
    days = collect_distinct_dates(late_postings_df)
    affected_period = Period(min(days, default=period.end), period.end)
    old_column_map = {
        name: f"old_{name}" for name in ("balance_out", "balance_out_rub")
    }
    with work_tables(warehouse.spark) as materializer:
        start_dates_df = materializer(
            late_postings_df.groupBy(col("credit_account_rk").alias("account_rk")).agg(
                F.min("oper_date").alias("first_day")
            )
        )
        old_balances_df = materializer(
            _read_balances_since(
                warehouse, start_dates_df, affected_period
            ).withColumnsRenamed(old_column_map)
        )
        if days:
            refresh_turnover(warehouse, ledger, days, method)
            affected_accounts_df = materializer(
                entries(late_postings_df).select("account_rk").distinct()
            )
            refresh_balances(
                warehouse, ledger, affected_period, only=affected_accounts_df
            )
        new_balances_df = _read_balances_since(
            warehouse, start_dates_df, affected_period
        )
        return materialize(
            old_balances_df.join(new_balances_df, ["on_date", "account_rk"])
        )
