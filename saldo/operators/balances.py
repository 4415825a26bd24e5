"""Daily account balances for any date range, computed in a single query plan.

Balances follow a recurrence. On each day an account is valid, an asset's balance is the previous
day's plus debit minus credit, a liability's is the previous day's minus debit plus credit, and any
other type has a null balance. Missing or null terms count as 0, so a balance resets to 0 after a
gap or a day with a null balance. The rouble balance is rolled forward separately and never revalued.

Only days with events are shuffled and aggregated. The days in between are forward-filled
afterwards, and only by callers that need a row for every day.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from saldo.functions.accounts import balance_sign
from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.functions.dates import explode_date_range, is_in_dates
from saldo.operators.rates import with_rate
from saldo.operators.turnover import credit_side_turnover
from saldo.operators.versions import build_timeline
from saldo.periods import Period
from saldo.sources.ledger import Ledger

# Column suffixes for amounts in their original currency and in roubles.
UNIT_SUFFIXES = ("", "_rub")


def get_opening_balances(ledger: Ledger) -> DataFrame:
    """Set every source balance's date to the opening day and add its rouble equivalent."""
    opening_df = ledger.source_balances.withColumn("on_date", lit(ledger.opening_day))
    return with_rate(opening_df, ledger.rates, "on_date").select(
        "on_date",
        "account_rk",
        "balance_out",
        convert_to_roubles("balance_out").alias("balance_out_rub"),
    )


def net_debit(suffix: str) -> Column:
    """Return debit minus credit for a turnover row, treating nulls as 0."""
    return or_zero(f"debet_amount{suffix}") - or_zero(f"credit_amount{suffix}")


def carries_over(span: Column, day: Column) -> Column:
    """Check whether a span's balance carries forward to ``day``.

    The span must end on the previous day and have an asset or liability account type.
    """
    is_adjacent = datediff(day, span["to_date"]) == 1
    return is_adjacent & balance_sign(span["char_type"]).isNotNull()


def _build_balance_events(
    spans: DataFrame, opening_balances: DataFrame, turnover: DataFrame, period: Period
):
    """Union the events that can change a balance: span starts, opening amounts and turnover."""
    span_start_events = spans.select(
        "account_rk",
        "from_date",
        struct(*spans.drop("account_rk", "from_date").columns).alias("span"),
    )
    opening_events = opening_balances.groupBy("account_rk").agg(
        lit(period.start).alias("from_date"),
        *(
            F.max(f"balance_out{suffix}").alias(f"opening{suffix}")
            for suffix in UNIT_SUFFIXES
        ),
    )
    turnover_events = turnover.filter(is_in_dates("on_date", period)).select(
        "account_rk",
        col("on_date").alias("from_date"),
        *(net_debit(suffix).alias(f"net{suffix}") for suffix in UNIT_SUFFIXES),
    )
    return (
        span_start_events.unionByName(opening_events, allowMissingColumns=True)
        .unionByName(turnover_events, allowMissingColumns=True)
        .withColumn("is_amount", isnull("span"))
    )


def compute_balance_spans(
    accounts: DataFrame,
    opening_balances: DataFrame,
    turnover: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute each account's balances over ``period`` as date spans with a constant balance.

    ``opening_balances`` holds the balances for the day before the period; if an account has
    several, the maximum is used. Overlapping versions resolve to the maximum account type. The
    result has ``account_rk``, ``from_date``, ``to_date``, ``balance_out``, ``balance_out_rub``,
    ``char_type`` and any additional account ``attributes``.

    Each window partition holds one account's events, so its size is bounded by days times
    currencies.
    """
    attributes = ["char_type", *attributes]
    spans = build_timeline(accounts, "account_rk", period, attributes)
    event_date = col("from_date")

    account_window = Window.partitionBy("account_rk").orderBy("from_date", "is_amount")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    is_reset = ~col("is_amount") & ~carries_over(col("prior"), event_date)
    events = (
        _build_balance_events(spans, opening_balances, turnover, period)
        .withColumn("prior", last("span", ignorenulls=True).over(preceding_window))
        .withColumns(
            {"span": coalesce("span", "prior"), "restart": when(is_reset, event_date)}
        )
        .filter("from_date <= span.to_date")
        .withColumn(
            "run",
            F.max("restart").over(
                account_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    run_window = Window.partitionBy("account_rk", "run").orderBy(
        "from_date", "is_amount"
    )
    cumulative_window = run_window.rowsBetween(Window.unboundedPreceding, 0)
    sign = balance_sign(col("span.char_type"))

    def compute_running_balance(suffix: str) -> Column:
        delta = or_zero(f"opening{suffix}") + sign * or_zero(f"net{suffix}")
        return when(sign.isNotNull(), F.sum(delta).over(cumulative_window)).alias(
            f"balance_out{suffix}"
        )

    # Keep only the last event per day: earlier ones get to_date < from_date and are filtered out.
    return events.select(
        "account_rk",
        "from_date",
        least(date_sub(lead(event_date).over(run_window), 1), "span.to_date").alias(
            "to_date"
        ),
        *map(compute_running_balance, UNIT_SUFFIXES),
        *(f"span.{name}" for name in attributes),
    ).filter("from_date <= to_date")


def compute_ledger_balance_spans(
    ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`compute_balance_spans` on detail data, rolling forward from the opening day."""
    opening_balances = get_opening_balances(ledger)
    full_period = ledger.books_through(period)
    spans = compute_balance_spans(
        ledger.accounts,
        opening_balances,
        credit_side_turnover(ledger),
        full_period,
        attributes,
    )
    return spans.filter(col("to_date") >= period.start).withColumn(
        "from_date", greatest("from_date", lit(period.start))
    )


def compute_balances_before(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the balance mart rows for the day before ``period`` directly from detail data."""
    if period.eve == ledger.opening_day:
        return get_opening_balances(ledger)
    spans = compute_ledger_balance_spans(ledger, Period.day(period.eve))
    return explode_daily_balances(spans).drop("char_type")


def explode_daily_balances(spans: DataFrame) -> DataFrame:
    """Explode balance spans into one row per account and day."""
    return spans.select(explode_date_range(), "*").drop("from_date", "to_date")


def get_balances_on(spans: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the :func:`explode_daily_balances` rows for ``days`` without generating the rest."""
    requested_dates = explode(array(*map(lit, sorted(set(days))))).alias("on_date")
    return (
        spans.select(requested_dates, "*")
        .filter("from_date <= on_date AND on_date <= to_date")
        .drop("from_date", "to_date")
    )
