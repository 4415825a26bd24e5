"""Daily account turnover, in posting currency and in roubles.

Each method aggregates postings map-side before its only large shuffle, so a hot account shuffles
just one row per task and day. Sums ignore nulls and are null if every input is null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from saldo.functions.amounts import convert_to_roubles
from saldo.operators.rates import attach_rates, get_effective_rates, with_rate
from saldo.operators.versions import join_as_of, collect_distinct_dates, build_timeline
from saldo.sources.ledger import Ledger
from saldo.tables import TURNOVER_MART

# Maps each side of a posting to its opposite. Money moves from debit to credit.
OPPOSITE_SIDES = {"credit": "debet", "debet": "credit"}


def entries(postings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each posting into a credit row and a debit row.

    Each row has ``passthrough_cols``, ``side``, ``account_rk``, ``counterparty_rk`` and ``amount``.
    """
    entry_structs = (
        struct(
            lit(side).alias("side"),
            col(f"{side}_account_rk").alias("account_rk"),
            col(f"{opposite_side}_account_rk").alias("counterparty_rk"),
            col(f"{side}_amount").alias("amount"),
        )
        for side, opposite_side in OPPOSITE_SIDES.items()
    )
    return postings.select(*passthrough_cols, inline(array(*entry_structs)))


def when_side(side: str, value: Column) -> Column:
    """Return ``value`` for :func:`entries` rows on the given side, and null otherwise."""
    return when(col("side") == side, value)


def _sum_by_credit_account(postings: DataFrame, *extra_keys: str) -> DataFrame:
    return postings.groupBy(
        col("oper_date").alias("on_date"),
        col("credit_account_rk").alias("account_rk"),
        *extra_keys,
    ).agg(*(F.sum(f"{side}_amount").alias(f"{side}_amount") for side in OPPOSITE_SIDES))


def _convert_to_roubles(turnover: DataFrame, rates: DataFrame) -> DataFrame:
    return with_rate(turnover, rates, "on_date").select(
        "on_date",
        "account_rk",
        "currency_rk",
        "credit_amount",
        convert_to_roubles("credit_amount").alias("credit_amount_rub"),
        "debet_amount",
        convert_to_roubles("debet_amount").alias("debet_amount_rub"),
    )


def credit_side_turnover(ledger: Ledger) -> DataFrame:
    """Compute the marts' turnover, with one row per day, credit account and posting currency.

    Both amounts of a posting are attributed to its credit account; the debit account is ignored.
    This is how the filed figures are defined. See :func:`double_entry_turnover` for standard
    double-entry booking.
    """
    return _convert_to_roubles(
        _sum_by_credit_account(ledger.postings, "currency_rk"), ledger.rates
    )


def account_currency_turnover(ledger: Ledger) -> DataFrame:
    """Compute turnover using the credit account's currency as of each day.

    Intended for extracts whose postings have no currency.
    """
    currency_timeline = build_timeline(
        ledger.accounts, "account_rk", attributes=["currency_rk"]
    )
    turnover = join_as_of(
        _sum_by_credit_account(ledger.postings),
        currency_timeline,
        "account_rk",
        day="on_date",
    )
    return _convert_to_roubles(turnover, ledger.rates).select(TURNOVER_MART.columns)


def double_entry_turnover(ledger: Ledger) -> DataFrame:
    """Compute turnover across all currencies, booking each posting side to its own account."""
    agg_exprs = [
        F.sum(when_side(side, amount)).alias(f"{side}_amount{suffix}")
        for side in OPPOSITE_SIDES
        for suffix, amount in (
            ("", col("amount")),
            ("_rub", convert_to_roubles("amount")),
        )
    ]
    return (
        entries(with_rate(ledger.postings, ledger.rates), "oper_date", "rate")
        .groupBy(col("oper_date").alias("on_date"), "account_rk")
        .agg(*agg_exprs)
    )


def interval_rate_turnover(ledger: Ledger) -> DataFrame:
    """Compute credit-side turnover across all currencies at each day's effective rate.

    ``unrated_postings`` counts the postings that had no effective rate and were converted at 1.
    """
    postings = ledger.postings
    agg_exprs = [
        F.sum(amount).alias(f"{side}_amount{suffix}")
        for side in OPPOSITE_SIDES
        for suffix, amount in (
            ("", f"{side}_amount"),
            ("_rub", convert_to_roubles(f"{side}_amount")),
        )
    ]
    return (
        attach_rates(
            postings,
            get_effective_rates(ledger.rates, collect_distinct_dates(postings)),
        )
        .groupBy(
            col("oper_date").alias("on_date"),
            col("credit_account_rk").alias("account_rk"),
        )
        .agg(*agg_exprs, count_if(~col("rate_found")).alias("unrated_postings"))
    )


TurnoverMethod = Callable[[Ledger], DataFrame]

TURNOVER_METHODS: dict[str, TurnoverMethod] = {
    "credit-side": credit_side_turnover,
    "double-entry": double_entry_turnover,
    "interval-rate": interval_rate_turnover,
    "account-currency": account_currency_turnover,
}
