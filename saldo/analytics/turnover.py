"""Turnover aggregations by ledger account and over time.

An account's ledger account is derived from the highest account number among the versions valid on
a given date. Postings are pre-aggregated by account and date before the as-of join, so even a
high-volume account needs only one lookup per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    row_number,
    substring,
    unix_date,
)

from saldo.functions.accounts import currency_bucket, ledger_account
from saldo.functions.amounts import sum_by_currency_bucket, convert_to_roubles, or_zero
from saldo.functions.dates import month_start
from saldo.operators.rates import with_rate
from saldo.operators.skew import HotKeys
from saldo.operators.turnover import entries, when_side
from saldo.operators.versions import join_as_of, build_timeline
from saldo.sources.ledger import Ledger

# Ledger account prefix length for each level of the chart of accounts:
# bank total, section, first-order account, and full ledger account.
LEVEL_LENGTHS = (0, 1, 3, 5)


def _get_ledger_account_history(ledger: Ledger, *attributes: str) -> DataFrame:
    """Return the timeline of each account's ledger account and any extra ``attributes``."""
    # Truncation preserves sort order, so the maximum prefix is the prefix of the maximum number.
    versions = ledger.accounts.select("*", ledger_account())
    return build_timeline(
        versions, "account_rk", attributes=["ledger_account", *attributes]
    )


def _aggregate_daily_credits(ledger: Ledger, *agg_exprs: Column) -> DataFrame:
    return (
        with_rate(ledger.postings, ledger.rates)
        .groupBy(col("credit_account_rk").alias("account_rk"), "oper_date")
        .agg(*agg_exprs)
    )


def compute_trial_balance(ledger: Ledger) -> DataFrame:
    """Roll up monthly double-entry rouble turnover to every level of the chart of accounts."""
    amount_rub = convert_to_roubles("amount")
    daily_turnover = (
        entries(with_rate(ledger.postings, ledger.rates), "oper_date", "rate")
        .groupBy("account_rk", "oper_date")
        .agg(
            count("*").alias("entries"),
            F.sum(when_side("debet", amount_rub)).alias("turn_deb"),
            F.sum(when_side("credit", amount_rub)).alias("turn_cre"),
        )
    )
    agg_exprs = [
        or_zero(F.sum(name)).alias(name) for name in ("entries", "turn_deb", "turn_cre")
    ]
    level_codes = (
        substring("ledger_account", 1, length) if length else lit("")
        for length in LEVEL_LENGTHS
    )
    return (
        join_as_of(daily_turnover, _get_ledger_account_history(ledger), "account_rk")
        .groupBy(month_start("oper_date"), "ledger_account")
        .agg(*agg_exprs)
        .select("*", posexplode(array(*level_codes)).alias("level", "code"))
        .groupBy("month_start", "level", "code")
        .agg(*agg_exprs)
    )


def compute_ledger_turnover(ledger: Ledger) -> DataFrame:
    """Compute Form 101's six turnover columns per month and ledger account from raw postings."""
    daily_turnover = _aggregate_daily_credits(
        ledger,
        or_zero(F.sum(convert_to_roubles("debet_amount"))).alias("turn_deb"),
        or_zero(F.sum(convert_to_roubles("credit_amount"))).alias("turn_cre"),
    )
    return (
        join_as_of(
            daily_turnover,
            _get_ledger_account_history(ledger, "currency_code"),
            "account_rk",
        )
        .select("*", currency_bucket())
        .groupBy(month_start("oper_date"), "ledger_account")
        .agg(*sum_by_currency_bucket("turn_deb"), *sum_by_currency_bucket("turn_cre"))
    )


def get_top_accounts(ledger: Ledger, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by rouble credit turnover per ledger account and month."""
    daily_credits = _aggregate_daily_credits(
        ledger,
        count("credit_amount").alias("postings"),
        F.sum(convert_to_roubles("credit_amount")).alias("credit_amount_rub"),
    ).filter("postings > 0")
    # Spark applies the rank limit per task before the shuffle, so large ledger accounts don't skew.
    rank_window = Window.partitionBy("month_start", "ledger_account").orderBy(
        F.round("credit_amount_rub", 2).desc(), "account_rk"
    )
    return (
        join_as_of(daily_credits, _get_ledger_account_history(ledger), "account_rk")
        .filter(isnotnull("ledger_account"))
        .groupBy(month_start("oper_date"), "ledger_account", "account_rk")
        .agg(*(F.sum(name).alias(name) for name in ("postings", "credit_amount_rub")))
        .select(
            "month_start",
            "ledger_account",
            row_number().over(rank_window).alias("place"),
            "account_rk",
            "postings",
            "credit_amount_rub",
        )
        .filter(col("place") <= top_n)
    )


def compute_ledger_correspondence(ledger: Ledger) -> DataFrame:
    """Compute monthly posting counts and rouble totals per debit/credit ledger account pair.

    Hub accounts transact with most others and stay skewed after aggregating by pair, so their rows
    are salted.
    """
    hot_keys = HotKeys.find(ledger.postings, "debet_account_rk")
    account_history = _get_ledger_account_history(ledger)
    measures = ("postings", "debet_amount_rub", "credit_amount_rub")
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    account_pairs = (
        with_rate(ledger.postings, ledger.rates)
        .groupBy(
            "oper_date",
            col("debet_account_rk").alias("account_rk"),
            "credit_account_rk",
        )
        .agg(
            count("*").alias("postings"),
            F.sum(convert_to_roubles("debet_amount")).alias("debet_amount_rub"),
            F.sum(convert_to_roubles("credit_amount")).alias("credit_amount_rub"),
        )
    )
    account_pairs = hot_keys.scatter(
        account_pairs, "account_rk", "credit_account_rk", "oper_date"
    )
    credit_account_totals = (
        join_as_of(
            account_pairs,
            hot_keys.replicate(account_history, "account_rk"),
            "account_rk",
            "salt",
        )
        .groupBy(
            "oper_date",
            col("ledger_account").alias("debet_ledger"),
            col("credit_account_rk").alias("account_rk"),
        )
        .agg(*agg_exprs)
    )
    return (
        join_as_of(credit_account_totals, account_history, "account_rk")
        .groupBy(
            month_start("oper_date"),
            "debet_ledger",
            col("ledger_account").alias("credit_ledger"),
        )
        .agg(*agg_exprs)
    )


def compute_rolling_credit(ledger: Ledger) -> DataFrame:
    """Compute daily rouble credit per account, with rolling sums over the prior 7 and 30 days."""
    daily_credits = _aggregate_daily_credits(
        ledger,
        or_zero(F.sum(convert_to_roubles("credit_amount"))).alias("credit_amount_rub"),
    )
    account_window = Window.partitionBy("account_rk").orderBy("day_number")
    window_7d = account_window.rangeBetween(-7, -1)
    window_30d = account_window.rangeBetween(-30, -1)
    return daily_credits.withColumn("day_number", unix_date("oper_date")).select(
        "account_rk",
        col("oper_date").alias("on_date"),
        "credit_amount_rub",
        or_zero(F.sum("credit_amount_rub").over(window_7d)).alias("prior_7_rub"),
        or_zero(F.sum("credit_amount_rub").over(window_30d)).alias("prior_30_rub"),
        count("*").over(window_30d).cast("int").alias("prior_30_active_days"),
    )
