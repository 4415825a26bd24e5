"""Metrics computed from daily balances represented as balance spans."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, unix_date, when

from saldo.functions.accounts import ASSET, LIABILITY, balance_sign
from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.functions.dates import is_in_dates
from saldo.operators.balances import get_balances_on, explode_daily_balances, net_debit
from saldo.operators.rates import get_latest_rates
from saldo.periods import Period


def compute_average_balances(spans: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance, ignoring nulls."""
    span_days = datediff("to_date", "from_date") + 1
    known_days = F.sum(when(isnotnull("balance_out"), span_days))
    return spans.groupBy("account_rk").agg(
        F.sum(span_days).cast("int").alias("valid_days"),
        or_zero(known_days).cast("int").alias("known_days"),
        (F.sum(span_days * col("balance_out")) / known_days).alias("avg_balance"),
        (F.sum(span_days * col("balance_out_rub")) / known_days).alias(
            "avg_balance_rub"
        ),
        F.min("balance_out_rub").alias("min_balance_rub"),
        F.max("balance_out_rub").alias("max_balance_rub"),
    )


def revalue_balances(spans: DataFrame, rates: DataFrame, as_of_date: date) -> DataFrame:
    """Revalue FX balances at the latest rate on ``as_of_date`` and compare with rouble book value.

    ``spans`` must include ``currency_rk``. Accounts whose currency has no rate are excluded.
    """
    revalued_rub = convert_to_roubles("balance_out")
    return (
        get_balances_on(spans, [as_of_date])
        .join(get_latest_rates(rates, as_of_date), "currency_rk")
        .select(
            "account_rk",
            "currency_rk",
            "rate",
            "balance_out",
            "balance_out_rub",
            revalued_rub.alias("revalued_rub"),
            (revalued_rub - col("balance_out_rub")).alias("difference"),
        )
    )


def compute_currency_positions(spans: DataFrame) -> DataFrame:
    """Compute assets, liabilities and net position per day and ``currency_code``."""

    def sum_balances(char_type: str, balance_col: str) -> Column:
        return F.sum(when(col("char_type") == char_type, col(balance_col)).otherwise(0))

    return (
        explode_daily_balances(spans)
        .groupBy("on_date", "currency_code")
        .agg(
            count("*").alias("accounts"),
            sum_balances(ASSET, "balance_out").alias("assets"),
            sum_balances(LIABILITY, "balance_out").alias("liabilities"),
            (
                sum_balances(ASSET, "balance_out")
                - sum_balances(LIABILITY, "balance_out")
            ).alias("net"),
            (
                sum_balances(ASSET, "balance_out_rub")
                - sum_balances(LIABILITY, "balance_out_rub")
            ).alias("net_rub"),
        )
    )


def explain_balances(
    spans: DataFrame, previous_balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Break each daily balance down into its components, for auditing an individual figure.

    Returns ``balance_out`` with the prior calendar day's ``previous_balance`` (0 if missing), the
    day's debit and credit, and the net ``movement``, signed by account type. No currency
    conversion is applied.
    """
    daily_turnover = (
        turnover.filter(is_in_dates("on_date", period))
        .groupBy("account_rk", "on_date")
        .agg(*(F.sum(name).alias(name) for name in ("debet_amount", "credit_amount")))
    )
    opening_balances = previous_balances.groupBy("account_rk").agg(
        lit(period.eve).alias("on_date"), F.max("balance_out").alias("balance_out")
    )
    account_window = Window.partitionBy("account_rk").orderBy(unix_date("on_date"))
    previous_day_window = account_window.rangeBetween(-1, -1)
    return (
        explode_daily_balances(spans)
        .unionByName(opening_balances, allowMissingColumns=True)
        .withColumn(
            "previous_balance", or_zero(F.max("balance_out").over(previous_day_window))
        )
        .filter(is_in_dates("on_date", period))
        .join(daily_turnover, ["account_rk", "on_date"], "left")
        .select(
            "on_date",
            "account_rk",
            "char_type",
            "previous_balance",
            or_zero("debet_amount").alias("debet_amount"),
            or_zero("credit_amount").alias("credit_amount"),
            (balance_sign(col("char_type")) * net_debit("")).alias("movement"),
            "balance_out",
        )
    )
