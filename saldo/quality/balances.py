"""Data quality checks for daily balances, run on balance spans rather than one row per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, unix_date

from saldo.functions.accounts import balance_sign
from saldo.functions.amounts import HALF_KOPECK, or_zero
from saldo.functions.dates import is_in_dates
from saldo.operators.balances import get_balances_on
from saldo.periods import Period


def find_rollforward_breaks(
    spans: DataFrame, opening_balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Find accounts whose closing balance is not their opening balance plus the period's turnover.

    Breaks are caused by history gaps, accounts opened mid-period and account type changes. No
    currency conversion is applied.
    """
    period_turnover_df = turnover.filter(is_in_dates("on_date", period)).select(
        "account_rk", "debet_amount", "credit_amount"
    )
    totals_df = (
        opening_balances.select("account_rk", "balance_out")
        .unionByName(period_turnover_df, allowMissingColumns=True)
        .groupBy("account_rk")
        .agg(
            F.max("balance_out").alias("opening"),
            F.sum("debet_amount").alias("turn_deb"),
            F.sum("credit_amount").alias("turn_cre"),
        )
    )
    net_turnover = balance_sign(col("char_type")) * (
        or_zero("turn_deb") - or_zero("turn_cre")
    )
    return (
        get_balances_on(spans, [period.end])
        .join(totals_df, "account_rk", "left")
        .select(
            "account_rk",
            "char_type",
            *(
                or_zero(name).alias(name)
                for name in ("opening", "turn_deb", "turn_cre")
            ),
            (or_zero("opening") + net_turnover).alias("expected"),
            col("balance_out").alias("closing"),
        )
        .filter(F.abs(col("closing") - col("expected")) > HALF_KOPECK)
    )


def find_negative_balance_periods(spans: DataFrame, period: Period) -> DataFrame:
    """Find each range of consecutive days on which an account's balance was negative."""
    span_days = datediff("to_date", "from_date") + 1
    preceding_window = (
        Window.partitionBy("account_rk")
        .orderBy("from_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: a span's start minus the preceding negative days is constant within a run.
    island_id = unix_date("from_date") - or_zero(
        F.sum(span_days).over(preceding_window)
    )
    return (
        spans.filter(col("balance_out") < -HALF_KOPECK)
        .withColumn("run", island_id)
        .groupBy("account_rk", "run")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.sum(span_days).cast("int").alias("day_count"),
            F.min("balance_out").alias("lowest_balance"),
            (F.max("to_date") == period.end).alias("still_negative"),
        )
        .drop("run")
    )
