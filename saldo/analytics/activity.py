"""Dormant account detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, datediff, lit

from saldo.functions.dates import is_valid_on
from saldo.operators.turnover import entries


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, as_of_date: date, min_idle_days: int = 30
) -> DataFrame:
    """Return open accounts idle for at least ``min_idle_days`` since last posting or opening."""
    open_accounts = (
        accounts.groupBy("account_rk")
        .agg(
            F.min("data_actual_date").alias("opened_date"),
            bool_or(is_valid_on(as_of_date)).alias("open"),
        )
        .filter("open")
        .drop("open")
    )
    last_postings = (
        entries(postings.filter(col("oper_date") <= as_of_date), "oper_date")
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    idle_days = datediff(lit(as_of_date), coalesce("last_posting_date", "opened_date"))
    return (
        open_accounts.join(last_postings, "account_rk", "left")
        .withColumn("idle_days", idle_days)
        .filter(col("idle_days") >= min_idle_days)
    )
