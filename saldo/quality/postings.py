"""Posting quality checks: duplicates, orphans, missing rates, control totals and reversals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
)

from saldo.functions.amounts import HALF_KOPECK, or_zero
from saldo.operators.rates import get_rates_by_start_day
from saldo.operators.skew import join_salted
from saldo.operators.turnover import entries
from saldo.operators.versions import join_as_of, build_timeline
from saldo.tables import POSTING_VALUE_COLUMNS


def deduplicate_with_counts(postings: DataFrame) -> DataFrame:
    """Deduplicate postings, adding an occurrence count (``copies``) and first/last load times."""
    return postings.groupBy(*POSTING_VALUE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_orphan_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize postings with no valid account on their date, by account, side and currency.

    ``reason`` is ``unknown_account`` for an account without any version, otherwise ``not_valid``.
    """
    keys = ["account_rk", "side", "currency_rk"]
    daily_totals = (
        entries(postings, "oper_date", "currency_rk")
        .groupBy(*keys, "oper_date")
        .agg(count("*").alias("postings"), F.sum("amount").alias("amount"))
    )
    account_timeline = build_timeline(accounts, "account_rk")
    known_accounts = accounts.groupBy("account_rk").agg(
        lit("not_valid").alias("reason")
    )
    return (
        join_as_of(
            daily_totals, account_timeline.withColumn("valid", lit(True)), "account_rk"
        )
        .filter(isnull("valid"))
        .groupBy(*keys)
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("amount").alias("amount"),
            F.min("oper_date").alias("first_date"),
            F.max("oper_date").alias("last_date"),
        )
        .join(known_accounts, "account_rk", "left")
        .fillna({"reason": "unknown_account"})
        .select(*keys, "reason", "postings", "amount", "first_date", "last_date")
    )


def find_missing_rates(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Find currencies and dates with postings but no rate, along with the latest earlier rate.

    These postings are converted at the fallback rate of 1.
    """
    daily_totals = (
        postings.filter(isnotnull("currency_rk"))
        .groupBy("currency_rk", "oper_date")
        .agg(
            count("*").alias("postings"), F.sum("credit_amount").alias("credit_amount")
        )
    )
    rate_quotes = get_rates_by_start_day(rates).select(
        "currency_rk",
        col("on_date").alias("oper_date"),
        struct("on_date", "rate").alias("quote"),
    )
    running_window = Window.partitionBy("currency_rk").orderBy("oper_date")
    return (
        daily_totals.unionByName(rate_quotes, allowMissingColumns=True)
        .withColumn("quote", F.max("quote").over(running_window))
        .filter("postings IS NOT NULL AND quote.on_date IS DISTINCT FROM oper_date")
        .select(
            *daily_totals.columns,
            col("quote.on_date").alias("last_rate_date"),
            col("quote.rate").alias("last_rate"),
        )
    )


def compute_control_totals(postings: DataFrame) -> DataFrame:
    """Sum debits and credits per day and currency, counting incomplete and unbalanced postings."""
    debit = col("debet_amount")
    credit = col("credit_amount")
    return (
        postings.groupBy("oper_date", "currency_rk")
        .agg(
            count("*").alias("postings"),
            count_if(debit.isNull() | credit.isNull()).alias("incomplete"),
            count_if(F.abs(debit - credit) > HALF_KOPECK).alias("unequal"),
            F.sum(or_zero(debit)).alias("debet_amount"),
            F.sum(or_zero(credit)).alias("credit_amount"),
        )
        .withColumn("imbalance", debit - credit)
    )


def find_reversal_candidates(postings: DataFrame) -> DataFrame:
    """Return each reversal (negative credit) with the count and latest date of possible originals.

    A candidate has the same accounts and currency, exactly opposite amounts, and the same or an
    earlier date. Running totals of daily counts avoid a pairwise join of reversals to candidates.
    """
    join_keys = [name for name in POSTING_VALUE_COLUMNS if name != "oper_date"]
    reversals = postings.filter("credit_amount < 0").select(*POSTING_VALUE_COLUMNS)
    negated = postings.filter("credit_amount > 0").withColumns(
        {"credit_amount": -col("credit_amount"), "debet_amount": -col("debet_amount")}
    )
    reversal_keys = reversals.select(join_keys).distinct()
    candidates = join_salted(
        negated.select(*POSTING_VALUE_COLUMNS), reversal_keys, join_keys, "semi"
    )
    running_window = Window.partitionBy(*join_keys).orderBy("oper_date")
    candidate_history = (
        candidates.withColumn("candidate_date", col("oper_date"))
        .unionByName(reversals, allowMissingColumns=True)
        .groupBy(*POSTING_VALUE_COLUMNS)
        .agg(
            F.sum(count("candidate_date")).over(running_window).alias("candidates"),
            F.max(F.max("candidate_date")).over(running_window).alias("original_date"),
        )
    )
    return join_salted(reversals, candidate_history, POSTING_VALUE_COLUMNS).withColumn(
        "days_after", datediff("oper_date", "original_date")
    )
