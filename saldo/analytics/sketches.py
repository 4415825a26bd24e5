"""Approximate aggregations using fixed-size mergeable sketches, so hot keys cost no extra."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from saldo.functions.dates import month_start
from saldo.operators.skew import approx_frequent_items
from saldo.operators.turnover import OPPOSITE_SIDES, entries

# 2**12 HyperLogLog registers give a standard error of 1.6%; small sets are counted exactly.
REGISTER_BITS = 12

# The rank error of an approximate quantile is at most 1/2000 of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_payer_counts(postings: DataFrame) -> DataFrame:
    """Estimate each account's distinct payer count, per month and overall (null month)."""
    return (
        postings.groupBy(
            col("credit_account_rk").alias("account_rk"), month_start("oper_date")
        )
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("debet_account_rk", REGISTER_BITS).alias("sketch"),
        )
        .withColumn("month_start", explode(array("month_start", lit(None))))
        .groupBy("account_rk", "month_start")
        .agg(
            F.sum("postings").alias("postings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("payers"),
        )
    )


def estimate_amount_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of credit amounts per currency and month."""
    estimates = percentile_approx(
        "credit_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        postings.filter(isnotnull("credit_amount"))
        .groupBy("currency_rk", month_start("oper_date"))
        .agg(
            count("*").alias("amounts"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_accounts(
    postings: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return accounts whose share of all postings on one side is at least ``min_support``.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per side, with no false
    negatives. Only candidates are then counted exactly, so other accounts are never shuffled.
    """
    sketches = (
        approx_frequent_items(f"{side}_account_rk", min_support)
        for side in OPPOSITE_SIDES
    )
    total_postings, *items_by_side = postings.agg(count("*"), *sketches).first()
    candidates_sql = (
        ", ".join(str(account) for items in items_by_side for account, _ in items)
        or "NULL"
    )
    return (
        entries(postings)
        .filter(f"account_rk IN ({candidates_sql})")
        .groupBy("side", "account_rk")
        .agg(
            count("*").alias("postings"),
            lit(total_postings).cast("bigint").alias("total_postings"),
        )
        .filter(col("postings") / col("total_postings") >= min_support)
    )
