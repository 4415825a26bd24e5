"""Anomaly scoring of postings against the credited account's profile.

A profile covers four features: amounts, one-time payers, weekend bookings and late arrivals. Each
yields a surprisal (negative log-likelihood), and the score is their sum. Account statistics are
leave-one-out, so an outlier cannot mask itself. They are also smoothed towards peers in the same
ledger account, which stabilises estimates for accounts with little history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    weekday,
    when,
)

from saldo.functions.accounts import ledger_account
from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.functions.dates import is_late
from saldo.operators.rates import attach_rates, get_effective_rates
from saldo.operators.skew import HotKeys, join_salted
from saldo.operators.versions import collect_distinct_dates
from saldo.session import materialize
from saldo.sources.ledger import Ledger
from saldo.tables import POSTINGS

ACCOUNT_KEY = "credit_account_rk"
ACCOUNT_PAYER_KEYS = [ACCOUNT_KEY, "debet_account_rk"]

# Weight of the peer-group prior, as an equivalent number of the account's own postings.
PEER_WEIGHT = 5

# Variance floor for log amounts, so small changes to a standing order are not flagged.
MIN_VARIANCE = 0.05

# A score of 7 corresponds to a likelihood of about one in a thousand.
REVIEW_THRESHOLD = 7.0

SUM_COLUMNS = (
    "postings",
    "sized",
    "size",
    "size_squared",
    "weekend",
    "late",
    "stranger",
)


def _extract_posting_features(ledger: Ledger) -> DataFrame:
    """Add profile features to each posting. ``size`` is the log amount, null for zero amounts."""
    postings = ledger.postings
    log_amount = log(F.abs(convert_to_roubles("credit_amount")))
    return attach_rates(
        postings, get_effective_rates(ledger.rates, collect_distinct_dates(postings))
    ).withColumns(
        {
            "size": log_amount,
            "weekend": (weekday("oper_date") >= 5).cast("int"),
            "late": is_late().cast("int"),
        }
    )


def _aggregate_by_account_and_payer(features: DataFrame) -> DataFrame:
    """Sum features by account and payer. ``stranger`` flags pairs that occur only once."""
    return features.groupBy(*ACCOUNT_PAYER_KEYS).agg(
        count("*").alias("postings"),
        count("size").alias("sized"),
        or_zero(F.sum("size")).alias("size"),
        or_zero(F.sum(col("size") ** 2)).alias("size_squared"),
        F.sum("weekend").alias("weekend"),
        F.sum("late").alias("late"),
        (count("*") == 1).cast("int").alias("stranger"),
    )


def _build_account_profiles(payer_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build structs of feature sums for each account (``own``) and ledger account (``peers``)."""
    ledger_accounts = accounts.groupBy(col("account_rk").alias(ACCOUNT_KEY)).agg(
        F.max(ledger_account()).alias("ledger_account")
    )
    account_stats = (
        payer_stats.groupBy(ACCOUNT_KEY)
        .agg(struct(*(F.sum(name).alias(name) for name in SUM_COLUMNS)).alias("own"))
        .join(ledger_accounts, ACCOUNT_KEY, "left")
        .withColumn("peer_group", coalesce("ledger_account", lit("")))
    )
    peer_stats = account_stats.groupBy("peer_group").agg(
        struct(*(F.sum(f"own.{name}").alias(name) for name in SUM_COLUMNS)).alias(
            "peers"
        )
    )
    # Salt the join to handle skew: most accounts belong to a few ledger accounts.
    return join_salted(account_stats, peer_stats, ["peer_group"]).drop("peer_group")


def _smoothed_size_moment(total: str, current_value: Column) -> Column:
    """Compute a leave-one-out moment of the account's log amounts, smoothed towards its peers."""
    prior = try_divide(f"peers.{total}", "peers.sized")
    other_count = col("own.sized") - isnotnull("size").cast("int")
    other_sum = col(f"own.{total}") - or_zero(current_value)
    return (other_sum + PEER_WEIGHT * prior) / (other_count + PEER_WEIGHT)


def _feature_surprisal(feature: str) -> Column:
    """Compute the leave-one-out surprisal of a binary feature, or 0 if it is not set."""
    prior = col(f"peers.{feature}") / col("peers.postings")
    likelihood = (col(f"own.{feature}") - 1 + PEER_WEIGHT * prior) / (
        col("own.postings") - 1 + PEER_WEIGHT
    )
    return when(col(feature) == 1, F.abs(log(likelihood))).otherwise(0.0)


def posting_scores(ledger: Ledger) -> DataFrame:
    """Return each posting with its surprisals, ``score``, ``main_reason`` and ``needs_review``."""
    features = _extract_posting_features(ledger)
    payer_stats = materialize(_aggregate_by_account_and_payer(features))
    one_time_payers = payer_stats.filter("stranger = 1").select(
        *ACCOUNT_PAYER_KEYS, "stranger"
    )
    hot_keys = HotKeys.find(ledger.postings, ACCOUNT_KEY)
    postings = hot_keys.scatter(
        join_salted(features, one_time_payers, ACCOUNT_PAYER_KEYS, "left"),
        ACCOUNT_KEY,
        *ACCOUNT_PAYER_KEYS,
    )
    profiles = hot_keys.replicate(
        _build_account_profiles(payer_stats, ledger.accounts), ACCOUNT_KEY
    )

    log_amount, mean = col("size"), col("mean")
    variance = greatest(
        _smoothed_size_moment("size_squared", log_amount**2) - mean**2,
        lit(MIN_VARIANCE),
    )
    surprisals = {
        "amount": or_zero((log_amount - mean) ** 2 / (2 * variance)),
        "counterparty": _feature_surprisal("stranger"),
        "timing": _feature_surprisal("weekend") + _feature_surprisal("late"),
    }
    components = {reason: col(f"{reason}_surprise") for reason in surprisals}
    score = sum(components.values())
    max_component = greatest(*components.values())
    main_reason = coalesce(
        *(
            when(component == max_component, reason)
            for reason, component in components.items()
        )
    )
    return (
        postings.join(profiles, [ACCOUNT_KEY, "salt"])
        .withColumn("mean", _smoothed_size_moment("size", log_amount))
        .withColumns(
            {
                f"{reason}_surprise": surprisal
                for reason, surprisal in surprisals.items()
            }
        )
        .select(
            *POSTINGS.columns,
            "ledger_account",
            exp(mean).alias("usual_amount_rub"),
            *components.values(),
            score.alias("score"),
            when(score > 0, main_reason).alias("main_reason"),
            (score >= REVIEW_THRESHOLD).alias("needs_review"),
        )
    )
