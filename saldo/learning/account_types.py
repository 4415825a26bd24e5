"""Asset or liability classification for accounts without a valid stored type."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log10,
    trim,
    when,
    width_bucket,
)

from saldo.functions.accounts import ASSET, LIABILITY, ledger_account
from saldo.learning.splits import split_by_id
from saldo.operators.turnover import entries
from saldo.session import materialize

FEATURE_COLUMNS = [
    "ledger_account",
    "currency_code",
    "activity",
    "credit_share",
    "usual_size",
]

# Much larger than the few thousand codes in a chart of accounts, to keep hash collisions rare.
NUM_HASHED_FEATURES = 2**16

# Added to every hashed feature's count, so it must be small to keep the total pseudocount low.
SMOOTHING = 0.01


def _build_features(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    valid_type = when(col("char_type").isin(ASSET, LIABILITY), col("char_type"))
    account_attributes = accounts.groupBy("account_rk").agg(
        when(F.min(valid_type) == F.max(valid_type), F.min(valid_type)).alias("label"),
        F.max(ledger_account(trim("account_number"))).alias("ledger_account"),
        F.max("currency_code").alias("currency_code"),
    )
    # Bin posting features coarsely so each bucket has enough accounts for reliable counts.
    is_credit = (col("side") == "credit").cast("int")
    posting_features = (
        entries(postings)
        .groupBy("account_rk")
        .agg(
            width_bucket(log10(count("*")), lit(0), lit(2), 2).alias("activity"),
            width_bucket(avg(is_credit), lit(0.3), lit(0.7), 2).alias("credit_share"),
            width_bucket(avg(log10(F.abs("amount"))), lit(3), lit(4), 1).alias(
                "usual_size"
            ),
        )
    )
    features = account_attributes.join(
        posting_features, "account_rk", "left"
    ).withColumns(
        {
            name: coalesce(col(name).cast("string"), lit("none"))
            for name in FEATURE_COLUMNS
        }
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(features).select(
        "account_rk", "label", split_by_id("account_rk", "label"), "features"
    )


def predict_account_types(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each account's ``asset_probability`` and ``predicted_type``.

    An account has a ``label`` if exactly one of the two types appears across its versions. The
    model is naive Bayes over the ledger account, currency and posting behaviour. It is fitted to
    the ``train`` split in a single counting pass, so training is deterministic.
    """
    dataset = materialize(_build_features(accounts, postings))
    training = dataset.filter("split = 'train'").withColumn(
        "is_asset", (col("label") == ASSET).cast("double")
    )
    asset_share = training.agg(avg("is_asset")).first()[0]
    if asset_share is None or asset_share in (0, 1):
        probability = lit(0.5 if asset_share is None else asset_share)
    else:
        dataset = (
            NaiveBayes(labelCol="is_asset", smoothing=SMOOTHING)
            .fit(training)
            .transform(dataset)
        )
        probability = vector_to_array(col("probability"))[1]
    return dataset.select(
        "account_rk",
        "label",
        "split",
        probability.alias("asset_probability"),
        when(probability >= 0.5, ASSET).otherwise(LIABILITY).alias("predicted_type"),
    )
