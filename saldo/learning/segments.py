"""Account clustering by posting frequency, direction and amount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.operators.rates import with_rate
from saldo.operators.turnover import entries
from saldo.session import materialize
from saldo.sources.ledger import Ledger


def compute_posting_features(ledger: Ledger) -> DataFrame:
    """Compute each account's ``entries`` count, ``credit_share`` and ``mean_amount_rub``."""
    return (
        entries(with_rate(ledger.postings, ledger.rates), "rate")
        .groupBy("account_rk")
        .agg(
            count("*").alias("entries"),
            (count_if(col("side") == "credit") / count("*")).alias("credit_share"),
            avg(or_zero(F.abs(convert_to_roubles("amount")))).alias("mean_amount_rub"),
        )
    )


def account_segments(ledger: Ledger, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` to the output of :func:`compute_posting_features`.

    Counts and amounts are log-transformed, and all three features are scaled to unit variance.
    """
    account_stats = materialize(compute_posting_features(ledger))
    features = [log1p("entries"), col("credit_share"), log1p("mean_amount_rub")]
    stddevs = account_stats.agg(*map(stddev_pop, features)).first()
    scaled = [feature / stddev for feature, stddev in zip(features, stddevs) if stddev]
    if not scaled:
        return account_stats.withColumn("segment", lit(0))
    dataset = account_stats.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.02
    ).fit(dataset)
    return model.transform(dataset).drop("features")
