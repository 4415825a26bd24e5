"""Machine learning queries: classification, forecasting, segmentation and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from saldo.learning.account_types import predict_account_types
from saldo.learning.charsets import predict_charsets
from saldo.learning.forecast import forecast_turnover
from saldo.learning.segments import account_segments
from saldo.learning.unusual import posting_scores
from saldo.periods import Period
from saldo.queries.dates import MARCH, get_period_since_opening
from saldo.sources.deliveries import read_deliveries
from saldo.sources.ledger import Ledger


def learn_file_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the charset of each delivered file that is not plain ASCII."""
    return predict_charsets(read_deliveries(spark, data_dir))


def learn_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each account is an asset or a liability."""
    ledger = Ledger.from_folder(spark, data_dir)
    return predict_account_types(ledger.accounts, ledger.postings)


def forecast_ledger_turnover(
    spark: SparkSession, data_dir: str, horizon: Period = MARCH
) -> DataFrame:
    """Forecast each ledger account's daily credit turnover over ``horizon`` from earlier data."""
    return forecast_turnover(
        Ledger.from_folder(spark, data_dir),
        get_period_since_opening(horizon.eve),
        horizon,
    )


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by posting frequency, direction and amount."""
    return account_segments(Ledger.from_folder(spark, data_dir))


def score_unusual_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's anomaly score relative to its credit account's typical activity."""
    return posting_scores(Ledger.from_folder(spark, data_dir))
