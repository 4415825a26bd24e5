"""Exchange-rate lookups.

Rates are deduplicated to one per currency and day before any join, so duplicates never inflate
amounts. No join strategy is forced: Spark broadcasts the rates while they are under its broadcast
threshold and shuffles them otherwise.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from saldo.functions.amounts import convert_to_roubles
from saldo.functions.dates import explode_date_range
from saldo.operators.versions import build_timeline
from saldo.tables import POSTING_VALUE_COLUMNS


def _get_usable_rates(rates: DataFrame) -> DataFrame:
    """Drop null rates and add a ``quote`` struct that sorts by start date, then by rate."""
    return rates.filter(col("reduced_cource").isNotNull()).withColumn(
        "quote", struct("data_actual_date", "reduced_cource")
    )


def get_rates_by_start_day(rates: DataFrame) -> DataFrame:
    """Return ``(currency_rk, on_date, rate)`` with the maximum rate per currency and start date."""
    return (
        rates.filter(col("reduced_cource").isNotNull())
        .groupBy("currency_rk", col("data_actual_date").alias("on_date"))
        .agg(F.max("reduced_cource").alias("rate"))
    )


def get_effective_rates(rates: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return ``(currency_rk, on_date, rate)`` with the rate in effect on each day.

    If several rates are valid on a day, the one with the latest start date is used.
    """
    return build_timeline(
        _get_usable_rates(rates), "currency_rk", days, ["quote"]
    ).select(
        "currency_rk", explode_date_range(), col("quote.reduced_cource").alias("rate")
    )


def get_latest_rates(rates: DataFrame, as_of_date: date) -> DataFrame:
    """Return ``(currency_rk, rate)`` with the latest rate as of a date, even if it has expired."""
    return (
        _get_usable_rates(rates)
        .filter(col("data_actual_date") <= as_of_date)
        .groupBy("currency_rk")
        .agg(F.max("quote")["reduced_cource"].alias("rate"))
    )


def attach_rates(
    df: DataFrame, daily_rates: DataFrame, date_col: str = "oper_date"
) -> DataFrame:
    """Join ``rate`` on currency and date, defaulting to 1, and flag matches in ``rate_found``."""
    return df.join(
        daily_rates.withColumnRenamed("on_date", date_col),
        [date_col, "currency_rk"],
        "left",
    ).withColumns({"rate_found": isnotnull("rate"), "rate": coalesce("rate", lit(1.0))})


def with_rate(
    df: DataFrame, rates: DataFrame, date_col: str = "oper_date"
) -> DataFrame:
    """Add the booking ``rate``: the rate that starts exactly on the row's date, otherwise 1.

    The marts use this conversion. A foreign-currency amount booked on a day without a new rate,
    such as a Sunday, is therefore treated as roubles; :func:`get_effective_rates` has no such gap.
    """
    return attach_rates(df, get_rates_by_start_day(rates), date_col)


def postings_in_roubles(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each posting with its booking rate and both amounts converted to roubles."""
    return with_rate(postings, rates).select(
        *POSTING_VALUE_COLUMNS,
        "rate",
        "rate_found",
        convert_to_roubles("credit_amount").alias("credit_amount_rub"),
        convert_to_roubles("debet_amount").alias("debet_amount_rub"),
    )
