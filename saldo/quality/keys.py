"""Checks for ambiguous lookup keys, which should match one row but match several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by

from saldo.periods import Period
from saldo.quality.accounts import count_valid_versions
from saldo.sources.ledger import Ledger


def _find_duplicate_rates(ledger: Ledger) -> DataFrame:
    lookup_keys = (
        ledger.postings.select("currency_rk", col("oper_date").alias("on_date"))
        .union(ledger.source_balances.select("currency_rk", lit(ledger.opening_day)))
        .distinct()
    )
    return (
        ledger.rates.groupBy("currency_rk", col("data_actual_date").alias("on_date"))
        .count()
        .filter("count > 1")
        .join(lookup_keys, ["currency_rk", "on_date"])
        .select(lit("rate"), "currency_rk", "on_date", "count")
    )


def _find_duplicate_opening_balances(ledger: Ledger) -> DataFrame:
    return (
        ledger.source_balances.groupBy("account_rk")
        .count()
        .filter("count > 1")
        .select(lit("opening"), "account_rk", lit(ledger.opening_day), "count")
    )


def _find_overlapping_versions(ledger: Ledger, period: Period) -> DataFrame:
    clipped_versions = ledger.accounts.select(
        "account_rk",
        greatest("data_actual_date", lit(period.start)).alias("data_actual_date"),
        least("data_actual_end_date", lit(period.end)).alias("data_actual_end_date"),
    )
    return (
        count_valid_versions(clipped_versions)
        .filter("versions > 1")
        .groupBy("account_rk")
        .agg(
            F.min("from_date").alias("first"),
            min_by("versions", "from_date").alias("count"),
        )
        .select(lit("version"), "account_rk", "first", "count")
    )


def find_ambiguous_keys(ledger: Ledger, period: Period) -> DataFrame:
    """Return ``(kind, key_rk, on_date, row_count)`` for each key that matches multiple rows.

    ``kind`` is one of:

    - ``rate``: a currency and date with duplicate rates, used by a posting or opening balance.
    - ``opening``: an account with multiple source balances.
    - ``version``: an account and the first date in the period on which its versions overlap.
    """
    return (
        _find_duplicate_rates(ledger)
        .union(_find_duplicate_opening_balances(ledger))
        .union(_find_overlapping_versions(ledger, period))
        .toDF("kind", "key_rk", "on_date", "row_count")
    )
