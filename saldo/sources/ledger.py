"""Unified access to the detail tables, stored in the warehouse or in a Parquet directory."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.dates import is_in_dates
from saldo.periods import ONE_DAY, OPENING_DAY, Period
from saldo.session import apply_defaults
from saldo.tables import ACCOUNTS, CHART, POSTINGS, RATES, SOURCE_BALANCES, Table


def read_parquet(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table name>.parquet``, a file or directory, with the declared schema."""
    apply_defaults(spark)
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


class Ledger:
    """The five detail tables, each loaded lazily on first access.

    Source balances are as of the end of ``opening_day``; all balances roll forward from them.
    """

    def __init__(
        self, read: Callable[[Table], DataFrame], opening_day: date = OPENING_DAY
    ) -> None:
        self.read = cache(read)
        self.opening_day = opening_day

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, opening_day: date = OPENING_DAY
    ) -> Ledger:
        return cls(partial(read_parquet, spark, folder), opening_day)

    def books_through(self, period: Period) -> Period:
        """Return the period from the day after ``opening_day`` through the end of ``period``.

        ``period`` must start after the opening day.
        """
        if period.start <= self.opening_day:
            raise ValueError(
                f"{period.start} is not after the opening day, {self.opening_day}"
            )
        return Period(self.opening_day + ONE_DAY, period.end)

    def replacing(self, target_table: Table, replacement_df: DataFrame) -> Ledger:
        def read(table: Table) -> DataFrame:
            return replacement_df if table == target_table else self.read(table)

        return Ledger(read, self.opening_day)

    def with_postings(self, postings: DataFrame) -> Ledger:
        """Return a copy with the given postings, such as a point-in-time snapshot."""
        return self.replacing(POSTINGS, postings)

    def booked_on(self, dates: Collection[date]) -> Ledger:
        """Return a copy with postings filtered to the given dates."""
        return self.with_postings(self.postings.filter(is_in_dates("oper_date", dates)))

    def without_rates(self) -> Ledger:
        """Return a copy that uses an exchange rate of 1, for jobs that need no rouble amounts."""
        return self.replacing(RATES, create_empty_df(self.postings.sparkSession, RATES))

    @property
    def postings(self) -> DataFrame:
        return self.read(POSTINGS)

    @property
    def source_balances(self) -> DataFrame:
        return self.read(SOURCE_BALANCES)

    @property
    def accounts(self) -> DataFrame:
        return self.read(ACCOUNTS)

    @property
    def rates(self) -> DataFrame:
        return self.read(RATES)

    @property
    def chart(self) -> DataFrame:
        return self.read(CHART)
