"""Queries on the detail tables: date filters, lookups, currency conversion and parameterized SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.accounts import LIABILITY
from saldo.functions.dates import is_in_dates, report_period, is_valid_during
from saldo.operators.form101 import map_accounts_to_chapters
from saldo.operators.rates import postings_in_roubles
from saldo.operators.skew import HotKeys
from saldo.operators.versions import get_versions_valid_on
from saldo.periods import Period
from saldo.queries.dates import JANUARY
from saldo.sources.ledger import Ledger
from saldo.sources.statements import run_statement
from saldo.tables import ACCOUNTS, POSTINGS

# Clip account versions to the date range and deduplicate them first, so the length of the range
# bounds the comparisons per posting. Salting spreads skewed account keys across several tasks.
POSTINGS_BY_CREDIT_TYPE = """
WITH typed AS (
    SELECT DISTINCT account_rk, salt,
           greatest(data_actual_date, :first_day) AS from_date,
           least(data_actual_end_date, :last_day) AS to_date
    FROM md_account_d
    WHERE char_type = :char_type
)
SELECT p.* EXCEPT (salt)
FROM ft_posting_f p
LEFT SEMI JOIN (SELECT * FROM typed WHERE from_date <= to_date) t
    ON t.account_rk = p.credit_account_rk AND t.salt = p.salt
    AND p.oper_date BETWEEN t.from_date AND t.to_date
WHERE p.oper_date BETWEEN :first_day AND :last_day
"""


def postings_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 9)
) -> DataFrame:
    """Return the postings booked on the given day."""
    return postings_of_period(spark, data_dir, Period.day(day))


def postings_of_period(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the postings booked in the period, including its start and end dates."""
    return Ledger.from_folder(spark, data_dir).postings.filter(
        is_in_dates("oper_date", period)
    )


def accounts_valid_on_date(
    spark: SparkSession, data_dir: str, day: date = JANUARY.end
) -> DataFrame:
    """Return the account versions valid on the given day."""
    return get_versions_valid_on(Ledger.from_folder(spark, data_dir).accounts, day)


def accounts_valid_in_period(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the account versions whose validity overlaps the period."""
    return Ledger.from_folder(spark, data_dir).accounts.filter(
        is_valid_during(period.start, period.end)
    )


def account_chapter_lookup(
    spark: SparkSession, data_dir: str, month: Period = JANUARY
) -> DataFrame:
    """Map each of the month's account versions to a ledger account, chapter and currency bucket."""
    ledger = Ledger.from_folder(spark, data_dir)
    return map_accounts_to_chapters(ledger.accounts, ledger.chart, month)


def convert_postings_to_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily exchange rate and rouble amounts to each posting."""
    ledger = Ledger.from_folder(spark, data_dir)
    return postings_in_roubles(ledger.postings, ledger.rates)


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month for each distinct posting date or account version start date."""
    ledger = Ledger.from_folder(spark, data_dir)
    dates = ledger.postings.select("oper_date").union(
        ledger.accounts.select("data_actual_date")
    )
    return (
        dates.toDF("report_date")
        .distinct()
        .select("report_date", *report_period("report_date"))
    )


def bound_sql_query(
    spark: SparkSession,
    data_dir: str,
    period: Period = JANUARY,
    char_type: str = LIABILITY,
) -> DataFrame:
    """Filter the period's postings by credit account type using parameterized SQL."""
    ledger = Ledger.from_folder(spark, data_dir)
    hot_keys = HotKeys.find(ledger.booked_on(period).postings, "credit_account_rk")
    tables = {
        POSTINGS.name: hot_keys.scatter(
            ledger.postings, "credit_account_rk", "debet_account_rk"
        ),
        ACCOUNTS.name: hot_keys.replicate(ledger.accounts, "account_rk"),
    }
    params = {"first_day": period.start, "last_day": period.end, "char_type": char_type}
    return run_statement(spark, tables, POSTINGS_BY_CREDIT_TYPE, params)
