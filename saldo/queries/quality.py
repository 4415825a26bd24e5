"""Data quality checks to run before a load, a backfill or a report filing."""

from pyspark.sql import DataFrame, SparkSession

from saldo.operators.balances import (
    compute_balances_before,
    compute_ledger_balance_spans,
)
from saldo.operators.turnover import credit_side_turnover
from saldo.periods import Period
from saldo.quality import accounts, balances, files, keys, loads, postings
from saldo.queries.dates import JANUARY, QUARTER
from saldo.sources.deliveries import read_deliveries
from saldo.sources.ledger import Ledger, read_parquet
from saldo.tables import DETAIL_TABLES, LOAD_LOGS


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding and decoded length of each delivered file."""
    return files.detect_encodings(read_deliveries(spark, data_dir))


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unknown and duplicate columns in the headers of the delivered files."""
    return files.find_header_errors(read_deliveries(spark, data_dir))


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag columns where inference would drop zeros."""
    return files.infer_column_types(read_deliveries(spark, data_dir))


def repeated_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files that would create duplicate rows if loaded."""
    return files.find_duplicate_files(read_deliveries(spark, data_dir))


def report_edit_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Form 101 values that were manually edited between versions of a report file."""
    return files.diff_report_versions(read_deliveries(spark, data_dir))


def profile_detail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts for every column in the detail layer."""
    ledger = Ledger.from_folder(spark, data_dir)
    return loads.profile_columns(
        {table.name: ledger.read(table) for table in DETAIL_TABLES}
    )


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load counts, row counts and throughput per table and day from the audit log."""
    return loads.compute_throughput(read_parquet(spark, data_dir, LOAD_LOGS))


def ambiguous_key_check(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find duplicate rate, opening balance and version keys that make a backfill ambiguous."""
    return keys.find_ambiguous_keys(Ledger.from_folder(spark, data_dir), period)


def account_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each account's version history."""
    return accounts.find_gaps_and_overlaps(Ledger.from_folder(spark, data_dir).accounts)


def compact_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent or overlapping account versions that have identical attributes."""
    return accounts.compact_history(Ledger.from_folder(spark, data_dir).accounts)


def account_attribute_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions whose number, type, currency or dates are invalid or inconsistent."""
    ledger = Ledger.from_folder(spark, data_dir)
    return accounts.find_invalid_attributes(ledger.accounts, ledger.chart)


def deduplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings and count the occurrences of each."""
    return postings.deduplicate_with_counts(
        Ledger.from_folder(spark, data_dir).postings
    )


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings omitted from balances because the account is unknown or not valid that day."""
    ledger = Ledger.from_folder(spark, data_dir)
    return postings.find_orphan_postings(ledger.postings, ledger.accounts)


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting currencies and dates whose exchange rate is missing and defaults to 1."""
    ledger = Ledger.from_folder(spark, data_dir)
    return postings.find_missing_rates(ledger.postings, ledger.rates)


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit and credit totals per day and currency."""
    return postings.compute_control_totals(Ledger.from_folder(spark, data_dir).postings)


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its candidate original postings."""
    return postings.find_reversal_candidates(
        Ledger.from_folder(spark, data_dir).postings
    )


def balance_rollforward_check(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Find accounts whose closing balance does not equal opening balance plus turnover."""
    ledger = Ledger.from_folder(spark, data_dir).without_rates()
    return balances.find_rollforward_breaks(
        compute_ledger_balance_spans(ledger, period),
        compute_balances_before(ledger, period),
        credit_side_turnover(ledger),
        period,
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Find the contiguous date ranges in which an account's balance was negative."""
    ledger = Ledger.from_folder(spark, data_dir).without_rates()
    return balances.find_negative_balance_periods(
        compute_ledger_balance_spans(ledger, period), period
    )
