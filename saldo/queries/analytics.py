"""Analytical queries for balances, turnover and money flows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.analytics import (
    activity,
    balances,
    flows,
    sampling,
    sketches,
    statements,
    turnover,
)
from saldo.analytics.components import find_linked_accounts
from saldo.operators.balances import (
    compute_balances_before,
    compute_ledger_balance_spans,
)
from saldo.operators.turnover import credit_side_turnover
from saldo.periods import Period
from saldo.queries.dates import JANUARY, QUARTER
from saldo.sources.ledger import Ledger


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance."""
    ledger = Ledger.from_folder(spark, data_dir)
    return balances.compute_average_balances(
        compute_ledger_balance_spans(ledger, period)
    )


def revalued_balances(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Compare foreign-currency closing balances at the closing rate with rouble book values."""
    ledger = Ledger.from_folder(spark, data_dir)
    spans = compute_ledger_balance_spans(ledger, period, ["currency_rk"])
    return balances.revalue_balances(spans, ledger.rates, period.end)


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Compute the bank's daily assets, liabilities and net position in each currency."""
    ledger = Ledger.from_folder(spark, data_dir)
    return balances.compute_currency_positions(
        compute_ledger_balance_spans(ledger, period, ["currency_code"])
    )


def balance_workings(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Break down each daily balance into the previous balance, turnover and net movement."""
    ledger = Ledger.from_folder(spark, data_dir).without_rates()
    return balances.explain_balances(
        compute_ledger_balance_spans(ledger, period),
        compute_balances_before(ledger, period),
        credit_side_turnover(ledger),
        period,
    )


def trial_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly double-entry turnover by ledger account, with subtotals and a grand total."""
    return turnover.compute_trial_balance(Ledger.from_folder(spark, data_dir))


def monthly_ledger_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover per ledger account for rouble, foreign-currency and all accounts."""
    return turnover.compute_ledger_turnover(Ledger.from_folder(spark, data_dir))


def top_accounts_per_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by credit turnover for each ledger account and month."""
    return turnover.get_top_accounts(Ledger.from_folder(spark, data_dir))


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover for each pair of debit and credit ledger accounts."""
    return turnover.compute_ledger_correspondence(Ledger.from_folder(spark, data_dir))


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credit turnover per account, with rolling sums of the prior 7 and 30 days."""
    return turnover.compute_rolling_credit(Ledger.from_folder(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's entries with their counterparties and running totals."""
    return statements.build_statements(Ledger.from_folder(spark, data_dir).postings)


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = QUARTER.end
) -> DataFrame:
    """Find open accounts with no postings for at least 30 days as of ``day``."""
    ledger = Ledger.from_folder(spark, data_dir)
    return activity.find_dormant_accounts(ledger.accounts, ledger.postings, day)


def account_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by postings, for independent reconciliation."""
    return find_linked_accounts(Ledger.from_folder(spark, data_dir).postings)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the money flow graph."""
    return flows.compute_pagerank(Ledger.from_folder(spark, data_dir))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds for up to four hops from accounts missing from the account table."""
    return flows.trace_funds_from_unknown_accounts(Ledger.from_folder(spark, data_dir))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers for each account, per month and overall."""
    return sketches.estimate_payer_counts(Ledger.from_folder(spark, data_dir).postings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per currency and month."""
    return sketches.estimate_amount_quantiles(
        Ledger.from_folder(spark, data_dir).postings
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear on either side of at least 0.2% of all postings."""
    return sketches.find_frequent_accounts(Ledger.from_folder(spark, data_dir).postings)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of about 1,000 postings, weighted by rouble value."""
    return sampling.sample_weighted_by_value(Ledger.from_folder(spark, data_dir))
