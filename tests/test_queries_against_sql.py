"""Compare each query with its DuckDB reference SQL on the sample and edge-case datasets."""

import pytest

from saldo.queries import (
    analytics,
    analytics_sql,
    loading,
    loading_sql,
    lookups,
    lookups_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    loading.create_warehouse_tables: loading_sql.WAREHOUSE_INVENTORY,
    loading.append_load_audit: loading_sql.CONTINUED_AUDIT_TRAIL,
    loading.conform_account_rows: loading_sql.CONFORMED_ACCOUNT_ROWS,
    loading.account_version_upsert: loading_sql.MERGED_ACCOUNTS,
    loading.export_table_csv: loading_sql.STAGED_ROWS_EMPTY_AS_NULL,
    loading.database_append_and_read: loading_sql.ALL_ACCOUNTS,
    marts.opening_balance: marts_sql.OPENING_BALANCES,
    marts.daily_turnover: marts_sql.ONE_DAY_TURNOVER,
    marts.daily_balance: marts_sql.FIRST_DAY_BALANCES,
    marts.turnover_backfill: marts_sql.ALL_DAYS_TURNOVER,
    marts.mart_backfill: marts_sql.JANUARY_BALANCES,
    marts.mart_backfill_resume: marts_sql.QUARTER_BALANCES,
    marts.replace_mart_days: marts_sql.TURNOVER_WITHOUT_WITHDRAWN_LOADS,
    marts.late_posting_restatement: marts_sql.RESTATED_BALANCES,
    marts.double_entry_turnover: marts_sql.DOUBLE_ENTRY_TURNOVER,
    marts.interval_rate_turnover: marts_sql.INTERVAL_RATE_TURNOVER,
    marts.account_currency_turnover: marts_sql.ACCOUNT_CURRENCY_TURNOVER,
    reports.f101_report: reports_sql.JANUARY_FORM_101,
    reports.f101_quarter: reports_sql.QUARTER_FORM_101,
    reports.f101_export_import: reports_sql.JANUARY_FORM_101_COPY,
    reports.restore_marts_from_csv: reports_sql.RESTORED_MARTS,
    reports.replace_report_period: reports_sql.RESTATED_JANUARY_AND_TIMELY_FEBRUARY,
    reports.f101_report_counted_once: reports_sql.FORM_101_DEDUPLICATED,
    reports.account_period_summary: reports_sql.ACCOUNT_SUMMARIES,
    lookups.postings_of_day: lookups_sql.ONE_DAY_POSTINGS,
    lookups.postings_of_period: lookups_sql.JANUARY_POSTINGS,
    lookups.accounts_valid_on_date: lookups_sql.MONTH_END_VERSIONS,
    lookups.accounts_valid_in_period: lookups_sql.JANUARY_VERSIONS,
    lookups.account_chapter_lookup: lookups_sql.VERSION_CHAPTERS,
    lookups.convert_postings_to_roubles: lookups_sql.POSTINGS_IN_ROUBLES,
    lookups.report_periods: lookups_sql.REPORT_PERIODS,
    lookups.bound_sql_query: lookups_sql.JANUARY_POSTINGS_TO_LIABILITIES,
    quality.repeated_file_check: quality_sql.DUPLICATE_FILES,
    quality.profile_detail_tables: quality_sql.COLUMN_PROFILES,
    quality.load_throughput: quality_sql.LOAD_THROUGHPUT,
    quality.ambiguous_key_check: quality_sql.AMBIGUOUS_KEYS,
    quality.account_gaps_and_overlaps: quality_sql.GAPS_AND_OVERLAPS,
    quality.compact_account_history: quality_sql.COMPACT_ACCOUNTS,
    quality.account_attribute_check: quality_sql.INVALID_ATTRIBUTES,
    quality.deduplicate_postings: quality_sql.DISTINCT_POSTINGS_WITH_COUNTS,
    quality.orphan_postings: quality_sql.ORPHAN_POSTINGS,
    quality.rate_coverage_gaps: quality_sql.MISSING_RATES,
    quality.daily_control_totals: quality_sql.CONTROL_TOTALS,
    quality.match_reversals: quality_sql.REVERSAL_CANDIDATES,
    quality.balance_rollforward_check: quality_sql.ROLLFORWARD_BREAKS,
    quality.negative_balance_spells: quality_sql.NEGATIVE_BALANCE_PERIODS,
    analytics.average_daily_balance: analytics_sql.AVERAGE_BALANCES,
    analytics.revalued_balances: analytics_sql.REVALUED_BALANCES,
    analytics.currency_position: analytics_sql.CURRENCY_POSITIONS,
    analytics.balance_workings: analytics_sql.BALANCE_BREAKDOWN,
    analytics.trial_balance_rollup: analytics_sql.TRIAL_BALANCE,
    analytics.monthly_ledger_turnover: analytics_sql.LEDGER_TURNOVER,
    analytics.top_accounts_per_ledger: analytics_sql.TOP_ACCOUNTS,
    analytics.ledger_correspondence: analytics_sql.LEDGER_CORRESPONDENCE,
    analytics.rolling_turnover: analytics_sql.ROLLING_CREDIT,
    analytics.account_statements: analytics_sql.ACCOUNT_STATEMENTS,
    analytics.dormant_accounts: analytics_sql.DORMANT_ACCOUNTS,
    analytics.account_flow_components: analytics_sql.LINKED_ACCOUNTS,
    analytics.trace_funds: analytics_sql.FUNDS_FROM_UNKNOWN_ACCOUNTS,
    streams.stream_posting_dedup: streams_sql.DISTINCT_POSTINGS,
    streams.stream_daily_turnover: streams_sql.TURNOVER_BY_CURRENCY,
    streams.stream_account_balances: streams_sql.CLOSING_BALANCES,
    streams.stream_ledger_turnover: analytics_sql.LEDGER_TURNOVER,
    streams.stream_arrival_monitor: streams_sql.HOURLY_ARRIVALS,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_QUERY[query])


def test_flow_rank_matches_reference_sql_with_tight_tolerance(spark, data_dir):
    ranks_df = analytics.account_flow_rank(spark, data_dir)
    assert_matches_sql(ranks_df, data_dir, analytics_sql.FLOW_RANKS, tolerance=1e-14)
