"""Test sketch-based estimates and audit sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from saldo.analytics.sampling import COPY_BLOCK_SIZE, sample_weighted_by_value
from saldo.analytics.sketches import find_frequent_accounts
from saldo.queries import analytics
from saldo.queries.common_sql import ENTRIES_CTE, RATED_POSTINGS_CTE, statement
from saldo.sources.ledger import Ledger
from saldo.tables import POSTINGS
from tests.support import january_date, make_ledger, make_posting, run_sql

INCLUSION_PROBABILITIES_SQL = statement(
    RATED_POSTINGS_CTE,
    """SELECT * EXCLUDE (rate, rate_found, size), least(1000 * size / sum(size) OVER (), 1)
       FROM (SELECT *, coalesce(abs(credit_amount * rate), 0) AS size FROM rated)""",
)


def test_approx_payer_counts_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT credit_account_rk, date_trunc('month', oper_date)::DATE AS month, count(*),
                  count(DISTINCT debet_account_rk)
           FROM ft_posting_f GROUP BY credit_account_rk, ROLLUP (month)""",
    )
    rows = analytics.approx_counterparties(spark, data_dir).collect()
    estimates = {row[:3]: row.payers for row in rows}
    assert len(rows) == len(exact)
    errors = [(abs(estimates[row[:3]] - row[3]), row[3]) for row in exact]
    assert all(error <= max(3, 0.15 * payers) for error, payers in errors)
    assert sum(
        error <= max(1, 0.05 * payers) for error, payers in errors
    ) >= 0.95 * len(errors)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT currency_rk, date_trunc('month', oper_date)::DATE, list_sort(list(credit_amount))
           FROM ft_posting_f WHERE credit_amount IS NOT NULL GROUP BY ALL""",
    )
    rows = {
        row[:2]: row
        for row in analytics.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(rows) == len(groups)
    for currency, month, amounts in groups:
        row, size = rows[currency, month], len(amounts)
        assert row.amounts == size
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_frequent_accounts_are_exactly_those_meeting_threshold(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        statement(
            ENTRIES_CTE,
            """SELECT side, account_rk, count(*), (SELECT count(*) FROM ft_posting_f) AS total
               FROM entries GROUP BY side, account_rk HAVING count(*) * 500 >= total""",
        ),
    )
    actual = analytics.approx_busiest_accounts(spark, data_dir).collect()
    assert exact and sorted(map(tuple, actual)) == sorted(exact)


def test_finds_frequent_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    postings_df = spark.range(1_000_000).selectExpr(
        "if(id % 500 = 0, -1, if(id % 1001 = 1, -2, id)) AS credit_account_rk",
        "id AS debet_account_rk",
        "1d AS credit_amount",
        "1d AS debet_amount",
    )
    assert find_frequent_accounts(postings_df).collect() == [
        ("credit", -1, 2000, 1_000_000)
    ]


def test_sample_matches_inclusion_probabilities(spark, data_dir):
    _, population = run_sql(data_dir, INCLUSION_PROBABILITIES_SQL)
    probabilities = {row[:7]: row[7] for row in population}
    population_counts = Counter(row[:7] for row in population)
    sample = analytics.audit_sample(spark, data_dir).collect()
    sample_counts = Counter(row[:7] for row in sample)

    assert all(
        0 < row.probability == pytest.approx(probabilities[row[:7]], rel=1e-9)
        for row in sample
    )
    assert sample_counts <= population_counts
    assert all(
        sample_counts[row] == population_counts[row]
        for row, p in probabilities.items()
        if p == 1
    )
    for group_key in (lambda row: None, lambda row: row[0].month, lambda row: row[5]):
        expected = Counter()
        actual = Counter(map(group_key, sample))
        for row in population:
            expected[group_key(row)] += row[7]
        for group, mean in expected.items():
            assert abs(actual[group] - mean) <= 5 + 5 * math.sqrt(mean)


def test_sample_does_not_depend_on_partitioning(spark, sample_dir):
    ledger = Ledger.from_folder(spark, sample_dir)
    repartitioned = ledger.with_postings(ledger.postings.repartition(5))
    first, second = (
        Counter(sample_weighted_by_value(source).collect())
        for source in (ledger, repartitioned)
    )
    assert first == second


def test_duplicate_postings_are_sampled_independently(spark):
    ledger = make_ledger(
        spark,
        {POSTINGS: [make_posting(january_date(9), 1, 2)] * (3 * COPY_BLOCK_SIZE + 1)},
    )
    assert abs(sample_weighted_by_value(ledger).count() - 1000) < 5 * math.sqrt(1000)


def test_postings_with_zero_or_null_credit_are_never_sampled(spark):
    rows = [
        make_posting(january_date(9), 1, 2, credit=0.0),
        make_posting(january_date(9), 1, 2, credit=None),
    ]
    assert sample_weighted_by_value(make_ledger(spark, {POSTINGS: rows})).isEmpty()
