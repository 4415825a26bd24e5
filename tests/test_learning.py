"""Tests for the ML models, using held-out rows of the large sample and small synthetic ledgers."""

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from saldo.learning.account_types import predict_account_types
from saldo.learning.charsets import predict_charsets
from saldo.learning.segments import account_segments
from saldo.learning.unusual import posting_scores
from saldo.queries import learning
from saldo.queries.common_sql import (
    ENTRIES_CTE,
    RATED_POSTINGS_CTE,
    date_range_sql,
    statement,
)
from saldo.queries.dates import MARCH
from saldo.sources.ledger import Ledger
from saldo.tables import ACCOUNTS, CHART, DELIVERIES, POSTINGS
from tests.support import (
    assert_matches_sql,
    make_delivery,
    make_dataframe,
    january_date,
    make_ledger,
    make_posting,
    read_stored_rows,
    make_account_version,
)

ACCOUNT_FEATURES_SQL = statement(
    ENTRIES_CTE,
    """SELECT account_rk, count(*) AS entries, avg((side = 'credit')::INT) AS credit_share,
              avg(coalesce(abs(amount * rate), 0)) AS mean_amount_rub
       FROM entries GROUP BY ALL""",
)

LABELS_SQL = """
SELECT account_rk, if(len(types) = 1, types[1], NULL) AS label,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN account_rk % 4 = 0 THEN 'test' ELSE 'train'
       END AS split
FROM (SELECT account_rk, list(DISTINCT char_type) FILTER (char_type IN ('А', 'П')) AS types
      FROM md_account_d GROUP BY ALL)"""

ACTUALS_AND_BASELINES_SQL = statement(
    RATED_POSTINGS_CTE,
    """booked AS (
        SELECT ledger_account, oper_date, coalesce(sum(credit_amount * rate), 0) AS amount
        FROM rated JOIN (SELECT account_rk, left(max(account_number), 5) AS ledger_account
                         FROM md_account_d GROUP BY ALL) ON account_rk = credit_account_rk
        WHERE ledger_account IS NOT NULL GROUP BY ALL)""",
    f"""SELECT t.ledger_account, on_date, coalesce(amount, 0) AS actual, baseline
        FROM (SELECT ledger_account, sum(amount) / 59 AS baseline FROM booked
              WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28' GROUP BY ALL) t
        JOIN {date_range_sql(MARCH)} ON true
        LEFT JOIN booked b ON b.ledger_account = t.ledger_account AND oper_date = on_date""",
)


def test_charset_accuracy_on_held_out_files(spark, large_sample_dir):
    files = read_stored_rows(large_sample_dir, DELIVERIES)
    labels = {file["file_id"]: file["declared_charset"] for file in files}
    rows = learning.learn_file_charset(spark, large_sample_dir).collect()
    assert sorted(row.file_id for row in rows) == sorted(
        file["file_id"] for file in files if not file["content"].isascii()
    )
    correct_by_charset = defaultdict(list)
    for row in rows:
        if row.split == "test":
            correct_by_charset[labels[row.file_id]].append(
                row.predicted_charset == labels[row.file_id]
            )
    assert (
        len(correct_by_charset) == 5
        and mean(map(mean, correct_by_charset.values())) >= 0.9
    )


@pytest.mark.parametrize("label", [None, "koi8-r"])
def test_charset_prediction_with_fewer_than_two_labels(spark, label):
    file_id, name, target, arrival_time, _, content = make_delivery(1, CHART, "счёт")
    files = [
        (file_id, name, target, arrival_time, label, content),
        make_delivery(2, CHART, "я"),
    ]
    rows = predict_charsets(make_dataframe(spark, DELIVERIES, files)).collect()
    assert [row.predicted_charset for row in rows] == [label, label]


def test_account_type_accuracy_on_held_out_accounts(spark, sample_dir):
    held_out = (
        learning.learn_account_type(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    assert len(held_out) >= 200
    assert mean(row.predicted_type == row.label for row in held_out) >= 0.85


def test_every_account_is_labelled_and_scored(spark, data_dir):
    result = learning.learn_account_type(spark, data_dir)
    assert_matches_sql(
        result.select("account_rk", "label", "split"), data_dir, LABELS_SQL
    )
    for row in result.collect():
        assert 0 <= row.asset_probability <= 1
        assert row.predicted_type == ("А" if row.asset_probability >= 0.5 else "П")


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir):
    ledger = Ledger.from_folder(spark, sample_dir)
    flipped_labels_df = ledger.accounts.withColumn(
        "char_type",
        expr("if(account_rk % 4 = 0, translate(char_type, 'АП', 'ПА'), char_type)"),
    )
    original_predictions, flipped_predictions = (
        sorted(
            predict_account_types(accounts_df, ledger.postings).drop("label").collect()
        )
        for accounts_df in (ledger.accounts, flipped_labels_df)
    )
    assert original_predictions == flipped_predictions


def test_account_type_prediction_with_single_label(spark):
    ledger = make_ledger(
        spark,
        {
            ACCOUNTS: [
                make_account_version(1, january_date(1)),
                make_account_version(2, january_date(1), char_type="A"),
            ]
        },
    )
    rows = predict_account_types(ledger.accounts, ledger.postings).collect()
    assert [row.predicted_type for row in rows] == ["А", "А"]


def test_forecast_covers_every_ledger_account_and_day(spark, data_dir):
    result = learning.forecast_ledger_turnover(spark, data_dir)
    assert_matches_sql(result.drop("forecast"), data_dir, ACTUALS_AND_BASELINES_SQL)
    assert all(0 <= row.forecast < float("inf") for row in result.collect())


def test_forecast_outperforms_constant_baseline(spark, large_sample_dir):
    rows = learning.forecast_ledger_turnover(spark, large_sample_dir).collect()
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error <= 0.7 * sum(abs(row.baseline - row.actual) for row in rows)


def test_segmentation_features_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        learning.segment_accounts(spark, data_dir).drop("segment"),
        data_dir,
        ACCOUNT_FEATURES_SQL,
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = learning.segment_accounts(spark, sample_dir).collect()
    segments = np.array([row.segment for row in rows])
    features = np.array(
        [
            (np.log1p(row.entries), row.credit_share, np.log1p(row.mean_amount_rub))
            for row in rows
        ]
    )
    features /= features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (
        (features - features.mean(0)) ** 2
    ).sum()


def test_accounts_with_identical_features_share_a_segment(spark):
    ledger = make_ledger(
        spark,
        {
            POSTINGS: [
                make_posting(january_date(9), 1, 2),
                make_posting(january_date(9), 2, 1),
            ]
        },
    )
    assert [row.segment for row in account_segments(ledger).collect()] == [0, 0]


def test_every_posting_is_scored_once(spark, data_dir):
    result = learning.score_unusual_postings(spark, data_dir)
    assert_matches_sql(
        result.select(POSTINGS.columns), data_dir, "SELECT * FROM ft_posting_f"
    )
    assert all(
        0 <= row.score < float("inf") for row in result.select("score").collect()
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    weekdays = [
        day
        for day in (january_date(1) + timedelta(n) for n in range(90))
        if day.weekday() < 5
    ]
    normal_postings = [
        make_posting(day, 1, 2, credit=1000.0 + day.day) for day in weekdays
    ]
    anomalies = {
        make_posting(january_date(10), 1, 2, credit=900_000.0): "amount",
        make_posting(january_date(11), 1, 66, credit=1010.0): "counterparty",
        make_posting(
            january_date(14), 1, 2, credit=1010.0, loaded_at=datetime(2018, 2, 20)
        ): "timing",
    }
    # A merchant is paid by new counterparties every day, so they are not anomalous for it.
    merchant_postings = [
        make_posting(day, 5, 100 + n, credit=20.0) for n, day in enumerate(weekdays)
    ]
    accounts = [
        make_account_version(1, january_date(1), number="40702"),
        make_account_version(5, january_date(1), number="40802"),
    ]
    ledger = make_ledger(
        spark,
        {
            POSTINGS: [*normal_postings, *anomalies, *merchant_postings],
            ACCOUNTS: accounts,
        },
    )

    ranked = posting_scores(ledger).orderBy(desc("score")).collect()
    assert {row[:7]: row.main_reason for row in ranked[:3]} == anomalies
    assert ranked[0].needs_review and not any(row.needs_review for row in ranked[3:])
