"""Tests for stream restarts, checkpoint recovery and idempotent micro-batch replay."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from saldo.operators.turnover import credit_side_turnover
from saldo.plans.ingest import reconcile_loads
from saldo.plans.marts import build_marts
from saldo.queries import analytics_sql, marts_sql, streams_sql
from saldo.queries.dates import FEBRUARY, JANUARY
from saldo.session import default_setting
from saldo.sources.ledger import Ledger
from saldo.streaming import inbox, loads, marts, totals
from saldo.tables import CHART, DELIVERIES, POSTINGS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    january_date,
    make_ledger,
    make_posting,
    reopen_warehouse,
    read_stored_rows,
)

JOBS = {
    "turnover": (
        marts.maintain_turnover,
        marts.LIVE_TURNOVER.read,
        streams_sql.TURNOVER_BY_CURRENCY,
    ),
    "ledger turnover": (
        marts.maintain_ledger_turnover,
        marts.LIVE_LEDGER_TURNOVER.read,
        analytics_sql.LEDGER_TURNOVER,
    ),
    "balances": (
        lambda *args: marts.maintain_closing_balances(*args, JANUARY),
        marts.LIVE_BALANCES.read,
        streams_sql.CLOSING_BALANCES,
    ),
    "arrivals": (
        lambda warehouse, _, postings: marts.monitor_arrivals(warehouse, postings),
        lambda warehouse: marts.LIVE_ARRIVALS.read(warehouse).drop("month_start"),
        streams_sql.HOURLY_ARRIVALS,
    ),
    "postings": (
        lambda warehouse, _, postings: loads.load_posting_stream(warehouse, postings),
        lambda warehouse: warehouse.read(POSTINGS).drop("loaded_at"),
        streams_sql.DISTINCT_POSTINGS,
    ),
}


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once, after the second micro-batch is applied but before Spark commits it."""
    failing_batch_ids = [1]

    def start_with_failure(stream, warehouse, name, apply_batch, every):
        def apply_and_fail_once(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.clear()
                raise RuntimeError("made-up stop")

        return inbox.start(stream, warehouse, name, apply_and_fail_once, every)

    monkeypatch.setattr(marts, "start", start_with_failure)
    monkeypatch.setattr(loads, "start", start_with_failure)


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("job", JOBS)
def test_postings_are_processed_exactly_once_across_restart(
    spark, warehouse, odd_dir, tmp_path, job
):
    start_query, read_result, expected_sql = JOBS[job]
    ledger = Ledger.from_folder(spark, odd_dir)
    rows = [tuple(row.values()) for row in read_stored_rows(odd_dir, POSTINGS)]
    random.Random(0).shuffle(rows)
    posting_stream = inbox.read_inbox(spark, str(tmp_path), POSTINGS, files_per_batch=1)

    def write_inbox_file(part):
        pq.write_table(
            make_arrow_table(POSTINGS, rows[part::3]), tmp_path / f"{part}.parquet"
        )

    write_inbox_file(0)
    write_inbox_file(1)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        start_query(warehouse, ledger, posting_stream).awaitTermination()

    write_inbox_file(2)
    restarted = reopen_warehouse(warehouse)
    start_query(restarted, ledger, posting_stream).awaitTermination()
    assert_matches_sql(read_result(restarted), odd_dir, expected_sql)


@pytest.mark.usefixtures("stop_after_second_batch")
def test_files_are_loaded_exactly_once_across_restart(spark, warehouse, tmp_path):
    for index, text in enumerate(["chapter\nА\nБ", "chapter\nВ", "unknown\nГ"]):
        deliveries = make_arrow_table(DELIVERIES, [make_delivery(index, CHART, text)])
        pq.write_table(deliveries, tmp_path / f"{index}.parquet")
    deliveries = inbox.read_inbox(spark, str(tmp_path), DELIVERIES, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        loads.load_file_stream(warehouse, deliveries).awaitTermination()

    restarted = reopen_warehouse(warehouse)
    loads.load_file_stream(restarted, deliveries).awaitTermination()
    assert_same_rows(reconcile_loads(restarted, [CHART]), [(CHART.name, 2, 1, 3, 3)])


@pytest.mark.parametrize("stored", [True, False])
def test_balances_carry_forward_from_previous_month(spark, warehouse, odd_dir, stored):
    ledger = Ledger.from_folder(spark, odd_dir)
    if stored:
        build_marts(warehouse, ledger, JANUARY)
    posting_stream = inbox.replay(ledger.postings, POSTINGS, "loaded_at")
    query = marts.maintain_closing_balances(warehouse, ledger, posting_stream, FEBRUARY)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    expected_sql = f"{marts_sql.QUARTER_BALANCES} WHERE on_date = DATE '{FEBRUARY.end}'"
    assert_matches_sql(marts.LIVE_BALANCES.read(warehouse), odd_dir, expected_sql)


def add_batch(warehouse, batch_id, *days, stream_id="first"):
    ledger = make_ledger(
        warehouse.spark,
        {POSTINGS: [make_posting(january_date(day), 1, 2) for day in days]},
    )
    marts.LIVE_TURNOVER.add(
        warehouse, credit_side_turnover(ledger), "test", stream_id, batch_id
    )


def read_credit_amounts(warehouse):
    rows = marts.LIVE_TURNOVER.read(warehouse).collect()
    return sorted((row.on_date.day, row.credit_amount) for row in rows)


def test_late_posting_does_not_rewrite_files_until_compaction(warehouse):
    def list_data_files():
        return set(warehouse.read(marts.LIVE_TURNOVER.table).inputFiles())

    add_batch(warehouse, 0, 1, 2)
    initial_files = list_data_files()
    add_batch(warehouse, 1, 1)
    assert initial_files < list_data_files() and read_credit_amounts(warehouse) == [
        (1, 2),
        (2, 1),
    ]

    marts.LIVE_TURNOVER.fold(warehouse)
    add_batch(warehouse, 1, 1)
    assert len(list_data_files()) == 2 and len(initial_files & list_data_files()) == 1
    assert read_credit_amounts(warehouse) == [(1, 2), (2, 1)]


def test_stream_with_lost_checkpoint_is_rejected_until_totals_are_reset(warehouse):
    add_batch(warehouse, 0, 1)
    add_batch(warehouse, 1, 1)
    with pytest.raises(totals.StreamMismatchError):
        add_batch(warehouse, 0, 1, 1, stream_id="second")
    marts.LIVE_TURNOVER.reset(warehouse)
    add_batch(warehouse, 0, 1, 1, stream_id="second")
    add_batch(warehouse, 1, 1, stream_id="second")
    assert read_credit_amounts(warehouse) == [(1, 3)]


def test_duplicate_lookup_does_not_shuffle_stored_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(loads, "PER_SCAN", 2)
    stored_df = Ledger.from_folder(spark, odd_dir).postings
    incoming_rows = stored_df.limit(5).collect()
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        candidates_df = loads.find_duplicate_candidates(
            stored_df, make_dataframe(spark, POSTINGS, incoming_rows)
        )
        assert {row[:-1] for row in candidates_df.collect()} == {
            row[:-1] for row in incoming_rows
        }
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_batch_is_deduplicated_exactly_with_bounded_broadcast(
    warehouse, monkeypatch
):
    broadcast_row_counts = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    def append_postings(keys):
        postings_df = make_dataframe(
            warehouse.spark,
            POSTINGS,
            [make_posting(january_date(9), key, key) for key in keys],
        )
        return loads.append_new_postings(warehouse, postings_df)

    assert append_postings(range(300)) == 300
    monkeypatch.setattr(loads, "PER_SCAN", 10)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    assert append_postings([*range(200, 500), 499]) == 200
    assert 0 < sum(broadcast_row_counts) <= 10
    stored_rows = warehouse.read(POSTINGS).collect()
    assert sorted(row.credit_account_rk for row in stored_rows) == list(range(500))
