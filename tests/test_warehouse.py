"""Tests for warehouse consistency when jobs are rerun, fail, or are interrupted."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from saldo.periods import Period
from saldo.plans.ingest import load_rows
from saldo.plans.stages import StageFailed
from saldo.plans.upkeep import compact
from saldo.sources import paths
from saldo.sources.batch_log import BatchLog, ConcurrentLoadError
from saldo.sources.warehouse import Warehouse
from saldo.tables import ACCOUNTS, BALANCE_MART, LOAD_LOGS, POSTINGS
from tests.support import (
    assert_same_rows,
    with_failing_column,
    make_dataframe,
    january_date,
    make_posting,
    reopen_warehouse,
    make_account_version,
)

THREE_DAY_ROWS = [(january_date(day), 1, 1.0, 1.0) for day in (1, 2, 3)]


@pytest.fixture
def filled(spark, warehouse):
    df = make_dataframe(spark, BALANCE_MART, THREE_DAY_ROWS)
    warehouse.replace_days(BALANCE_MART, df, Period(january_date(1), january_date(3)))
    return warehouse


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, filled):
    new_rows = [(january_date(2), 7, 2.0, 2.0)]
    filled.replace_days(
        BALANCE_MART,
        make_dataframe(spark, BALANCE_MART, new_rows),
        [january_date(2), january_date(3), january_date(4)],
    )
    assert_same_rows(filled.read(BALANCE_MART), [THREE_DAY_ROWS[0], *new_rows])
    assert_same_rows(
        reopen_warehouse(filled).read(BALANCE_MART), [THREE_DAY_ROWS[0], *new_rows]
    )


def test_replace_days_with_empty_input_clears_partition(spark, filled):
    filled.replace_days(
        BALANCE_MART, make_dataframe(spark, BALANCE_MART, []), [january_date(1)]
    )
    assert_same_rows(filled.read(BALANCE_MART), THREE_DAY_ROWS[1:])


def test_replace_days_preserves_existing_rows_on_failure(filled):
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = with_failing_column(filled.read(BALANCE_MART), "balance_out")
        filled.replace_days(
            BALANCE_MART, failing_df, Period(january_date(1), january_date(3))
        )
    assert_same_rows(filled.read(BALANCE_MART), THREE_DAY_ROWS)


def test_replace_days_rejects_rows_outside_target_partitions(spark, filled):
    out_of_range_df = make_dataframe(
        spark, BALANCE_MART, [(january_date(3), 9, 0.0, 0.0)]
    )
    with pytest.raises(Exception, match="outside the days"):
        filled.replace_days(BALANCE_MART, out_of_range_df, [january_date(2)])
    assert_same_rows(filled.read(BALANCE_MART), THREE_DAY_ROWS)


def test_marked_days_persist_after_reopening(filled):
    filled.mark_days(BALANCE_MART, Period(january_date(3), january_date(5)))
    assert reopen_warehouse(filled).stored_days(BALANCE_MART) == set(
        Period(january_date(1), january_date(5))
    )


def test_batch_is_visible_only_after_commit(spark, warehouse):
    with warehouse.load_batch() as append:
        assert (
            append(
                ACCOUNTS,
                make_dataframe(
                    spark, ACCOUNTS, [make_account_version(1, january_date(1))] * 2
                ),
            )
            == 2
        )
        pre_commit_df = warehouse.read(ACCOUNTS)
    assert pre_commit_df.count() == 0
    assert warehouse.read(ACCOUNTS).count() == 2


def test_aborted_batch_is_never_visible(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.load_batch() as append:
        append(
            POSTINGS,
            make_dataframe(
                spark,
                POSTINGS,
                [
                    make_posting(january_date(1), 1, 2),
                    make_posting(january_date(2), 1, 2),
                ],
            ),
        )
        append(
            ACCOUNTS,
            make_dataframe(spark, ACCOUNTS, [make_account_version(1, january_date(1))]),
        )
        raise KeyboardInterrupt

    restarted = reopen_warehouse(warehouse)
    with restarted.load_batch() as append:
        append(
            POSTINGS,
            make_dataframe(spark, POSTINGS, [make_posting(january_date(2), 3, 4)]),
        )
    assert_same_rows(restarted.read(POSTINGS), [make_posting(january_date(2), 3, 4)])
    assert restarted.read(ACCOUNTS).count() == 0


def test_batch_rejects_second_append_to_same_table(spark, warehouse):
    df = make_dataframe(spark, ACCOUNTS, [make_account_version(1, january_date(1))])
    with pytest.raises(ValueError), warehouse.load_batch() as append:
        append(ACCOUNTS, df)
        append(ACCOUNTS, df)


def accounts(spark, *keys):
    return make_dataframe(
        spark, ACCOUNTS, [make_account_version(key, january_date(1)) for key in keys]
    )


@pytest.mark.parametrize("winner", [0, 1])
def test_second_concurrent_commit_fails_without_exposing_rows(spark, warehouse, winner):
    batches = [
        writer.load_batch() for writer in (warehouse, reopen_warehouse(warehouse))
    ]
    for key, batch in enumerate(batches):
        batch.__enter__()(ACCOUNTS, accounts(spark, key))
    batches[winner].__exit__(None, None, None)
    with pytest.raises(ConcurrentLoadError):
        batches[1 - winner].__exit__(None, None, None)

    with warehouse.load_batch() as append:
        append(ACCOUNTS, accounts(spark, 2))
    assert_same_rows(
        reopen_warehouse(warehouse).read(ACCOUNTS).select("account_rk"),
        [(winner,), (2,)],
    )


def test_reads_partitions_loaded_by_another_writer(spark, warehouse):
    for day, writer in enumerate((warehouse, reopen_warehouse(warehouse)), 1):
        load_rows(
            writer,
            POSTINGS,
            make_dataframe(spark, POSTINGS, [make_posting(january_date(day), 1, 2)]),
        )
    assert warehouse.read(POSTINGS).count() == 2
    assert_same_rows(warehouse.read(LOAD_LOGS).select("log_id"), [(1,), (2,)])


def test_exactly_one_concurrent_marker_publish_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        publish_results = list(
            pool.map(lambda n: paths.publish(spark, f"{tmp_path}/1", str(n)), range(8))
        )
    assert publish_results.count(True) == 1
    assert paths.read_published(spark, f"{tmp_path}/1") == str(
        publish_results.index(True)
    )


def test_batch_log_finds_latest_commit_marker(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_id in range(1, 20):
        log.publish(log.latest(), last_batch=batch_id)
        assert BatchLog(spark, str(tmp_path)).latest().last_batch == batch_id


def test_rewrite_can_delete_all_rows_of_earlier_batch(spark, warehouse):
    for account_key in (1, 2):
        with warehouse.load_batch() as append:
            append(ACCOUNTS, accounts(spark, account_key))
    with warehouse.rewrite_batch(ACCOUNTS) as batch:
        retained_df = warehouse.read(ACCOUNTS).filter(col("account_rk") != 1)
        batch.replace(ACCOUNTS, retained_df.union(accounts(spark, 3)))
    assert_same_rows(
        warehouse.read(ACCOUNTS),
        [
            make_account_version(2, january_date(1)),
            make_account_version(3, january_date(1)),
        ],
    )


def test_compaction_recovers_from_interrupted_partition_swap(
    spark, warehouse, monkeypatch
):
    batches = [
        [make_posting(january_date(day), batch_id, 2) for day in range(1, batch_id + 1)]
        for batch_id in (1, 2, 3)
    ]
    for rows in batches:
        load_rows(warehouse, POSTINGS, make_dataframe(spark, POSTINGS, rows))
    loaded_rows = sum(batches, [])
    load_logs = warehouse.read(LOAD_LOGS).collect()
    (already_compact_file,) = (
        f for f in warehouse.read(POSTINGS).inputFiles() if "=2018-01-03" in f
    )

    def clear_partitions_and_interrupt(table, df, days):
        Warehouse.replace_days(warehouse, table, df.limit(0), days)
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse, "replace_days", clear_partitions_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        compact(warehouse, POSTINGS, before=january_date(2))
    restarted = reopen_warehouse(warehouse)
    assert_same_rows(restarted.read(POSTINGS), loaded_rows)
    with pytest.raises(StageFailed, match="being rewritten"):
        load_rows(restarted, POSTINGS, make_dataframe(spark, POSTINGS, batches[0]))

    assert [compact(restarted, POSTINGS) for _ in range(2)] == [2, 0]
    files = restarted.read(POSTINGS).inputFiles()
    assert len(files) == 3 and already_compact_file in files
    assert_same_rows(restarted.read(LOAD_LOGS), load_logs)
    load_rows(restarted, POSTINGS, make_dataframe(spark, POSTINGS, batches[0]))
    assert_same_rows(restarted.read(POSTINGS), loaded_rows + batches[0])


def test_two_warehouses_cannot_share_a_prefix(spark, filled, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), filled.prefix).create(BALANCE_MART)


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/Новая папка's", f"t{uuid.uuid4().hex}_")
    warehouse.replace_days(
        BALANCE_MART,
        make_dataframe(spark, BALANCE_MART, THREE_DAY_ROWS[:1]),
        [january_date(1)],
    )
    assert_same_rows(reopen_warehouse(warehouse).read(BALANCE_MART), THREE_DAY_ROWS[:1])
