"""The shapes of plans, and the tools that keep a hot key from filling one task."""

import re
import tracemalloc
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from saldo.analytics.components import find_linked_accounts
from saldo.learning import unusual
from saldo.operators import graphs
from saldo.operators.balances import compute_ledger_balance_spans
from saldo.operators.skew import (
    HotKeys,
    join_salted,
    approx_frequent_items,
    add_running_totals,
    add_sequence_numbers,
)
from saldo.operators.turnover import credit_side_turnover
from saldo.operators.versions import BUCKET_DAYS, build_timeline
from saldo.periods import Period
from saldo.plans.setup import move_in
from saldo.quality import postings as checks
from saldo.queries import analytics, lookups, marts, quality, reports
from saldo.queries.dates import JANUARY
from saldo.session import default_setting, materialize, get_shared_folder, work_tables
from saldo.sources import paths
from saldo.sources.deliveries import parse_files
from saldo.sources.layouts import ALL_LAYOUTS
from saldo.sources.ledger import Ledger, read_parquet
from saldo.tables import ACCOUNTS, BALANCE_MART, DELIVERIES, POSTINGS
from tests.support import (
    make_dataframe,
    january_date,
    make_posting,
    make_account_version,
    write_folder,
)


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        analytics.account_statements,
        analytics.ledger_correspondence,
        analytics.top_accounts_per_ledger,
        analytics.trial_balance_rollup,
        lookups.bound_sql_query,
        marts.interval_rate_turnover,
        quality.account_gaps_and_overlaps,
        quality.load_throughput,
        quality.match_reversals,
        reports.f101_report_counted_once,
    ],
)
def test_no_cross_join_python_or_single_partition(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_the_balance_plan_does_not_grow_with_the_period(spark, odd_dir):
    ledger = Ledger.from_folder(spark, odd_dir)
    ten_years = Period(january_date(1), date(2027, 12, 31))
    short, long = (
        get_executed_plan(compute_ledger_balance_spans(ledger, each))
        for each in (JANUARY, ten_years)
    )
    assert short.count("\n") == long.count("\n")


def test_one_day_of_turnover_reads_one_partition_and_not_the_debit_account(
    spark, warehouse
):
    postings = make_dataframe(
        spark, POSTINGS, [make_posting(january_date(day), 1, 2) for day in (8, 9)]
    )
    move_in(warehouse, {POSTINGS: postings})
    plan = get_executed_plan(
        credit_side_turnover(warehouse.ledger().booked_on([january_date(9)]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*oper_date", plan)
    assert "debet_account_rk" not in plan


def test_files_are_split_once_and_never_shuffled(spark, odd_dir):
    plan = get_executed_plan(
        parse_files(read_parquet(spark, odd_dir, DELIVERIES), ALL_LAYOUTS)
    )
    assert "Exchange" not in plan
    assert plan.count(r"(?!\z)") == len({layout.separator for layout in ALL_LAYOUTS})


def test_the_header_check_decodes_each_file_once(spark, odd_dir):
    assert (
        get_executed_plan(quality.check_extract_headers(spark, odd_dir)).count(
            "utf-16le"
        )
        == 1
    )


def test_salting_spreads_only_the_hot_key_and_keeps_every_row(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    hot = HotKeys.find(rows, "key")
    assert list(hot.by_salts.values()) == [[-1]]
    lookup = hot.replicate(rows.select("key").distinct(), "key")
    groups = (
        hot.scatter(rows, "key", "id")
        .join(lookup, ["key", "salt"])
        .groupBy("key", "salt")
    )
    total, largest = groups.count().agg(F.sum("count"), F.max("count")).first()
    assert total == 30_000 and largest < 1000


def test_equal_rows_are_spread_too_and_null_keys_match(spark):
    rows = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    joined = join_salted(rows, rows.distinct().hint("merge"), ["key"])
    tasks = (
        joined.withColumn("task", spark_partition_id())
        .filter("key IS NULL")
        .groupBy("task")
    )
    sizes = [size for _, size in tasks.count().collect()]
    assert sum(sizes) == 10_000 and len(sizes) > 1


def test_a_busy_day_is_written_by_several_tasks(spark, warehouse):
    days = spark.range(100_000, numPartitions=16).selectExpr(
        "DATE '2018-01-01' + int(id < 100) AS on_date",
        "xxhash64(id) AS account_rk",
        "0d AS balance_out",
        "0d AS balance_out_rub",
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        warehouse.replace_days(BALANCE_MART, days, JANUARY)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = Counter(
        file.split("/")[-2] for file in warehouse.read(BALANCE_MART).inputFiles()
    )
    assert files["on_date=2018-01-01"] > 2 and files["on_date=2018-01-02"] == 1


def test_running_totals_carry_across_blocks(spark):
    rows = spark.range(200_000).selectExpr("id", "if(id % 3 = 0, NULL, 1) AS key")
    totals = add_running_totals(rows, ["key"], ["id"], {"total": col("id")})
    found = totals.filter("key IS NULL").toArrow().sort_by("id")["total"].to_pylist()
    assert found == list(accumulate(range(0, 200_000, 3)))


def test_serial_numbers_have_no_gaps(spark):
    numbered = add_sequence_numbers(
        spark.range(100), "id", col("id") < 60, "number"
    ).collect()
    assert Counter(row.number for row in numbered) == Counter(
        [*range(1, 61), *[None] * 40]
    )


def test_a_timeline_of_very_many_versions_has_at_most_one_span_per_day(spark):
    days = Period(january_date(1), january_date(1) + timedelta(BUCKET_DAYS + 30))
    versions = [
        make_account_version(1, start, end, currency=start.toordinal())
        for start in days
        for end in days
    ]
    spans = build_timeline(
        make_dataframe(spark, ACCOUNTS, versions), "account_rk", days, ["currency_rk"]
    )
    assert sorted(spans.collect()) == [(1, day, day, day.toordinal()) for day in days]


def test_one_accounts_stray_dates_add_no_spans_for_another(spark):
    stray = [make_account_version(1, date(1700 + year, 1, 1)) for year in range(300)]
    spans = build_timeline(
        make_dataframe(
            spark, ACCOUNTS, [*stray, make_account_version(2, january_date(5))]
        ),
        "account_rk",
    )
    assert spans.filter("account_rk = 2").collect() == [(2, january_date(5), date.max)]


def test_a_share_too_small_for_the_sketch_is_refused(spark):
    with pytest.raises(ValueError, match="share must lie"):
        approx_frequent_items("id", 1e-6)


def count_tasks_matching(rows, condition):
    tagged = materialize(rows.withColumn("task", spark_partition_id()))
    return tagged.filter(condition).select("task").distinct().count()


@pytest.fixture
def no_broadcasts(spark):
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Half the postings are copies of one, and all accounts are in one ledger account."""
    spokes = [
        make_posting(january_date(9), 1 if key % 2 else key, key + 1)
        for key in range(2, 2000)
    ]
    postings = [
        *spokes,
        *[make_posting(january_date(9), 1, 2)] * 2000,
        make_posting(january_date(10), 1, 2, -1.0, -1.0),
    ]
    accounts = [
        make_account_version(key, january_date(1), char_type="П", number="40817")
        for key in range(2001)
    ]
    return write_folder(
        tmp_path_factory.mktemp("hub"), {POSTINGS: postings, ACCOUNTS: accounts}
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_bound_sql_joins_the_busy_account_in_several_tasks(spark, hub_dir):
    assert (
        count_tasks_matching(
            lookups.bound_sql_query(spark, hub_dir), "credit_account_rk = 1"
        )
        > 1
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "module, run, key",
    [
        (unusual, unusual.posting_scores, "peer_group"),
        (
            checks,
            lambda books: checks.find_reversal_candidates(books.postings),
            "currency_rk",
        ),
        (
            graphs,
            lambda books: find_linked_accounts(books.postings.coalesce(2)),
            "leader",
        ),
    ],
)
def test_a_hot_key_is_joined_in_several_tasks(
    spark, hub_dir, monkeypatch, module, run, key
):
    spreads = []

    def watched(rows, lookup, keys, how="inner"):
        joined = join_salted(rows, lookup, keys, how)
        if key in keys:
            commonest, count = (
                joined.groupBy(key).count().orderBy(desc("count")).first()
            )
            spreads.append(
                (count, count_tasks_matching(joined, col(key).eqNullSafe(commonest)))
            )
        return joined

    monkeypatch.setattr(module, "join_salted", watched)
    ledger = Ledger.from_folder(spark, hub_dir)
    run(ledger.with_postings(materialize(ledger.postings.repartition(16))))
    hottest, tasks = max(spreads)
    assert hottest > 100 and tasks > 1


def test_long_chains_scattered_over_many_tasks(spark):
    links = spark.range(60_000).selectExpr(
        "id AS debet_account_rk", "id + 3 AS credit_account_rk"
    )
    sets = (
        find_linked_accounts(links.repartition(32))
        .groupBy("component_rk", "component_size")
        .count()
    )
    assert sorted(sets.collect()) == [(first, 20_001, 20_001) for first in range(3)]


def test_a_task_reduces_millions_of_links_in_bounded_memory(spark, monkeypatch):
    links = spark.range(1).selectExpr("id AS one", "id AS other")
    monkeypatch.setattr(type(links), "mapInArrow", lambda _, task, schema: task)
    task = graphs._build_local_forests(links, 0)
    draw = np.random.default_rng(1)
    ends = (draw.integers(1000, size=(2, 10_000)) for _ in range(250))
    batches = (pa.record_batch([*pairs, *pairs], list("abcd")) for pairs in ends)
    tracemalloc.start()
    try:
        stars = pa.Table.from_batches(task(batches))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 100e6
    assert stars.to_pydict() == {"node": list(range(1000)), "root": [0] * 1000}


@pytest.mark.parametrize("copies", [1, 5])
def test_chains_longer_than_a_task_may_hold(spark, monkeypatch, copies):
    monkeypatch.setattr(graphs, "LINKS_PER_FOREST", 700)
    links = spark.range(3000 * copies, numPartitions=1).selectExpr(
        f"id div {copies} AS debet_account_rk",
        f"id div {copies} + 3 AS credit_account_rk",
    )
    sets = find_linked_accounts(links).groupBy("component_rk", "component_size").count()
    assert sorted(sets.collect()) == [(first, 1001, 1001) for first in range(3)]


def test_work_tables_lie_in_the_shared_folder_until_their_block_ends(spark):
    with work_tables(spark) as store:
        (file,) = store(spark.range(1, numPartitions=1)).inputFiles()
        assert get_shared_folder(spark).removeprefix("file:") in file
    assert not paths.exists(spark, file) and paths.exists(
        spark, get_shared_folder(spark)
    )
