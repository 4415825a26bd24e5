"""Test line-by-line scanning of files on disk. The malformed files are synthetic."""

import codecs
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from saldo.functions.charsets import FALLBACK_CHARSET
from saldo.plans.ingest import load_csv, load_files
from saldo.session import default_setting
from saldo.sources.file_scans import discover_files, scanned_files
from saldo.sources.layouts import (
    ALL_LAYOUTS,
    CHART_LAYOUT,
    POSTING_LAYOUT,
    REPORT_LAYOUT,
)
from saldo.sources.ledger import read_parquet
from saldo.sources.warehouse import Warehouse
from saldo.tables import (
    CHART,
    DELIVERIES,
    FILE_JOURNAL,
    POSTING_VALUE_COLUMNS,
    POSTINGS,
)
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_dataframe,
    read_stored_rows,
)

ENCODERS = [
    lambda text: text.encode(),
    lambda text: text.encode("utf-8-sig"),
    lambda text: text.encode("windows-1251", "replace"),
    lambda text: codecs.BOM_UTF16_LE + text.encode("utf-16le"),
    lambda text: codecs.BOM_UTF16_BE + text.encode("utf-16be"),
]


def override_max_partition_bytes(spark, max_bytes):
    return default_setting(spark, "spark.sql.files.maxPartitionBytes", str(max_bytes))


def get_load_results(spark, files_df, layouts):
    """Load the files and return their outcomes, plus all rows with file name and record number."""
    warehouse = Warehouse.scratch(spark)
    load_files(warehouse, files_df, layouts)
    basename = substring_index("file_name", "/", -1).alias("name")
    journal_df = warehouse.read(FILE_JOURNAL).select("*", basename)
    results = journal_df.select("name", "reason", "row_count").collect()
    for layout in layouts:
        loaded_df = warehouse.read_with_origin(layout.table)
        loaded_df = loaded_df.join(journal_df, col("source_file") == col("file_id"))
        results += loaded_df.select("name", "source_record", *layout.columns).collect()
    return results


def assert_same_load_results(spark, files, layouts, folder):
    for layout in layouts:
        (folder / layout.table.name).mkdir()
    for _, name, target, _, _, content in files:
        (folder / target / name).write_bytes(content)
    sources = [
        (f"{folder}/{layout.table.name}", layout.table.name) for layout in layouts
    ]
    with default_setting(spark, "spark.sql.files.openCostInBytes", "64"):
        disk_results = get_load_results(spark, discover_files(spark, sources), layouts)
    assert_same_rows(
        disk_results,
        get_load_results(spark, make_dataframe(spark, DELIVERIES, files), layouts),
        0,
    )


def test_disk_load_matches_deliveries_table_load(spark, sample_dir, odd_dir, tmp_path):
    tables = {layout.table.name: layout.table for layout in ALL_LAYOUTS}
    deliveries = read_stored_rows(sample_dir, DELIVERIES) + read_stored_rows(
        odd_dir, DELIVERIES
    )
    files = [
        make_delivery(file_id, tables[file["target_table"]], file["content"])
        for file_id, file in enumerate(deliveries)
        if file["target_table"] in tables
    ]
    assert_same_load_results(spark, files, ALL_LAYOUTS, tmp_path)


@pytest.mark.parametrize("layout", [CHART_LAYOUT, REPORT_LAYOUT])
def test_disk_load_matches_table_load_with_random_quotes_and_line_endings(
    spark, layout, tmp_path
):
    rng = random.Random(1)
    separator = layout.separator
    # In UTF-16, the last three characters contain line feed bytes, or form the pair when adjacent.
    tokens = ['"', '"', "\n", "\n", "\r\n", "\r", separator, "я", "Њ", "ਊ", "Ā"]
    headers = ["", "\n", *[f'chapter{separator}"characteristic"\r\n'] * 8]
    texts = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 9)))
        for _ in range(400)
    )
    files = [
        make_delivery(n, layout.table, rng.choice(ENCODERS)(text))
        for n, text in enumerate(texts)
    ]
    assert_same_load_results(spark, files, [layout], tmp_path)


def test_large_file_is_split_across_partitions_but_validated_as_a_whole(
    spark, tmp_path
):
    records = [b"chapter;ledger_name", *(b"%d;Kassa\n" % n for n in range(1, 5000))]
    last_records = {
        "late letters": "5000;Касса".encode("windows-1251"),
        "late fault": b";;",
    }
    for name, last_record in last_records.items():
        (tmp_path / name).write_bytes(b"\n".join([*records, last_record]))
    (tmp_path / "quoted").write_text('ledger_name\n"two\nlines"')

    files_df = discover_files(spark, [(str(tmp_path), CHART.name)])
    with override_max_partition_bytes(spark, 20_000), scanned_files(
        files_df, CHART_LAYOUT, FALLBACK_CHARSET
    ) as scan:
        validation_results = (
            scan.verdicts().orderBy("file_name").select("reason", "records").collect()
        )
        rows = scan.records.withColumn("task", spark_partition_id()).collect()
    assert validation_results == [
        ("record 5000: surplus_field", 5000),
        (None, 5000),
        (None, 1),
    ]
    (last_row,) = (row for row in rows if row.ledger_name == "Касса")
    file_rows = [row for row in rows if row.file_id == last_row.file_id]
    assert all(row.chapter == str(row.record_number) for row in file_rows)
    assert len({row.task for row in file_rows}) > 1


def test_bulk_load_preserves_all_postings_exactly(spark, warehouse, data_dir, tmp_path):
    postings_df = read_parquet(spark, data_dir, POSTINGS)
    columns = POSTING_VALUE_COLUMNS[::-1]
    extract_df = postings_df.select(*columns).toDF(*map(str.upper, columns))
    extract_df.write.csv(
        f"{tmp_path}/delivery", sep=";", header=True, dateFormat="dd.MM.yyyy"
    )
    assert (
        load_csv(warehouse, f"{tmp_path}/delivery", POSTING_LAYOUT)
        == postings_df.count()
    )
    assert warehouse.read(POSTINGS).select(*columns).exceptAll(extract_df).isEmpty()
