"""Tests for CSV parsing, CSV files, JDBC and parameterized SQL, using synthetic edge-case text."""

from datetime import datetime

import pytest

from saldo.functions.csv_text import split_fields, split_records
from saldo.sources.csv_files import export_csv, open_delivery, scan_csv
from saldo.sources.layouts import FileLayout
from saldo.sources.statements import run_statement
from saldo.tables import BALANCE_MART, LOAD_LOGS, Field, Table
from tests import plain_loader
from tests.support import (
    assert_same_rows,
    with_failing_column,
    make_dataframe,
    january_date,
    generate_sequences,
)

NOTES = Table("test", "notes", (Field("before", "string"), Field("after", "string")))


def read_exported_rows(spark, folder, table):
    with open_delivery(spark, str(folder), FileLayout.of_export(table)) as df:
        return df.collect()


def test_splitting_matches_csv_module_for_all_short_strings(spark):
    texts_df = make_dataframe(
        spark, NOTES, [(text, None) for text in generate_sequences('a;"\r\n', 6)]
    )
    fields_expr = f"if(record = '', array(), {split_fields('record', ';')})"
    records_expr = split_records("before", ";")
    parsed_df = texts_df.selectExpr(
        "before", f"transform({records_expr}, record -> {fields_expr})"
    )
    for text, records in parsed_df.collect():
        assert records == plain_loader.split(text, ";"), repr(text)


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_export_round_trips_all_short_strings(spark, tmp_path, line_breaks):
    texts = [*generate_sequences('я ,"\\\t#\0' + line_breaks, 3), "NULL", "007", None]
    export_csv(
        make_dataframe(spark, NOTES, [(text, text) for text in texts]), str(tmp_path)
    )
    actual = read_exported_rows(spark, tmp_path, NOTES)
    assert_same_rows(actual, [(text or None, text or None) for text in texts])


@pytest.mark.parametrize(
    "table, rows",
    [
        (
            BALANCE_MART,
            [
                (january_date(1), -(2**63), 0.1 + 0.2, 1e300),
                (january_date(2), 2**63 - 1, 5e-324, None),
            ],
        ),
        (
            LOAD_LOGS,
            [
                (
                    1,
                    None,
                    datetime(2018, 3, 25, 2, 30, 0, 123456),
                    datetime(2018, 1, 1),
                    0,
                )
            ],
        ),
        (Table("test", "notes", NOTES.fields[:1]), [(None,), (" ",), ("a",), (None,)]),
        (BALANCE_MART, []),
    ],
)
def test_export_round_trips_values_exactly(spark, tmp_path, table, rows):
    export_csv(make_dataframe(spark, table, rows), str(tmp_path))
    actual = read_exported_rows(spark, tmp_path, table)
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


def test_large_amounts_are_exported_exactly_without_scientific_notation(
    spark, tmp_path
):
    amounts_df = spark.range(20_000).selectExpr(
        "if(id = 0, 1e7, (rand(1) - 0.5) * pow(10, 8 + id % 12)) AS `sum(a.amount)`"
    )
    export_csv(amounts_df, str(tmp_path))
    texts = [text for (text,) in scan_csv(spark, str(tmp_path)).collect()]
    assert sorted(map(float, texts)) == sorted(
        amount for (amount,) in amounts_df.collect()
    )
    assert "10000000.0" in texts and not any("E" in text for text in texts)


def test_export_overwrites_previous_export(spark, tmp_path):
    export_csv(spark.range(100), str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    assert_same_rows(scan_csv(spark, str(tmp_path)), [("0",)])


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(with_failing_column(spark.range(5), "id"), str(tmp_path))
    assert_same_rows(scan_csv(spark, str(tmp_path)), [("0",)])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for output_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(output_path))
    assert unrelated_file.read_text() == "keep"


def test_leading_zeros_are_preserved_unless_types_are_inferred(spark, tmp_path):
    (tmp_path / "codes.csv").write_bytes("код;rate\n036;1.5\n".encode("windows-1251"))
    strings_df = scan_csv(spark, str(tmp_path), ";", "windows-1251")
    assert strings_df.first().asDict() == {"код": "036", "rate": "1.5"}
    inferred_df = scan_csv(spark, str(tmp_path), ";", "windows-1251", infer_types=True)
    assert inferred_df.first() == (36, 1.5)


def test_bound_parameters_prevent_sql_injection(spark):
    payload = "' OR 1 = 1 --"
    tables = {
        "notes": make_dataframe(
            spark, NOTES, [(payload, "found"), ("other", "not found")]
        )
    }
    named_sql = "SELECT after FROM notes WHERE before = :text"
    named_df = run_statement(spark, tables, named_sql, {"text": payload})
    positional_df = run_statement(
        spark, tables, "SELECT after FROM notes WHERE before = ?", [payload]
    )
    assert named_df.collect() == positional_df.collect() == [("found",)]
