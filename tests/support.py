"""Helpers for building small test tables and comparing results regardless of row order."""

import math
import uuid
from collections import defaultdict
from datetime import date, datetime, time
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, raise_error

from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse
from saldo.tables import DELIVERIES, DETAIL_TABLES, LOAD_LOGS, STAGED_ACCOUNTS

INPUT_TABLES = (*DETAIL_TABLES, STAGED_ACCOUNTS, DELIVERIES, LOAD_LOGS)

ARROW_TYPES = {
    "date": pa.date32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def january_date(day):
    return date(2018, 1, day)


def generate_sequences(tokens, max_tokens):
    """Return every string or byte string formed by concatenating up to ``max_tokens`` tokens."""
    empty = tokens[0][:0]
    lengths = range(max_tokens + 1)
    return [
        empty.join(parts)
        for length in lengths
        for parts in product(tokens, repeat=length)
    ]


def make_posting(
    day,
    credit_account,
    debit_account,
    credit=1.0,
    debit=1.0,
    currency=None,
    loaded_at=None,
):
    load_time = loaded_at or datetime.combine(day, time(12))
    return day, credit_account, debit_account, credit, debit, currency, load_time


def make_account_version(
    account, start, end=None, char_type="А", number=None, currency=None, code="810"
):
    return start, end, account, number, char_type, currency, code


def make_delivery(
    file_id, table, content, name=None, received_at=datetime(2018, 1, 15)
):
    content = content.encode() if isinstance(content, str) else content
    return file_id, name or f"{file_id}.csv", table.name, received_at, None, content


def make_arrow_table(table, rows):
    schema = pa.schema((field.name, ARROW_TYPES[field.type]) for field in table.fields)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_ledger(spark, rows_by_table):
    """Build a ledger from the given rows per table. Omitted tables are empty."""
    return Ledger(
        lambda table: make_dataframe(spark, table, rows_by_table.get(table, []))
    )


def with_failing_column(df, column):
    """Replace a column with an expression that fails any task that evaluates it."""
    error = raise_error(lit("made-up failure")).cast(df.schema[column].dataType)
    return df.repartition(1).withColumn(column, error)


def reopen_warehouse(warehouse):
    """Simulate a new process by reopening the warehouse files with no existing catalog entries."""
    return Warehouse(warehouse.spark, warehouse.root, f"t{uuid.uuid4().hex}_")


def write_folder(folder, rows_by_table):
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    return str(folder)


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _group_amounts_by_key(rows):
    grouped = defaultdict(list)
    for row in rows:
        key = tuple(float if isinstance(value, float) else value for value in row)
        grouped[key].append([value for value in row if isinstance(value, float)])
    return grouped


def assert_same_rows(actual, expected, tolerance=1e-4):
    """Assert that the rows match as multisets, allowing float error caused by summation order."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual_by_key = _group_amounts_by_key(actual)
    expected_by_key = _group_amounts_by_key(expected)

    def all_close(left, right):
        return all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
            for a, b in zip(left, right)
        )

    for key in {*actual_by_key, *expected_by_key}:
        unmatched = sorted(expected_by_key[key])
        assert len(actual_by_key[key]) == len(
            unmatched
        ), f"{key}: {actual_by_key[key]} instead of {unmatched}"
        for amounts in sorted(actual_by_key[key]):
            match = next(
                (other for other in unmatched if all_close(amounts, other)), None
            )
            assert match is not None, f"{key}: {amounts} is not among {unmatched}"
            unmatched.remove(match)


def assert_matches_sql(result_df, data_dir, statement, tolerance=1e-4):
    columns, expected = run_sql(data_dir, statement)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected, tolerance)
