"""Test that every query runs on empty tables."""

import pytest

from saldo.queries.catalog import discover_queries
from tests.support import write_folder

QUERIES = discover_queries()

# These queries report table metadata, so they return rows even when the inputs are empty.
EXPECTED_ROW_COUNTS = {
    "append_load_audit": 4,
    "create_warehouse_tables": 10,
    "ingest_resume": 4,
    "profile_detail_tables": 27,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_on_empty_tables(result, query):
    assert result.count() == EXPECTED_ROW_COUNTS.get(query.__name__, 0)
