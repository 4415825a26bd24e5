import duckdb
import pytest

from saldo.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.without_boilerplate: queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, query):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(SQL_BY_QUERY[query])
    actual = query(spark, sample_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
