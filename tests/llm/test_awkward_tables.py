"""Test every query and stage on empty tables, nulls, duplicates and conflicting column names."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES
from saldo.llm import queries
from saldo.llm.corpus import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    make_documents,
    make_labels,
    prose,
)

QUERIES = [
    queries.near_duplicates,
    queries.perplexity_verdicts,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.rule_verdicts,
    queries.predicted_languages,
    queries.benchmark_overlap,
    queries.without_boilerplate,
    queries.toxicity_scores,
    queries.unigram_token_counts,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document words lines line count kept score quality toxic class_id leader salt size start "
    "content spans removed hit_words new_text item_id held_out label site turn block n_words a.b"
).split()

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, prose(1), None, None),
    (101, prose(1)),
    *[(102, prose(2))] * 3,
    (103, prose(3)),
    (103, prose(4)),
    *[(None, prose(5))] * 2,
    (None, None, None, None),
    (-(2**63), prose(6, 400_000)),
]


@pytest.fixture(scope="module", params=[[], EDGE_CASE_ROWS], ids=["empty", "awkward"])
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    labels = make_labels(
        spark, [(0, 1), (4, 0), (100, None), (None, 1)] if rows else []
    )
    extra_columns = {
        "n_chars": length("text"),
        **dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")),
    }
    tables = {
        "documents": make_documents(spark, rows).withColumns(extra_columns),
        "labels": labels.withColumn("toxic", 1 - col("quality")),
        "benchmark": make_benchmark(
            spark, [(1, None), (None, "absent"), (1, "word")] if rows else []
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run all queries and stages concurrently and yield futures of their rows, keyed by name."""
    docs = read_table(spark, folder, "documents")
    jobs = {name: partial(stage, spark, docs, folder) for name, stage in STAGES}
    jobs |= {query.__name__: partial(query, spark, folder) for query in QUERIES}
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job=job: job().collect())
            for name, job in jobs.items()
        }


@pytest.mark.parametrize(
    "name", [*(query.__name__ for query in QUERIES), "bpe_encoding"]
)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(
    results, rows, name
):
    result = results[name].result()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert len({repr(row) for row in result if row.doc_id == 102}) == bool(rows)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", [0, 1, 2, 3, None]),
        ("line_dedup", []),
        ("near_dedup", [1, 101, 102, 102, 103]),
        ("decontamination", [4]),
    ],
)
def test_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, folder, results, rows, name, dropped
):
    input_rows = Counter(read_table(spark, folder, "documents").collect())
    output_rows = Counter(results[name].result())
    assert output_rows <= input_rows
    assert Counter(
        row.doc_id for row in (input_rows - output_rows).elements()
    ) == Counter(rows and dropped)


def test_repeated_passages_match_duplicate_rows_but_not_distinct_texts_with_same_id(
    results, rows
):
    passages = results["repeated_passages"].result()
    emptied_ids = {row.doc_id for row in passages if 0 < row.n_bytes == row.n_removed}
    assert emptied_ids == ({10, 11, 100, 101, 102, None} if rows else set())
