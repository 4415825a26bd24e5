import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col

from saldo.llm import queries
from saldo.llm.corpus import read_table
from saldo.llm.decision_list import Condition, DecisionList, learn_decision_list
from saldo.llm.quality_rules import apply_quality_rules, compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    table,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
POINT_SCHEMA = {"x": pa.float64(), "y": pa.float64(), "bad": pa.bool_()}


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    pieces = ["a", "b", "ab", "#<", "é😀", " ", " ", "\n", "\x0b", " "]
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randint(0, 300))) for _ in range(80)
    ]
    unique_words = [f"w{i}" for i in range(45)]
    half_repeated = " ".join([*unique_words, *unique_words[:15]])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 49),
        prose(2, 50),
        half_repeated,
        "a a a",
        "a a a a",
    ]
    result = collect_by_doc_id(
        apply_quality_rules(
            compute_text_statistics(make_documents(spark, texts)), DecisionList(())
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            result[doc_id][name] for name in COUNT_COLUMNS
        ) == compute_expected_counts(text)
        assert result[doc_id].kept != result[doc_id].base_failed


def test_sequential_covering_recovers_two_rules_from_noisy_labels(spark):
    rng = random.Random(1)
    points = [(rng.random(), rng.random()) for _ in range(3000)]
    ground_truth = [(x, y, (x > 0.6 and y > 0.6) or x < 0.15) for x, y in points]
    noisy_rows = [
        (x, y, label != (rng.random() < 0.02)) for x, y, label in ground_truth[:2000]
    ]
    train_df = table(
        spark, [*noisy_rows, (None, 1.0, True), (1.0, 1.0, None)], POINT_SCHEMA
    )
    model = learn_decision_list(train_df, ["x", "y"], col("bad"), min_support=10)

    assert 2 <= len(model.rules) <= 4
    assert any(
        len({condition.statistic for condition in rule}) == 2 for rule in model.rules
    )
    test_df = table(spark, ground_truth[2000:], POINT_SCHEMA)
    assert test_df.filter(model.first_match().isNotNull() != col("bad")).count() < 25


def test_returns_name_of_first_matching_rule(spark):
    rules = DecisionList(((Condition("x", True, 1.0),), (Condition("y", False, 1.0),)))
    df = table(
        spark, [(2.0, 0.0, True), (1.0, 1.0, True), (0.0, 2.0, False)], POINT_SCHEMA
    )
    matched_rules = dict(df.select("x", rules.first_match()).collect())
    assert matched_rules == {2.0: "x > 1", 1.0: "y <= 1", 0.0: None}


def test_query_matches_reference_counts_and_agrees_with_labels(spark, sample_dir):
    result = collect_by_doc_id(queries.rule_verdicts(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert tuple(
            result[doc.doc_id][name] for name in COUNT_COLUMNS
        ) == compute_expected_counts(doc.text)
    labels = read_table(spark, sample_dir, "labels").collect()
    labelled_predictions = [(result[row.doc_id], row.quality) for row in labels]
    correct = [
        pred.kept == quality
        for pred, quality in labelled_predictions
        if not pred.base_failed
    ]
    assert sum(correct) > 0.98 * len(correct)
