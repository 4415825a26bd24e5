"""Test that duplicate labels and calibration texts do not affect training."""

import pytest

from saldo.llm import corpus, perplexity
from tests.llm.corpora import make_documents, make_labels, prose


@pytest.mark.parametrize("broadcast_labels", [0, 1000])
def test_duplicate_labels_do_not_cause_join_fan_out(
    spark, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(corpus, "BROADCAST_LABELS", broadcast_labels)
    docs = make_documents(
        spark, [*[(1, "one")] * 3, (2, "two"), (3, "three"), (None, "none")]
    )
    labels = make_labels(spark, [*[(1, 1)] * 50, (2, 0), (2, 1), (3, None), (None, 1)])
    result = sorted(map(tuple, corpus.with_label(docs, labels, "quality").collect()))
    assert result == [*[(1, "one", 1)] * 3, (2, "two", 0), (2, "two", 1)]


def test_duplicate_calibration_texts_do_not_change_threshold(spark):
    def compute_thresholds(texts):
        labels = make_labels(spark, [(doc_id, 1) for doc_id in range(len(texts))])
        predictions = perplexity.classify_by_perplexity(
            make_documents(spark, texts), labels
        )
        return {row.threshold for row in predictions.collect()}

    texts = [prose(seed) for seed in range(60)]
    calibration_docs = make_documents(spark, texts).filter(
        perplexity._is_calibration_row(corpus.row_key())
    )
    assert compute_thresholds(
        [*texts, *[calibration_docs.first().text] * 200]
    ) == compute_thresholds(texts)
