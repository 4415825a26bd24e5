import numpy as np
import pytest

from saldo.llm import queries
from saldo.llm.corpus import read_table
from saldo.llm.language_id import FtrlParams, identify_languages, train_language_id
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, make_documents, prose


def make_examples(seeds, n_words):
    pairs = [(prose(seed, n_words, lang), lang) for seed in seeds for lang in SYLLABLES]
    return [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, prose(1), None), (-2, None, "dd"), (-3, "123", "dd")]
    return train_language_id(
        make_documents(spark, make_examples(range(40), 20) + invalid_rows)
    )


def test_identifies_unseen_texts_with_high_confidence(spark, model):
    test_rows = make_examples(range(100, 130), 12)
    result = collect_by_doc_id(
        identify_languages(make_documents(spark, test_rows), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert [result[doc_id].lang_pred for doc_id, _, _ in test_rows] == [
        row[2] for row in test_rows
    ]
    assert all(0.7 < row.score < 1 for row in result.values())


def test_handles_non_alphabetic_text_ties_and_late_dominant_language(spark, model):
    mixed_text = prose(1, 300, "aa") + " " + prose(2, 60_000, "cc")
    texts = [None, "", "12 ?! 😀", "語", prose(3, 20, "bb").upper(), mixed_text]
    result = collect_by_doc_id(identify_languages(make_documents(spark, texts), model))
    assert [result[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "cc",
    ]
    assert [result[n].score for n in range(4)] == pytest.approx([0, 0, 0, 1 / 3])


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    ftrl = FtrlParams(l1=0.1)
    state = np.zeros((2, 2, 3), np.float32)
    ftrl.step(state, np.array([0, 1]), np.array([0.99, 0.1], np.float32), label=1)
    assert np.sign(ftrl.weights(*state)).tolist() == [[-1, 0, 0], [1, 0, 0]]


def test_temperature_scaling_calibrates_scores_on_noisy_labels(spark):
    langs = ("aa", "bb")
    rows = [
        (n, prose(n, 15, langs[n % 2]), langs[(n + (n % 5 == 0)) % 2])
        for n in range(2000)
    ]
    noisy_model = train_language_id(make_documents(spark, rows[:1500]))
    result = identify_languages(
        make_documents(spark, rows[1500:]), noisy_model
    ).collect()
    assert np.mean([row.score for row in result]) == pytest.approx(0.8, abs=0.08)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    correct = [row.lang_pred == row.lang for row in held_out.collect()]
    assert len(correct) > 200 and sum(correct) > 0.97 * len(correct)
