import random

import pyarrow as pa

from saldo.llm import queries
from saldo.llm.corpus import read_table
from saldo.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import make_documents, prose, table

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["blorthead", "snivelwick", "grubnose"]
EXAMPLE_SCHEMA = {"text": pa.string(), "toxic": pa.int32()}


def make_toxic_text(seed, n_words=60):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_detects_insults_in_unseen_texts_and_ignores_similar_benign_words(spark):
    non_toxic_rows = [(f"{prose(seed, 60)} grubnest", 0) for seed in range(1000, 1200)]
    rows = [
        *((make_toxic_text(seed), 1) for seed in range(60)),
        *non_toxic_rows,
        (None, 0),
        (make_toxic_text(0, 9), None),
    ]
    model = train_toxicity(table(spark, rows, EXAMPLE_SCHEMA))
    texts = [
        make_toxic_text(100),
        f"{prose(101, 60)} you,BLORTHEAD! Snivelwick.",
        prose(102, 60),
        f"{prose(103, 60)} grubnest grubnest",
        "",
        None,
    ]
    scores = dict(score_toxicity(make_documents(spark, texts), model).collect())
    assert min(scores[0], scores[1]) > 0.8
    assert scores[2] == scores[3] == scores[4] == scores[5] < 0.05


def test_score_is_zero_without_toxic_training_examples(spark):
    model = train_toxicity(table(spark, [(prose(1), 0)], EXAMPLE_SCHEMA))
    assert (
        score_toxicity(make_documents(spark, [make_toxic_text(1)]), model).first().score
        == 0
    )


def test_query_has_high_precision_and_recall_on_held_out_documents(
    spark, large_sample_dir
):
    labels = read_table(spark, large_sample_dir, "labels")
    scored = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = scored.join(labels, "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.predicted for row in rows)
