import math
from collections import Counter, defaultdict

import pytest

from saldo.llm import queries
from saldo.llm.corpus import read_table
from saldo.llm.kneser_ney import FALLBACK_DISCOUNTS, estimate_discounts
from saldo.llm.perplexity import (
    classify_by_perplexity,
    compute_perplexities,
    train_language_model,
)
from saldo.session import work_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_labels,
    prose,
)

TRUSTED_TEXTS = [
    prose(seed, 12, lang) for seed in range(12) for lang in ("aa", "bb", "cc")
]


def extract_ngrams(text, order):
    words = [word.encode() for word in (text or "").split()]
    terminated_words = (
        w + (b"\xfe" if w == prev else b" ") for prev, w in zip([None, *words], words)
    )
    symbols = b"\xff" * (order - 1) + b"".join(terminated_words)
    return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]


def build_reference_model(texts, order):
    """Return a recursive probability function for interpolated modified Kneser-Ney."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {
        length: (0, *estimate_discounts(Counter(ngram_counts.values())))
        for length, ngram_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / 255
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_estimates_discounts_with_fallback_for_sparse_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert estimate_discounts({1: 3}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [2, 7])
def test_perplexities_match_reference_model(spark, order):
    texts = [*EDGE_CASE_TEXTS, prose(99), prose(98, lang="cc"), TRUSTED_TEXTS[0]]
    model = train_language_model(make_documents(spark, TRUSTED_TEXTS), order)
    scored = compute_perplexities(make_documents(spark, texts), model)
    result = dict(scored.select("key.doc_id", "perplexity").collect())
    probability = build_reference_model(TRUSTED_TEXTS, order)
    for doc_id, text in enumerate(texts):
        neg_log_probs = [
            -math.log(probability(ngram)) for ngram in extract_ngrams(text, order)
        ]
        expected = (
            pytest.approx(math.exp(sum(neg_log_probs) / len(neg_log_probs)), rel=1e-5)
            if neg_log_probs
            else None
        )
        assert result[doc_id] == expected


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_language_model(make_documents(spark, TRUSTED_TEXTS), 3)
    contexts = [b"ka", b"\xff\xff", b"?a", b"??"]
    ngrams = [
        (int.from_bytes(b"\1" + c + bytes([symbol])),)
        for c in contexts
        for symbol in range(255)
    ]
    with work_tables(spark) as store:
        scored = model.probabilities(
            spark.createDataFrame(ngrams, "gram bigint"), store
        )
        by_context = scored.selectExpr(
            "gram div 256 AS context", "probability"
        ).groupBy("context")
        assert [
            total for _, total in by_context.sum("probability").collect()
        ] == pytest.approx([1] * 4)


def test_uses_per_language_thresholds_and_rejects_low_quality_text(spark):
    clean_rows = [
        (n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    edge_case_rows = [
        (200, prose(200), None),
        (201, prose(201), "rare"),
        (202, prose(202).upper(), "aa"),
        (203, prose(203).replace(" ", "$$$ "), "aa"),
        (204, "kalomi " * 80, "aa"),
        (205, None, "aa"),
    ]
    labels = make_labels(spark, [*((n, 1) for n in range(150)), (202, 0), (203, None)])
    result = collect_by_doc_id(
        classify_by_perplexity(
            make_documents(spark, clean_rows + edge_case_rows), labels
        )
    )
    assert {n for n, row in result.items() if not row.kept} == {202, 203, 204, 205}
    assert result[0].threshold != result[1].threshold
    assert result[200].threshold == result[201].threshold


def test_query_agrees_with_labels(spark, sample_dir):
    result = collect_by_doc_id(queries.perplexity_verdicts(spark, sample_dir))
    labels = read_table(spark, sample_dir, "labels").collect()
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        correct = [
            result[row.doc_id].kept == quality
            for row in labels
            if row.quality == quality
        ]
        assert sum(correct) >= min_recall * len(correct)
