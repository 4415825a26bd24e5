import random
import re

import pytest
from pyspark.sql import functions as F

from saldo.llm.decontamination import detect_contamination, decontaminate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    collect_by_doc_id,
    make_documents,
    prose,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_overlap_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_random_text(max_pieces):
        pieces = ["a ", "A,", "b_", "c\n", "É ", "é ", "7"]
        return "".join(rng.choices(pieces, k=rng.randint(3, max_pieces)))

    items = [
        *((n % 11, make_random_text(9)) for n in range(14)),
        (None, "word"),
        (20, None),
        (21, "?!"),
    ]
    boundary_texts = ["word" + " x" * 19, "word" + " x" * 20]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(make_random_text(120) for _ in range(80)),
    ]
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    result = collect_by_doc_id(
        detect_contamination(docs, benchmark, size=4, broadcast_bytes=broadcast_bytes)
    )
    for doc_id, text in enumerate(texts):
        assert tuple(result[doc_id]) == (doc_id, *brute_force_overlap(text, items, 4))


def test_removes_contaminated_documents_and_spans(spark):
    item, filler = prose(1, 13, "bb"), prose(2, 400)
    texts = [f"-- Q: {item.title()}? Done.", f"{item}. {filler}", filler, None]
    docs = make_documents(spark, texts).withColumn("n_chars", F.length("text"))
    benchmark = make_benchmark(spark, [(1, item.title()), (2, item)])

    def collect_cleaned_texts(**options):
        rows = collect_by_doc_id(decontaminate(docs, benchmark, **options))
        assert all(row.n_chars == (row.text and len(row.text)) for row in rows.values())
        return {doc_id: row.text for doc_id, row in rows.items()}

    assert collect_cleaned_texts() == {1: texts[1], 2: filler, 3: None}
    assert collect_cleaned_texts(cut_spans=True) == {1: filler, 2: filler, 3: None}
    assert collect_cleaned_texts(cut_spans=True, percent=None)[0] == "-- Q: Done."


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = detect_contamination(
        make_documents(spark, ["some words"]), make_benchmark(spark, [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [], False)


def test_ignores_prefix_only_match_and_splits_on_all_ascii_separators(spark):
    words = prose(1, 13).split()
    texts = [
        " ".join([*words[:12], "other"]),
        *(chr(code).join(words) for code in range(130)),
    ]
    items = [(1, " ".join(words))]
    result = collect_by_doc_id(
        detect_contamination(make_documents(spark, texts), make_benchmark(spark, items))
    )
    for doc_id, text in enumerate(texts):
        assert tuple(result[doc_id]) == (doc_id, *brute_force_overlap(text, items, 13))
