import hashlib
import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm import queries, suffix_dedup
from saldo.llm.batches import flatten_binary_column
from saldo.llm.corpus import read_table
from saldo.llm.suffix_dedup import remove_repeats
from saldo.llm.suffix_sort import Strings, iter_anchored_segments
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents, prose


def brute_force_dedup(texts, window_size):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(encoded_texts, windows):
        keep_mask = np.ones(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[start : start + window_size] = False
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.item)
            if not keep
        ]
        yield [(run[0], run[-1] + 1) for run in removed_runs], bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(spark, texts, window_size, **options):
    result = collect_by_doc_id(
        remove_repeats(make_documents(spark, texts), window_size, **options)
    )
    for doc_id, (spans, remaining_bytes) in enumerate(
        brute_force_dedup(texts, window_size)
    ):
        assert (list(map(tuple, result[doc_id].spans)), result[doc_id].kept) == (
            spans,
            remaining_bytes,
        )


@settings(deadline=None)
@given(st.lists(st.text("a\0ÿ", max_size=20).map(str.encode), min_size=1))
def test_multikey_quicksort_and_common_prefixes(values):
    data, offsets = flatten_binary_column(pa.array(values))
    strings = Strings.at(data, offsets[:-1], np.diff(offsets))
    order = strings.sorted_order()
    assert [values[i] for i in order] == (sorted_values := sorted(values))
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_values, sorted_values[1:])
    ]
    assert strings.common_prefix(order[:-1], order[1:]).tolist() == prefix_lengths


def test_periodic_text_needs_few_suffixes():
    data, offsets = flatten_binary_column(pa.array(["-" * 200_000, "na " * 50_000]))
    assert (
        sum(
            len(segments.start)
            for segments in iter_anchored_segments(data, offsets, 400, 133)
        )
        < 30
    )


def test_threshold_length_passages_and_edge_cases_match_brute_force(spark):
    at_threshold = prose(1, 200)[:400]
    below_threshold = prose(2, 200)[:399]
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{at_threshold}B",
        f"{prose(3)}C{at_threshold}",
        f"D{below_threshold}E",
        f"F{below_threshold}G",
        f"{prose(4, 100)}|{prose(5, 30)}|{prose(4, 100)}",
        at_threshold[:200],
        at_threshold[200:],
        "x" * 400,
        "y" * 401,
        "ж" + prose(6, 60, "cc"),
        "ö" + prose(6, 60, "cc"),
        prose(7, 15_000) + prose(8, 200),
        prose(8, 200) + prose(7, 15_000)[60_000:70_000],
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("size", [1, 11, 24])
def test_repetitive_random_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    pieces = ["a", "b", "\0", "aaaa", "abab"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 150))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, size)


def test_skewed_prefix_is_compared_across_all_its_buckets(spark, monkeypatch):
    strides = []
    original_shorten = suffix_dedup._shorten
    monkeypatch.setattr(
        suffix_dedup,
        "_shorten",
        lambda *args: strides.append(args[-1]) or original_shorten(*args),
    )
    rng, passage = random.Random(1), prose(1, 30)[:50]

    def make_noise():
        return "".join(rng.choices("01", k=12))

    assert_matches_brute_force(
        spark,
        [make_noise() + passage + make_noise() for _ in range(150)],
        60,
        bucket_bytes=600,
    )
    assert strides == [16, 1]


def test_query_matches_brute_force(spark, small_sample_dir):
    docs = read_table(spark, small_sample_dir, "documents").collect()
    result = collect_by_doc_id(queries.repeated_passages(spark, small_sample_dir))
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 400)
    ):
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert tuple(result[doc.doc_id]) == (
            doc.doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            digest,
        )
