import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm import near_duplicates
from saldo.llm.corpus import read_table
from saldo.llm.near_duplicates import cluster_near_duplicates
from saldo.llm.queries import near_duplicates as query
from saldo.llm.word_sequences import (
    bounded_edit_distance,
    hash_labelled_kmers,
    generate_odd_multipliers,
    compute_order_minhash,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose

SEQUENCES = st.lists(st.integers(-1, 1), max_size=30)


def edit_distance(left, right):
    row = np.arange(len(right) + 1)
    right = np.array(right)
    insertion_costs = row.copy()
    for token in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != token))
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return row[-1]


def brute_force_clusters(texts):
    """Return the cluster ID of each text by comparing all pairs."""
    words = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    kmers = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words
    ]
    labelled = [
        {(kmer, n) for kmer, count in counts.items() for n in range(count)}
        for counts in kmers
    ]

    def is_near_duplicate(a, b):
        if not words[a] or not words[b]:
            return (texts[a] or "") == (texts[b] or "")
        if 9 * len(labelled[a] & labelled[b]) < 4 * (
            len(labelled[a]) + len(labelled[b])
        ):
            return False
        return 5 * edit_distance(words[a], words[b]) <= max(
            len(words[a]), len(words[b])
        )

    clusters = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if clusters[a] != clusters[b] and is_near_duplicate(a, b):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = [
                min_id if cluster == max_id else cluster for cluster in clusters
            ]
    return clusters


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_bounded_edit_distance_matches_full_dp_table(left, right, max_distance):
    distance = edit_distance(left, right)
    actual = bounded_edit_distance(
        np.array(left, np.int32), np.array(right, np.int32), max_distance
    )
    assert actual == (distance if distance <= max_distance else None)


def test_order_minhash_is_sensitive_to_repeats_and_order():
    assert (
        len(
            set(
                hash_labelled_kmers(
                    np.zeros(50, np.int32), generate_odd_multipliers(5, 1)
                )
            )
        )
        == 46
    )
    kmers = hash_labelled_kmers(
        np.arange(100, dtype=np.int32), generate_odd_multipliers(5, 1)
    )
    multipliers = generate_odd_multipliers(20, 2), generate_odd_multipliers(4, 3)
    assert (
        compute_order_minhash(kmers, *multipliers)
        != compute_order_minhash(kmers[::-1], *multipliers)
    ).all()


def test_clusters_match_brute_force_without_comparing_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verified = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verified(pairs, *args),
    )
    variants = [
        apply_random_edits(prose(1, 150), seed % 9, seed) for seed in range(200)
    ]
    shared_prefix_texts = [
        f"{prose(2, 120)} {prose(seed, 22)}" for seed in range(1000, 1200)
    ]
    shared_prefix_texts += [
        f"{prose(2, 120)} {prose(seed, 10)}" for seed in range(2000, 2005)
    ]
    edit_chain = [prose(3, 200)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, seed))
    swapped = [f"{prose(4, 100)} {prose(5, 100)}", f"{prose(5, 100)} {prose(4, 100)}"]
    reformatted = [
        prose(6),
        prose(6).upper().replace(" ", ",\n"),
        "two words",
        "Two, words!",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *shared_prefix_texts,
        *edit_chain,
        *swapped,
        *reformatted,
        *[prose(7)] * 200,
    ]

    result = dict(cluster_near_duplicates(make_documents(spark, texts)).collect())
    assert [result[doc_id] for doc_id in range(len(texts))] == brute_force_clusters(
        texts
    )
    assert pair_counts[1] > 0 and sum(pair_counts) < 5 * len(texts)


def test_query_matches_brute_force(spark, small_sample_dir):
    docs = read_table(spark, small_sample_dir, "documents").orderBy("doc_id").collect()
    clusters = brute_force_clusters([doc.text for doc in docs])
    expected = [
        (doc.doc_id, docs[cluster].doc_id, docs[cluster] is doc)
        for doc, cluster in zip(docs, clusters)
    ]
    assert sorted(map(tuple, query(spark, small_sample_dir).collect())) == expected
