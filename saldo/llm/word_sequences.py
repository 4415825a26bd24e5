"""Sketching and similarity measures for texts represented as sequences of word hashes."""

import numpy as np

from saldo.llm.batches import mark_run_starts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    return _splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def hash_labelled_kmers(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each k-mer of ``len(multipliers)`` words together with its occurrence index.

    The hashes are unique and in text order. A text shorter than k words yields a single k-mer.
    """
    kmers = np.correlate(word_hashes.astype(np.uint64), multipliers[: len(word_hashes)])
    sorted_kmers = np.sort(kmers)
    if not (is_first := mark_run_starts(sorted_kmers)).all():
        idx = np.arange(len(kmers), dtype=np.uint64)
        kmers[np.argsort(kmers, kind="stable")] += idx - np.maximum.accumulate(
            idx * is_first
        )
    return _splitmix64(kmers)


def compute_order_minhash(
    kmers: np.ndarray, permutations: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """For each permutation, hash its ``len(multipliers)`` lowest-ranked k-mers in text order.

    Implements Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance",
    2019): two texts share a hash only if they contain these k-mers in the same order.
    """
    num_selected = min(len(multipliers), len(kmers))
    ranks = permutations[:, None] * kmers
    rows = np.arange(len(permutations))
    min_positions = np.empty((num_selected, len(permutations)), np.intp)
    for positions in min_positions:
        ranks[rows, ranks.argmin(axis=1, out=positions)] = 2**64 - 1
    min_positions.sort(axis=0)
    return multipliers[:num_selected] @ kmers[min_positions] + permutations


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two arrays of unique hashes."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def bounded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the Levenshtein distance, or ``None`` if it exceeds ``max_edits``.

    Both sequences must hold 32-bit values. The alignment is restricted to the band of diagonals
    that can still finish within the limit, and tracks only the furthest-reaching point on each
    (Ukkonen, 1985). Runtime is linear for similar texts, and memory scales with the band width.
    """
    n_rows, n_cols = len(left), len(right)
    target_diagonal, unreached = n_cols - n_rows, -2
    if abs(target_diagonal) > max_edits:
        return None
    # Distinct sentinels outside the 32-bit range stop matches at the end of either sequence.
    left = np.append(left.astype(np.int64), 1 << 40)
    right = np.append(right.astype(np.int64), 1 << 41)
    offset = max_edits + 1
    furthest = np.full(2 * offset + 1, unreached)
    furthest[offset] = -1
    for edits in range(max_edits + 1):
        edits_left = max_edits - edits
        band = np.arange(
            max(-edits, -n_rows, target_diagonal - edits_left),
            min(edits, n_cols, target_diagonal + edits_left) + 1,
        )
        idx = offset + band
        row = np.maximum(
            np.maximum(furthest[idx], furthest[idx + 1]) + 1, furthest[idx - 1]
        )
        row = np.minimum(row, np.minimum(n_rows, n_cols - band))
        active, stride = np.arange(len(band)), 4
        while len(active):
            lookahead = row[active, None] + np.arange(stride)
            is_match = left.take(lookahead, mode="clip") == right.take(
                lookahead + band[active, None], mode="clip"
            )
            match_lengths = np.where(
                is_match.all(axis=1), stride, is_match.argmin(axis=1)
            )
            row[active] += match_lengths
            active = active[match_lengths == stride]
            stride = min(16 * stride, 1024)
        furthest[idx] = row
        if furthest[offset + target_diagonal] == n_rows:
            return edits
    return None
