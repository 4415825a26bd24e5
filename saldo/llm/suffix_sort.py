"""NumPy routines for suffix deduplication: anchor selection, bucket sorting and comparison."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from saldo.llm.batches import lengths_to_offsets, mark_run_starts

# Number of windows anchored per block. Positions within a block must fit in PLACE_BITS.
SLAB, PLACE_BITS = 1 << 16, 24

# Odd base of the polynomial rolling hash used to rank anchor prefixes.
HASH_BASE = 0x9E3779B97F4A7C15

# Minimum run of segments with equal size, anchor offset and prefix hash to check for periodicity.
PERIODIC_RUN = 8


class AnchoredSegments(NamedTuple):
    """Runs of adjacent windows that share an anchor, located ``before`` bytes after ``start``.

    A segment immediately followed by exact copies of itself also represents those copies, which
    end ``periodic`` bytes after its start. Otherwise ``periodic`` is 0.
    """

    start: np.ndarray
    size: np.ndarray
    before: np.ndarray
    lead_hash: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _collapse_periodic_runs(
    data: np.ndarray, text_ends: np.ndarray, segments: AnchoredSegments, window: int
) -> AnchoredSegments:
    """Collapse each run of identical segments (e.g. a line of dashes) into its first segment."""
    start, size, before, prefix_hash, _ = segments
    period = size - window + 1
    continues_run = ~(
        mark_run_starts(prefix_hash) | mark_run_starts(size) | mark_run_starts(before)
    )
    continues_run[1:] &= (np.diff(start) == period[1:]) & ~np.isin(start[1:], text_ends)
    runs = np.append(np.flatnonzero(~continues_run), len(start))
    is_copy = np.zeros(len(start), bool)
    for run in np.flatnonzero(np.diff(runs) >= PERIODIC_RUN):
        first, last = runs[run], runs[run + 1] - 1
        text = data[start[first] : start[last] + size[last]]
        step = period[first]
        mismatches = lengths_to_offsets(text[step:] != text[:-step])
        offsets = start[first:last] - start[first]
        is_copy[first + 1 : last + 1] = (
            mismatches[offsets + size[first]] == mismatches[offsets]
        )
    keep_idx = np.flatnonzero(~is_copy)
    n_copies = np.diff(keep_idx, append=len(start)) - 1
    periodic = np.where(n_copies > 0, size[keep_idx] + n_copies * period[keep_idx], 0)
    return AnchoredSegments(
        start[keep_idx],
        size[keep_idx],
        before[keep_idx],
        prefix_hash[keep_idx],
        periodic,
    )


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, prefix_len: int
) -> Iterator[AnchoredSegments]:
    """Anchor each ``window``-byte window within a text at its minimizer and yield the segments.

    The minimizer is the ``prefix_len``-byte substring with the smallest hash. It depends only on
    the window's bytes, so equal windows have their anchor at the same offset.
    """
    powers = np.cumprod(np.full(SLAB + window, HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(SLAB + window, pow(HASH_BASE, -1, 1 << 64), np.uint64)
    )
    position_mask = np.uint64((1 << PLACE_BITS) - 1)
    for block_start in range(0, len(data) - window + 1, SLAB):
        block = data[block_start : block_start + SLAB + window - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=sums[1:])
        hashes = (sums[prefix_len:] - sums[:-prefix_len]) * inverses[
            : len(block) - prefix_len + 1
        ]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(HASH_BASE)
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        anchors = (
            _sliding_minimum(packed, window - prefix_len + 1) & position_mask
        ).astype(np.int64)
        text_ends = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start + 1, block_start + len(block)]
                    )
                )
            ]
            - block_start
        )
        for end in text_ends:
            anchors[max(end - window + 1, 0) : end] = -1
        start = np.flatnonzero(mark_run_starts(anchors))
        size = np.diff(start, append=len(anchors)) + window - 1
        start, size = start[anchors[start] >= 0], size[anchors[start] >= 0]
        anchor = anchors[start]
        segments = AnchoredSegments(
            block_start + start, size, anchor - start, hashes[anchor].view(np.int64), 0
        )
        yield _collapse_periodic_runs(data, block_start + text_ends, segments, window)


class Strings(NamedTuple):
    """Byte strings stored as zero-padded rows of big-endian 8-byte keys."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def at(cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> "Strings":
        width = 8 * (lengths.max() // 8 + 1)
        rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        rows *= np.arange(width, dtype=np.int32) < lengths[:, None].astype(np.int32)
        return cls(rows.view(">u8").astype(np.uint64), lengths)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of row indices."""
        mismatches = self.keys[left] != self.keys[right]
        mismatches[:, -1] = True
        column = mismatches.argmax(axis=1)
        difference = self.keys[left, column] ^ self.keys[right, column]
        n_trailing = np.searchsorted(
            256 ** np.arange(8, dtype=np.uint64), difference, "right"
        )
        return np.minimum(
            8 * column + 8 - n_trailing, np.minimum(*self.lengths[[left, right]])
        )

    def sorted_order(self) -> np.ndarray:
        """Return the sort order using multikey quicksort (Bentley and Sedgewick, 1997).

        All unsorted ranges are processed at once. Each is partitioned three ways around the key
        of its middle string, and the equal partition advances to the next key. The final key is
        the string length, which distinguishes padding from zero bytes.
        """
        keys = np.column_stack([self.keys, self.lengths.astype(np.uint64)])
        order = np.arange(len(keys))
        positions = order.copy()
        depth = np.zeros(len(keys), np.int64)
        is_start = order == 0
        while len(positions):
            range_starts = np.flatnonzero(is_start)
            range_ids = np.cumsum(is_start) - 1
            key = keys[order[positions], depth]
            pivot = key[
                range_starts + np.diff(range_starts, append=len(positions)) // 2
            ][range_ids]
            partition = 3 * range_ids + (key >= pivot) + (key > pivot)
            perm = np.argsort(partition, kind="stable")
            order[positions] = order[positions[perm]]
            depth = (depth + (key == pivot))[perm]
            is_start = mark_run_starts(partition[perm])
            active = ~_is_singleton_range(is_start) & (depth < keys.shape[1])
            positions = positions[active]
            depth = depth[active]
            is_start = is_start[active]
        return order


def _is_singleton_range(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element ranges, given a mask of range starts."""
    return is_start & np.append(is_start[1:], True)


class SuffixComparison(NamedTuple):
    """Match lengths before and after each suffix's anchor; both are 0 if it has no match."""

    back: np.ndarray
    onward: np.ndarray
    at_boundary: np.ndarray


def compare_bucket(
    data: np.ndarray,
    offsets: np.ndarray,
    before: np.ndarray,
    window: int,
    prefix_len: int,
) -> SuffixComparison:
    """Sort the anchored suffixes of a bucket's segments and find all duplicate windows.

    Suffixes with a common prefix of ``depth`` bytes are adjacent in the suffix array. Two of them
    share a window if their preceding ``window - depth`` bytes also match. The longest such match
    is with an adjacent suffix when sorted by the reversed preceding bytes. LCP intervals are
    visited from widest to narrowest.

    ``at_boundary`` indexes the distinct segments with the bucket's lowest or highest anchor prefix.
    """
    anchors = offsets[:-1] + before
    suffixes = Strings.at(data, anchors, offsets[1:] - anchors)
    preceding = Strings.at(data[::-1], len(data) - anchors, before)
    order = suffixes.sorted_order()
    back_rank = np.argsort(preceding.sorted_order())
    lcp = np.append(0, suffixes.common_prefix(order[:-1], order[1:]))
    is_start = lcp < prefix_len

    prefix_rank = np.cumsum(is_start)
    boundary_rows = order[(prefix_rank == 1) | (prefix_rank == prefix_rank[-1])]
    distinct = {
        (before[row], data[offsets[row] : offsets[row + 1]].tobytes()): row
        for row in boundary_rows
    }

    back_len, forward_len = np.zeros((2, len(anchors)), np.int64)
    while (active := ~_is_singleton_range(is_start)).any():
        order = order[active]
        lcp = lcp[active]
        is_start = is_start[active]
        range_ids = np.cumsum(is_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_start, window, lcp), np.flatnonzero(is_start)
        )
        depth = depth[range_ids]
        back_order = order[np.argsort(range_ids * len(anchors) + back_rank[order])]
        right = np.flatnonzero(~is_start)
        back_lcp = preceding.common_prefix(back_order[right - 1], back_order[right])
        is_match = back_lcp + depth[right] >= window
        right = right[is_match]
        back_lcp = back_lcp[is_match]
        for rows in (back_order[right - 1], back_order[right]):
            back_len[rows], forward_len[rows] = (
                np.maximum(back_len[rows], back_lcp),
                depth[right],
            )
        is_start |= lcp == depth
    return SuffixComparison(
        back_len, forward_len, np.fromiter(distinct.values(), np.int64)
    )
