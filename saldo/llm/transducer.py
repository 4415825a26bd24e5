"""A minimal acyclic finite-state transducer (FST) mapping byte strings to integer sequences.

Each output is emitted on the earliest arc where all words using that arc agree on it. Equivalent
states are then merged, so words share both prefixes and suffixes (Mihov and Maurel,
"Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from saldo.llm.batches import (
    lengths_to_offsets,
    flatten_binary_column,
    flatten_list_column,
    build_list_column,
)

# Arc labels are the 256 byte values plus an end-of-word marker.
END, LABELS = 256, 257


class Transducer(NamedTuple):
    """FST with arcs sorted by ``state * LABELS + label``. The last state is the initial state."""

    arcs: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Transducer:
        """Build a transducer from ``(word, output)`` pairs. Words must be distinct."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            prefix_entries: list, depth: int
        ) -> tuple[int, tuple[int, ...]]:
            """Return the state for a ``depth``-byte prefix and the output emitted to reach it."""
            emitted = (
                commonprefix([output for _, output in prefix_entries]) if depth else ()
            )
            arcs = []
            for byte, group in groupby(
                prefix_entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                target, output = (
                    build_state(group, depth + 1) if byte else (0, group[0][1])
                )
                arcs.append((byte[0] if byte else END, target, output[len(emitted) :]))
            return states.setdefault(tuple(sorted(arcs)), len(states)), emitted

        build_state(sorted((word, tuple(output)) for word, output in entries), 0)
        arcs = [
            (state, *arc)
            for state, state_arcs in enumerate(states)
            for arc in state_arcs
        ]
        return cls(
            np.array([state * LABELS + label for state, label, _, _ in arcs], np.int64),
            np.array([target for _, _, target, _ in arcs], np.int64),
            lengths_to_offsets([len(output) for *_, output in arcs]),
            np.fromiter(chain.from_iterable(output for *_, output in arcs), np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays as little-endian 64-bit integers."""
        return np.concatenate([[len(self.arcs)], *self]).astype("<i8").tobytes()

    @classmethod
    def memory_mapped(cls, path: str) -> Transducer:
        """Memory-map a serialized transducer so that all tasks on a machine share its pages."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        n_arcs = data[0]
        return cls(*np.split(data[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run a vectorized lookup and return a mask of the known words and their outputs."""
        data, offsets = flatten_binary_column(words)
        is_known = np.zeros(len(words), bool)
        if not len(self.arcs) or not len(words):
            return is_known, pa.array([], pa.list_(pa.int32()))
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.zeros(len(labels), np.int64)
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        state = np.full(len(words), self.arcs[-1] // LABELS)
        arc_index = pd.Index(self.arcs, copy=False)
        while len(word_idx):
            label = labels[pos]
            arc = arc_index.get_indexer(state * LABELS + label)
            has_arc, at_end = arc >= 0, label == END
            visited_arcs[pos] = arc
            is_known[word_idx[has_arc & at_end]] = True
            active = has_arc & ~at_end
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self.targets[arc[active]]
        lengths = np.diff(offsets)
        path = visited_arcs[np.repeat(is_known, lengths)]
        outputs, arc_offsets = flatten_list_column(
            build_list_column(self.outputs, self.output_bounds).take(path)
        )
        return is_known, build_list_column(
            outputs.astype(np.int32), arc_offsets[lengths_to_offsets(lengths[is_known])]
        )
