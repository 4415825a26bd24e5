"""Array helpers for work inside a task.

A column of sequences is held as one flat array and its ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much is worked on at once. Temporary arrays take some tens of bytes per byte of text.
CHUNK_SIZE = 2 << 20
CHUNK_ROWS = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = CHUNK_SIZE,
    rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes or list items in ``column``.

    A run has at most ``rows`` rows, and a row larger than ``size`` comes alone.
    """
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        bounds = lengths_to_offsets(measure(values).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            fitting = np.searchsorted(bounds, bounds[start] + size, "right") - 1 - start
            count = int(np.clip(fitting, 1, rows))
            yield batch.slice(start, count)
            start += count


def flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column, without a copy of the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_list_column(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of lists of numbers."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths.to_numpy())


def build_list_column(
    values: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """The reverse of :func:`flat_list`."""
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), values)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row as a 64-bit number; 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and bounds of a string column."""
    points = np.frombuffer(
        str(flatten_binary_column(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class Words(NamedTuple):
    """The words of several texts, as places in a column of the distinct ones."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        coded = words.dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), bounds)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters other than white space, and their bounds by text."""
    lists = pc.utf8_split_whitespace(texts)
    runs = lists.flatten()
    filled = pc.binary_length(runs).to_numpy() > 0
    return runs if filled.all() else runs.filter(filled), lengths_to_offsets(filled)[
        lists.offsets
    ]


def extract_lowercase_words(texts: pa.Array) -> Words:
    """The lower-cased runs of letters, marks and digits."""
    # Only the distinct space-separated runs go through the regular expression.
    runs = Words.of(*split_on_whitespace(texts))
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(runs.distinct), r"[^\pL\pM\pN]+", " "
    )
    parts = Words.of(*split_on_whitespace(spaced))
    codes, bounds = flatten_list_column(
        build_list_column(parts.codes, parts.bounds).take(runs.codes)
    )
    return Words(parts.distinct, codes, bounds[runs.bounds])
