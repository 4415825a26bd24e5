"""Byte-level BPE vocabulary: pre-tokenizes text into words and applies merges to their bytes."""

from __future__ import annotations

import heapq
import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from saldo.llm.batches import (
    Words,
    build_binary_column,
    lengths_to_offsets,
    to_code_points,
    flatten_binary_column,
    build_list_column,
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Words up to this many bytes are merged in vectorized batches, longer ones one by one with a heap.
SHORT_WORD_LENGTH = 48

# Total bytes of words per vectorized merge batch, kept small enough to fit in the CPU cache.
SLAB_BYTES = 1 << 16


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using the same Unicode version as the tokenizers library."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    for char_class, pattern in {
        LETTER: r"\P{L}+",
        NUMBER: r"\P{N}+",
        SPACE: r"\S+",
    }.items():
        members = normalizers.Replace(Regex(pattern), "").normalize_str(characters)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _build_byte_char_map() -> dict[int, int]:
    """Map the placeholder code points used in vocabulary files back to their bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned code points from U+0100 up.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


@dataclass(frozen=True)
class BpeVocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer.

    ``pairs`` lists the merges in rank order, packed as ``left_id << 32 | right_id``. ``merged``
    holds the token ID that each merge produces.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        """Load a tokenizers JSON file, raising ``ValueError`` if the model is unsupported."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_byte_char_map()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_to_id = {
            token.translate(char_to_byte).encode("latin-1"): token_to_id[token]
            for token in token_to_id
        }
        id_to_bytes = {token_id: token for token, token_id in bytes_to_id.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            np.array([bytes_to_id[bytes([byte])] for byte in range(256)]),
            pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                dtype="int64",
            ),
            np.array([token_to_id[left + right] for left, right in merges], np.int64),
            special_ids,
            _build_character_classes(),
        )

    def split(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts into words that are merged separately. A special token is one word."""
        segments, text_offsets, is_special = self._around_special_tokens(texts)
        code_points, char_offsets = to_code_points(segments)
        is_word_start = self._word_starts(code_points, char_offsets)
        if is_special.any():
            is_word_start &= ~np.repeat(is_special, np.diff(char_offsets))
            is_word_start[char_offsets[:-1][is_special]] = True
        data, byte_offsets = flatten_binary_column(segments)
        word_offsets = np.append(
            np.flatnonzero(data & 0xC0 != 0x80)[is_word_start], len(data)
        )
        return Words.of(
            build_binary_column(data, word_offsets),
            np.searchsorted(word_offsets, byte_offsets[text_offsets]),
        )

    def _around_special_tokens(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split on special tokens; return segments, per-text offsets and a special-token mask."""
        pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            return texts, np.arange(len(texts) + 1), np.zeros(len(texts), bool)
        segments = pa.array(
            [re.split(f"({pattern})", text) for text in texts.to_pylist()]
        )
        is_special = pc.is_in(segments.values, pa.array(list(self.special_ids)))
        return (
            segments.values,
            segments.offsets.to_numpy(),
            is_special.to_numpy(zero_copy_only=False),
        )

    def _word_starts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word starts under the byte-level split pattern, for all texts at once.

        A word is a contraction or a run of one character class. When whitespace precedes other
        text, its last character is split off; if that is a plain space, it starts the next word.
        """
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True
        char_classes = self.kinds[code_points]
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_last_space
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[code_points[matches + i] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start[:-1]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, applying merges lowest rank first, then left to right."""
        data, offsets = flatten_binary_column(words)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for token, token_id in self.special_ids.items():
            if (word_index := words.index(token.encode()).as_py()) >= 0:
                ids[starts[word_index] : offsets[word_index + 1]] = -1
                ids[starts[word_index]], lengths[word_index] = token_id, 1
        for length in range(2, min(lengths.max(initial=0), SHORT_WORD_LENGTH) + 1):
            group_starts = starts[lengths == length]
            batch_size = SLAB_BYTES // length
            for batch_start in range(0, len(group_starts), batch_size):
                positions = (
                    group_starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                ids[positions] = self._merge_side_by_side(ids[positions])
        for word_index in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            positions = slice(starts[word_index], offsets[word_index + 1])
            ids[positions] = self._merge_alone(ids[positions])
        is_token = ids >= 0
        return build_list_column(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ID pair, or ``len(self.pairs)`` if it cannot be merged."""
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _merge_side_by_side(self, words: np.ndarray) -> np.ndarray:
        """Merge a batch of equal-length words, one per column. Removed positions are set to -1.

        A merge only affects the two adjacent pairs, so only their ranks are recomputed.
        """
        n_words = words.shape[1]
        no_merge = len(self.pairs) << 32
        # Each word is a circular doubly linked list of positions with a -1 sentinel.
        ids = np.append(words, np.full(n_words, -1))
        positions = np.arange(len(ids))
        prev_pos = np.roll(positions, n_words)
        next_pos = np.roll(positions, -n_words)
        priorities = self._ranks(ids, ids[next_pos]) << 32 | positions
        while len(
            best := (minima := priorities.reshape(-1, n_words).min(axis=0))[
                minima < no_merge
            ]
        ):
            left = best & 0xFFFFFFFF
            merged_ids = self.merged[best >> 32]
            right = next_pos[left]
            predecessor = prev_pos[left]
            successor = next_pos[right]
            ids[left], ids[right] = merged_ids, -1
            next_pos[left], prev_pos[successor] = successor, left
            priorities[predecessor] = (
                self._ranks(ids[predecessor], merged_ids) << 32 | predecessor
            )
            priorities[left] = self._ranks(merged_ids, ids[successor]) << 32 | left
            priorities[right] = no_merge
        return ids[:-n_words].reshape(words.shape)

    def _merge_alone(self, word: np.ndarray) -> np.ndarray:
        """Merge a single word of any length in ``O(n log n)`` time using a heap."""
        ranks = self._ranks(word[:-1], word[1:])
        length = len(word)
        mergeable = np.flatnonzero(ranks < len(self.pairs))
        heap = np.sort(ranks[mergeable] * length + mergeable).tolist()
        # Doubly linked list with a -1 sentinel at both ends. Removed positions are also set to -1.
        ids = memoryview(np.append(word, -1))
        prev_pos = memoryview(np.arange(-1, length))
        next_pos = memoryview(np.arange(1, length + 1))
        while heap:
            rank, left = divmod(heapq.heappop(heap), length)
            right = next_pos[left]
            if ids[left] << 32 | ids[right] != self.pairs.values[rank]:
                continue
            ids[left], ids[right] = int(self.merged[rank]), -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pair_left, pair_right in (
                (prev_pos[left], left),
                (left, next_pos[left]),
            ):
                if (pair := ids[pair_left] << 32 | ids[pair_right]) in self.pairs:
                    heapq.heappush(heap, self.pairs.get_loc(pair) * length + pair_left)
        return np.asarray(ids)[:-1]
