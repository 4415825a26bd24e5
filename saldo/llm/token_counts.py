"""Count the tokens in the optimal unigram segmentation without materializing them.

The optimal segmentation of a prefix does not depend on what follows. Each task therefore caches
distinct pre-tokens in a trie, with the forward (Viterbi) score at every node. A new pre-token is
scored only beyond its longest cached prefix, and a cached one needs only a lookup.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from saldo.llm.batches import (
    Words,
    build_binary_column,
    iter_chunks,
    flatten_binary_column,
    row_sums,
)
from saldo.llm.corpus import document_id, sanitized_text

# SentencePiece's space marker, and its penalty for unknown pieces relative to the rarest piece.
SPACE_MARK, UNKNOWN_PENALTY = "▁", 10.0

# A path cost is a packed integer: negative log probability in millionths in the high bits, token
# count in the low bits. This keeps sums exact and breaks ties in favour of fewer tokens.
SCORE_SCALE, COUNT_BITS = 1_000_000, 32

# Longer prefixes are rarely shared, so their scores are computed but not cached.
TRIE_DEPTH = 64

# Edge keys are ``node * EDGES + code point``. An odd multiplier spreads the hashes.
EDGES = 0x110001


def _encode_cost(log_probability: float, n_tokens: int) -> int:
    return (round(-log_probability * SCORE_SCALE) << COUNT_BITS) + n_tokens


class UnigramVocabulary:
    """Pieces and their log probabilities. Spaces are allowed only at the start of a piece."""

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ) -> None:
        if any(" " in piece.lstrip(" ") for piece in log_probabilities):
            raise ValueError("pieces that span several words are not supported")
        self.log_probabilities = dict(log_probabilities)
        self.byte_fallback = byte_fallback
        self.unknown = min(log_probabilities.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, log_probabilities), default=1)
        self.beginnings = {
            p[: end + 1] for p in log_probabilities for end in range(len(p))
        }

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model.

        Unigram models provide their own scores. BPE models only rank pieces by frequency, so
        their probabilities are estimated from the ranks using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in reserved_checks)
        ]
        scores = [model.get_score(n) for n in ids]
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        pieces = (model.id_to_piece(n).replace(SPACE_MARK, " ") for n in ids)
        return cls(
            dict(zip(pieces, scores)), any(map(model.is_byte, range(len(model))))
        )

    def pieces_ending(self, tail: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Match the suffixes of ``tail`` against the vocabulary.

        Return the longest suffix that is a prefix of some piece, and the ``(length, cost)`` of
        each piece that ``tail`` ends with.
        """
        suffixes = [tail[start:] for start in range(len(tail))]
        scores = self.log_probabilities
        pieces = [
            (len(suffix), _encode_cost(scores[suffix], 1))
            for suffix in suffixes
            if suffix in scores
        ]
        if tail[-1] not in scores:
            n_tokens = len(tail[-1].encode()) if self.byte_fallback else 1
            pieces.append((1, _encode_cost(self.unknown, n_tokens)))
        return next(
            (suffix for suffix in suffixes if suffix in self.beginnings), ""
        ), tuple(pieces)


class PrefixTrie:
    """Cache of pre-token prefix scores. Resets above ``max_nodes``, which only affects speed.

    Token counts for whole pre-tokens survive resets and are cached separately with the same limit.
    """

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int) -> None:
        self.vocabulary = vocabulary
        self.max_nodes = max_nodes
        self.endings: dict[str, tuple] = {}
        self.terminal_counts: dict[bytes, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.children: dict[int, int] = {}
        self.costs, self.tails = [0], [""]

    def count(self, word: bytes) -> int:
        return self.terminal_counts.get(word) or self._insert(word)

    def _pieces_ending(self, tail: str) -> tuple:
        if len(self.endings) > self.max_nodes // 4:
            self.endings.clear()
        return self.endings.setdefault(tail, self.vocabulary.pieces_ending(tail))

    def _insert(self, word: bytes) -> int:
        if len(self.costs) > self.max_nodes:
            self._clear()
        if len(self.terminal_counts) > self.max_nodes:
            self.terminal_counts.clear()
        children = self.children
        costs = self.costs
        tails = self.tails
        suffix_cache = self.endings
        text, node, path_costs = word.decode(), 0, [0]
        for character in text:
            if not (child := children.get(node * EDGES + ord(character))):
                break
            node = child
            path_costs.append(costs[node])

        depth, tail = len(path_costs) - 1, tails[node]
        for character in text[depth:]:
            tail += character
            tail, pieces = suffix_cache.get(tail) or self._pieces_ending(tail)
            best_cost = None
            for length, cost in pieces:
                cost += path_costs[-length]
                if best_cost is None or cost < best_cost:
                    best_cost = cost
            path_costs.append(best_cost)
            if depth < TRIE_DEPTH:
                children[node * EDGES + ord(character)] = len(costs)
                node, depth = len(costs), depth + 1
                costs.append(best_cost)
                tails.append(tail)
            else:
                del path_costs[: -self.vocabulary.longest]
        n_tokens = path_costs[-1] % (1 << COUNT_BITS)
        if len(word) <= TRIE_DEPTH:
            self.terminal_counts[word] = n_tokens
        return n_tokens


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split each text before every run of spaces. No piece can cross these boundaries."""
    data, offsets = flatten_binary_column(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    return Words.of(
        build_binary_column(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, max_nodes: int = 400_000
) -> DataFrame:
    """Return ``(doc_id, n_pre_tokens, n_tokens)`` for each row, in one pass without a shuffle.

    As in SentencePiece, a space is prepended to each text, and out-of-vocabulary characters fall
    back to UTF-8 bytes. No other normalization is applied. Ties between equally likely
    segmentations go to the shortest. ``max_nodes`` limits each task's trie, at about 200 bytes per
    node, and does not affect the counts.

    Null or empty text has 0 tokens, and long words are never truncated. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def count_batches(batches):
        trie = PrefixTrie(vocabulary, max_nodes)
        for chunk in iter_chunks(batches):
            words = _pre_tokenize(chunk["text"])
            counts = np.fromiter(
                map(trie.count, words.distinct.to_numpy(False)), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_pre_tokens": np.diff(words.bounds),
                    "n_tokens": row_sums(counts[words.codes], words.bounds),
                }
            )

    text = replace(sanitized_text(), lit(SPACE_MARK), lit(" "))
    prefixed_text = when(col("text") != "", concat(lit(" "), text)).otherwise("")
    return docs.select(document_id(), prefixed_text.alias("text")).mapInArrow(
        count_batches, "doc_id bigint, n_pre_tokens bigint, n_tokens bigint"
    )
