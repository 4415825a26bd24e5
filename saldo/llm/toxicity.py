"""Score toxicity by the bytes that a toxic zstandard dictionary saves over an ordinary one.

Toxic documents consist mostly of ordinary words, so dictionaries of each class's most frequent
strings would be nearly identical. They are trained contrastively instead. The toxic dictionary
holds words that are significantly more frequent in toxic texts. The ordinary dictionary holds hard
negatives, the ordinary words most similar to those, so that a partial match saves nothing.

A window's compressed length is the sum over its words, each compressed independently. This avoids
spurious matches across words, and each distinct word is compressed only once. The savings
threshold and the mapping from savings to probability are calibrated on labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    pmod,
    xxhash64,
)

from saldo.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    extract_lowercase_words,
    mark_run_starts,
)
from saldo.llm.corpus import filter_most_frequent, document_id, sanitized_text
from saldo.session import work_tables

WINDOW_WORDS = 64
CALIBRATION_FOLDS = 4

# Candidate thresholds: the minimum bytes the toxic dictionary must save for a word to count.
MIN_SAVINGS = (1, 2, 3, 4, 5)

# Dictionary limits: maximum word length, and the number of candidate words for each dictionary.
LONGEST_WORD = 32
TOXIC_WORDS = 4096
ORDINARY_WORDS = 100_000

# Maximum number of words in each task's savings cache.
MAX_CACHED_WORDS = 400_000

# zstandard stores incompressible input raw. Appending this run makes every word compressible.
PRIMER = b"\2" * 24
PADDING = b"\1" * 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The content of the two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


class _CompressionComparator:
    """Compares the compressed size of words under the two dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self.toxic = self._compressor(dictionaries.toxic)
        self.ordinary = self._compressor(dictionaries.ordinary)
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            window_log=22,
            hash_log=17,
            chain_log=17,
            search_log=6,
        )
        dictionary = zstandard.ZstdCompressionDict(
            PADDING + content + PADDING, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def _saving(self, word: str) -> int:
        if (saving := self.known.get(word)) is None:
            payload = f" {word} ".encode() + PRIMER
            saving = len(self.ordinary.compress(payload)) - len(
                self.toxic.compress(payload)
            )
            if len(word) <= LONGEST_WORD:
                self.known[word] = saving
        return saving

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per word, and each text's word offsets."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        words = extract_lowercase_words(texts)
        savings = np.fromiter(
            map(self._saving, words.distinct.to_numpy(False)), np.int32
        )
        return savings[words.codes], words.bounds


def _compute_savings_features(
    savings: np.ndarray, offsets: np.ndarray, min_saving: int
) -> np.ndarray:
    """Return ``log1p`` of the maximum and mean bytes saved per window for each text."""
    prefix_sums = lengths_to_offsets(np.where(savings >= min_saving, savings, 0))
    lengths = np.diff(offsets)
    ends = np.minimum(
        np.arange(len(savings)) + WINDOW_WORDS, np.repeat(offsets[1:], lengths)
    )
    max_saving = np.zeros(len(lengths))
    max_saving[lengths > 0] = np.maximum.reduceat(
        prefix_sums[ends] - prefix_sums[:-1], offsets[:-1][lengths > 0]
    )
    mean_saving = (
        np.diff(prefix_sums[offsets]) * WINDOW_WORDS / (lengths + WINDOW_WORDS)
    )
    return np.log1p(np.column_stack([max_saving, mean_saving]))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model. ``weights`` holds the max and mean savings coefficients and the intercept."""

    dictionaries: CompressionDictionaries
    min_saving: int
    weights: np.ndarray


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return ``(word, aside, toxic, texts)``: toxic and total document frequencies per fold."""

    def count_batches(batches):
        for chunk in iter_chunks(batches):
            words = extract_lowercase_words(chunk["text"])
            rows = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
            pairs = np.sort(rows << 32 | words.codes)
            rows, codes = np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = [
                np.bincount(c, minlength=len(words.distinct))
                for c in (codes[is_toxic], codes)
            ]
            yield pa.record_batch([words.distinct, *counts], ["word", "toxic", "texts"])

    def count_fold(is_holdout: bool) -> DataFrame:
        fold = examples.filter(col("aside") == is_holdout)
        partial_counts = fold.mapInArrow(
            count_batches, "word string, toxic bigint, texts bigint"
        )
        return partial_counts.withColumn("aside", lit(is_holdout))

    return (
        count_fold(True)
        .union(count_fold(False))
        .filter(length("word") <= LONGEST_WORD)
        .groupBy("word", "aside")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )


def _find_hard_negatives(
    toxic_words: Sequence[str], ordinary_words: Sequence[str]
) -> list[str]:
    """Return the first ordinary word containing each toxic-word substring of length 3 or more."""
    substrings = {
        w[a:b]
        for w in toxic_words
        for a in range(len(w))
        for b in range(a + 3, len(w) + 1)
    }
    word_by_substring: dict[str, str] = {}
    for word in ordinary_words:
        for start in range(len(word) - 2):
            end = start + 3
            while end <= len(word) and word[start:end] in substrings:
                word_by_substring.setdefault(word[start:end], word)
                end += 1
    return list(dict.fromkeys(word_by_substring.values()))


def _train_dictionaries(counts: DataFrame) -> CompressionDictionaries:
    """Build both dictionaries from one ``(word, toxic, texts)`` row per word."""
    totals = counts.selectExpr("sum(toxic)", "sum(texts)", "count_if(toxic > 0)")
    n_toxic, n_total, n_candidates = totals.first()
    if not n_toxic or n_toxic == n_total:
        return CompressionDictionaries(b"", b"")
    base_rate = n_toxic / n_total
    toxic_rate = col("toxic") / col("texts")
    has_high_toxic_rate = toxic_rate >= (1 + base_rate) / 2
    # Compare each word's rate of toxic texts with the base rate.
    log_likelihood_ratio = col("toxic") * log(toxic_rate / base_rate) + coalesce(
        (col("texts") - col("toxic")) * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )

    def collect_padded_words(words: DataFrame) -> list[str]:
        table = words.toArrow().sort_by(
            [("texts", "descending"), ("word", "ascending")]
        )
        return [f" {word} " for word in table["word"].to_pylist()]

    significant = counts.filter(
        has_high_toxic_rate & (log_likelihood_ratio >= math.log(n_candidates))
    )
    toxic_words = collect_padded_words(
        significant.orderBy(log_likelihood_ratio.desc(), "word").limit(TOXIC_WORDS)
    )
    ordinary_words = collect_padded_words(
        filter_most_frequent(
            counts.filter(~has_high_toxic_rate), "texts", ORDINARY_WORDS
        )
    )
    return CompressionDictionaries(
        "".join(toxic_words).encode(),
        "".join(_find_hard_negatives(toxic_words, ordinary_words)).encode(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(bins: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit ridge logistic regression to (best, mean, toxic, texts) rows; return loss and weights."""
    features, n_toxic, n_total = (
        np.column_stack([bins[:, :2], np.ones(len(bins))]),
        *bins.T[2:],
    )
    ridge, weights = np.array([0.1, 0.1, 0.01]), np.zeros(3)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            n_total @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + ridge @ candidate**2 / 2
        )

    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (n_total * probs - n_toxic) + ridge * weights
        hessian = features.T * (n_total * probs * (1 - probs)) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
    return loss(weights), weights


def _calibrate(
    examples: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, np.ndarray]:
    """Return the savings threshold and weights that minimize the loss on held-out examples."""

    def extract_features(batches):
        comparator = _CompressionComparator(dictionaries)
        for chunk in iter_chunks(batches):
            savings, offsets = comparator.savings(chunk["text"])
            for min_saving in MIN_SAVINGS:
                # Binning leaves a few thousand distinct rows regardless of the number of examples.
                max_saving, mean_saving = (
                    np.round(
                        _compute_savings_features(savings, offsets, min_saving) * 16
                    ).T
                    / 16
                )
                columns = [
                    np.full(len(chunk), min_saving),
                    max_saving,
                    mean_saving,
                    chunk["toxic"],
                ]
                yield pa.record_batch(columns, ["min_saving", "best", "mean", "toxic"])

    bins = np.array(
        examples.mapInArrow(
            extract_features,
            "min_saving bigint, best double, mean double, toxic boolean",
        )
        .groupBy("min_saving", "best", "mean")
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    bins = bins[np.lexsort(bins.T)]
    fits = {
        threshold: _fit_logistic(bins[bins[:, 0] == threshold, 1:])
        for threshold in MIN_SAVINGS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def train_toxicity(examples: DataFrame) -> ToxicityModel:
    """Train a model on the distinct ``(text, toxic)`` rows with a non-null label (0 or 1).

    Calibration uses a 25% holdout with dictionaries trained on the rest, or all texts if the
    holdout is missing a class. The final dictionaries are trained on all texts. If there are no
    toxic examples, every score is 0.
    """
    labelled = (
        examples.select(sanitized_text(), col("toxic").cast("boolean"))
        .dropna()
        .distinct()
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    with work_tables(examples.sparkSession) as materialize:
        labelled = materialize(labelled.withColumn("aside", is_holdout))
        fold_labels = labelled.select("aside", "toxic").distinct().collect()
        if not any(row.toxic for row in fold_labels):
            return ToxicityModel(
                CompressionDictionaries(b"", b""), 1, np.array([0, 0, -np.inf])
            )
        fold_counts = materialize(_compute_document_frequencies(labelled))
        totals = (F.sum(name).alias(name) for name in ("toxic", "texts"))
        final_dicts = _train_dictionaries(
            materialize(fold_counts.groupBy("word").agg(*totals))
        )
        if sum(row.aside for row in fold_labels) < 2:
            return ToxicityModel(final_dicts, *_calibrate(labelled, final_dicts))
        calibration_dicts = _train_dictionaries(fold_counts.filter("NOT aside"))
        return ToxicityModel(
            final_dicts, *_calibrate(labelled.filter("aside"), calibration_dicts)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row: its toxicity probability, based on the full text.

    Null or empty text scores the same as any text with no toxic matches, and identical texts get
    identical scores. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input returns no rows. No shuffle is required.
    """

    def score_batches(batches):
        comparator = _CompressionComparator(model.dictionaries)
        weights = model.weights
        for chunk in iter_chunks(batches):
            features = _compute_savings_features(
                *comparator.savings(chunk["text"]), model.min_saving
            )
            scores = _sigmoid(features @ weights[:-1] + weights[-1])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return docs.select(document_id(), sanitized_text()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
