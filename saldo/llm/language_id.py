"""Language identification with sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 3-grams of the lower-cased letters, weighted by TF-IDF and L2-normalised.
The model is trained by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan
et al., "Ad click prediction: a view from the trenches", 2013): in each epoch, shards are trained
in parallel from the same state, and Spark averages their updates. Temperature scaling, fitted on
held-out examples, calibrates the predicted probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from saldo.llm.batches import iter_chunks, to_code_points, row_sums, mark_run_starts
from saldo.llm.corpus import document_id, sanitized_text
from saldo.session import work_tables

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# The model is broadcast and takes about 1 MB per language.
MAX_LANGUAGES = 256

# Small enough for a chunk's n-grams to be sorted within the CPU cache.
CHUNK_BYTES = 256 << 10

SHARD_EXAMPLES = 1000
CALIBRATION_FOLDS = 5
TEMPERATURES = np.geomspace(0.05, 20, 61)

_LETTER_PATTERN = regex.compile(r"\p{L}")


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased letter code points and the row index of each.

    A single 0 marks each run of non-letters and the start and end of each text.
    """
    code_points, bounds = to_code_points(texts)
    lowercase_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        character = chr(code_point)
        if _LETTER_PATTERN.match(character) or unicodedata.category(
            character
        ).startswith("M"):
            lowercase_lookup[code_point] = ord(character.lower()[0])
    letters = np.insert(lowercase_lookup[code_points], np.repeat(bounds, 2)[1:-1], 0)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(bounds) + 2)
    keep_mask = (letters != 0) | mark_run_starts(letters) | mark_run_starts(row_ids)
    return letters[keep_mask], row_ids[keep_mask]


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text term counts in CSR layout: feature indices, counts and row bounds."""
    letters, row_ids = _extract_letters(texts)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    ngram_keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + letters[offset:] + np.uint32(1)
        hashes *= np.uint32(0x9E3779B1)
        is_valid = (
            row_ids[offset:] == row_ids[: len(hashes)] if offset else letters != 0
        )
        ngram_keys.append(
            (row_ids[offset:] << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[is_valid]
        )
    keys = np.concatenate(ngram_keys)
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    bounds = np.searchsorted(
        keys[run_starts] >> FEATURE_BITS, np.arange(len(texts) + 1)
    )
    return (
        (keys[run_starts] % NUM_FEATURES).astype(np.intp),
        np.diff(run_starts, append=len(keys)),
        bounds,
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in the same layout as :func:`_count_terms`."""
    features, counts, bounds = _count_terms(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(row_sums(values * values, bounds)).astype(np.float32)
    return features, values / np.repeat(norms, np.diff(bounds)), bounds


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``; ``l1`` and ``l2`` are
    the regularisation strengths.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which are exactly 0 where ``abs(linear) <= l1``."""
        soft_thresholded = linear.clip(-self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def step(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one training example.

        ``state`` holds the accumulators ``(linear, grad_sq_sum)``, z and n in the paper, indexed
        by language and feature.
        """
        linear, grad_sq_sum = state[:, :, features]
        weights = self.weights(linear, grad_sq_sum)
        errors = np.exp(_log_softmax(weights @ values))
        errors[label] -= 1
        gradient = np.outer(errors, values)
        new_grad_sq_sum = grad_sq_sum + gradient * gradient
        linear += (
            gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[:, :, features] = linear, new_grad_sq_sum


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` is sorted, and ``weights`` has one row per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        features, values, bounds = _compute_tf_idf(texts, self.idf)
        scores = [
            row_sums(weights[features] * values, bounds) for weights in self.weights
        ]
        return np.column_stack(scores) / self.temperature


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches):
        counts = np.zeros(NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches, size=CHUNK_BYTES):
            np.add.at(counts, _count_terms(chunk["text"])[0], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    features, counts = partial_counts.groupBy("feature").sum("texts").toArrow().columns
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    idf: np.ndarray,
    state: np.ndarray,
    ftrl: FtrlParams,
    seed: int,
) -> np.ndarray:
    """Train each shard for one pass in a seeded order and return the averaged state."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard):
        idf_weights, initial_state = broadcast_state.value
        local_state = initial_state.copy()
        for chunk in iter_chunks(shard.sort_by("turn").to_batches(), size=CHUNK_BYTES):
            features, values, bounds = _compute_tf_idf(chunk["text"], idf_weights)
            for (start, end), label in zip(
                pairwise(bounds), chunk["label"].to_pylist()
            ):
                ftrl.step(local_state, features[start:end], values[start:end], label)
        delta = (local_state - initial_state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    indices, deltas = (
        examples.withColumn("turn", xxhash64("draw", "label", lit(seed)))
        .groupBy(pmod("turn", lit(num_shards)).alias("shard"))
        .applyInArrow(train_shard, "cell bigint, change float")
        .groupBy("cell")
        .sum("change")
        .toArrow()
        .columns
    )
    broadcast_state.destroy()
    averaged_state = state.copy()
    averaged_state.ravel()[indices.to_numpy()] += deltas.to_numpy() / num_shards
    return averaged_state


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples."""
    num_examples = examples.count()
    num_languages = len(model.languages)
    if not num_examples:
        return 1.0
    # Label smoothing prevents overconfidence when every example is classified correctly.
    targets = (num_examples * np.eye(num_languages) + 1) / (
        num_examples + num_languages
    )

    def compute_losses(batches):
        for chunk in iter_chunks(batches, size=CHUNK_BYTES):
            logits, chunk_targets = (
                model.logits(chunk["text"]),
                targets[chunk["label"].to_numpy()],
            )
            loss = [
                -(chunk_targets * _log_softmax(logits / t)).sum() for t in TEMPERATURES
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    grouped = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return grouped.sum("loss").orderBy("sum(loss)", "temperature").first().temperature


def train_language_id(
    docs: DataFrame, examples_per_language: int = 2500, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Rows with a null ``lang`` or no letters are skipped, and document frequencies are computed over
    all remaining rows. The weights and temperature are fitted on a deterministic stratified sample
    of about ``examples_per_language`` full texts per language, which also limits class imbalance.
    If there are no usable rows, the model has no languages. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(col("lang").cast("string"), sanitized_text())
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern)
    )
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    state = np.zeros((2, len(lang_counts), NUM_FEATURES), np.float32)
    if not lang_counts:
        return LanguageModel((), idf, state[0])

    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    examples = labelled.select(
        "text", label.alias("label"), xxhash64("text").alias("draw")
    )
    is_sampled = (
        pmod("draw", lit(list(lang_counts.values()))[col("label")])
        < examples_per_language
    )
    # Hold out calibration data only for languages with enough examples.
    can_hold_out = lit(
        [count >= 2 * CALIBRATION_FOLDS for count in lang_counts.values()]
    )[col("label")]
    is_held_out = can_hold_out & (pmod(xxhash64("draw"), lit(CALIBRATION_FOLDS)) == 0)
    with work_tables(docs.sparkSession) as materialize:
        sample = materialize(examples.filter(is_sampled).distinct())
        num_shards = max(math.ceil(sample.count() / SHARD_EXAMPLES), 1)
        for epoch in range(ftrl.epochs):
            state = _train_epoch(
                sample.filter(~is_held_out), num_shards, idf, state, ftrl, epoch
            )
        model = LanguageModel(tuple(lang_counts), idf, ftrl.weights(*state))
        return replace(
            model, temperature=_calibrate_temperature(sample.filter(is_held_out), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text alone, without a shuffle.

    Returns ``(doc_id, lang_pred, score)``, where ``score`` is the calibrated probability. Ties are
    broken alphabetically. A text that is null or has no letters gets ``und`` and 0, as does every
    text if the model has no languages. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """

    def predict_batches(batches):
        lang_codes = np.array([*model.languages, UNDETERMINED], object)
        for chunk in iter_chunks(batches, size=CHUNK_BYTES):
            predictions = np.full(len(chunk), -1)
            scores = np.zeros(len(chunk))
            if model.languages:
                has_letters = np.array(
                    [
                        bool(_LETTER_PATTERN.search(text))
                        for text in chunk["text"].to_pylist()
                    ]
                )
                probs = np.exp(_log_softmax(model.logits(chunk["text"])))[has_letters]
                predictions[has_letters], scores[has_letters] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": lang_codes[predictions],
                    "score": scores,
                }
            )

    texts = docs.select(document_id(), sanitized_text())
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )
