"""Perplexity-based document filtering with a Kneser-Ney model trained on trusted text.

The model operates on UTF-8 bytes, so it needs no vocabulary and has no out-of-vocabulary words.
Each word is followed by one separator: a space, or ``DITTO`` if it repeats the previous word.
Without that marker, a text repeating one common word would score as more fluent than normal prose.

The model is never broadcast. Texts are packed into compressed blocks of a few megabytes, and each
block's distinct n-grams are looked up with a join partitioned by n-gram. An n-gram appears at most
once per block, so there are no hot keys. The blocks are bucketed, so the lookup results can be
joined back without shuffling the blocks.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    grouping,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    pmod,
    struct,
)

from saldo.llm.batches import (
    iter_chunks,
    flatten_binary_column,
    build_list_column,
    row_sums,
    mark_run_starts,
    split_on_whitespace,
)
from saldo.llm.corpus import (
    KEY_TYPE,
    materialize_table,
    row_key,
    sanitized_text,
    join_document_results,
    with_label,
)
from saldo.llm.kneser_ney import KneserNey
from saldo.operators.skew import join_salted
from saldo.session import get_shared_folder, get_shuffle_partitions, work_tables
from saldo.sources import paths

NGRAM_ORDER = 4
BLOCK_BYTES = 4 << 20

# Sentinel bytes that never occur in valid UTF-8.
BEGIN, DITTO = 0xFF, 0xFE

# One fold of the trusted texts is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 5

# Languages with fewer calibration texts fall back to the global threshold.
MIN_CALIBRATION_TEXTS = 5


def _encode_symbols(texts: pa.Array, order: int) -> tuple[bytes, np.ndarray]:
    """Return the texts encoded as model symbols, and their bounds excluding ``BEGIN`` padding."""
    words, text_offsets = split_on_whitespace(texts)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[text_offsets] = False
    data, word_offsets = flatten_binary_column(words)
    delimited = np.insert(
        data, word_offsets[1:], np.where(is_repeat[:-1], DITTO, ord(" "))
    )
    bounds = word_offsets[text_offsets] + text_offsets
    return (
        np.insert(delimited, np.repeat(bounds[:-1], order - 1), BEGIN).tobytes(),
        bounds,
    )


def _extract_ngrams(symbols: bytes, order: int) -> np.ndarray:
    """Return the integer-encoded n-gram ending at each symbol other than ``BEGIN``."""
    byte_windows = np.ndarray(
        len(symbols), ">i8", bytes(8) + symbols, offset=1, strides=1
    )
    ngrams = (
        byte_windows[np.frombuffer(symbols, np.uint8) != BEGIN]
        .byteswap(True)
        .view("<i8")
    )
    ngrams &= (1 << 8 * order) - 1
    ngrams |= 1 << 8 * order
    return ngrams


def _count_ngrams(symbols: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _extract_ngrams(symbols, order)
    ngrams.sort()
    run_starts = np.flatnonzero(mark_run_starts(ngrams))
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))


def train_language_model(trusted: DataFrame, order: int = NGRAM_ORDER) -> KneserNey:
    """Count every n-gram of every ``text`` and estimate the model from the counts."""

    def count_batch_ngrams(batches):
        for chunk in iter_chunks(batches, size=BLOCK_BYTES):
            ngram_counts = _count_ngrams(
                _encode_symbols(chunk["text"], order)[0], order
            )
            yield pa.record_batch(list(ngram_counts), ["gram", "count"])

    partial_counts = trusted.select(sanitized_text()).mapInArrow(
        count_batch_ngrams, "gram bigint, count bigint"
    )
    with work_tables(trusted.sparkSession) as materialize:
        counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        return KneserNey.estimate(counts, order, materialize)


@contextmanager
def _materialize_blocks(docs: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield a temporary table with one row per block of documents, bucketed by ``block``."""

    def pack_blocks(batches):
        for chunk in iter_chunks(batches, size=BLOCK_BYTES):
            symbols, bounds = _encode_symbols(chunk["text"], order)
            arrays = {"keys": chunk["key"], "langs": chunk["lang"], "bounds": bounds}
            arrays["grams"] = _count_ngrams(symbols, order)[0]
            row = {
                name: build_list_column(values, [0, len(values)])
                for name, values in arrays.items()
            }
            yield pa.record_batch({**row, "symbols": [zstandard.compress(symbols)]})

    spark = docs.sparkSession
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    blocks = docs.select(
        row_key(), col("lang").cast("string"), sanitized_text()
    ).mapInArrow(
        pack_blocks,
        f"keys array<{KEY_TYPE}>, langs array<string>, bounds array<bigint>, grams array<bigint>, "
        "symbols binary",
    )
    with paths.temporary_folder(spark, get_shared_folder(spark)) as folder:
        (
            blocks.withColumn("block", monotonically_increasing_id())
            .write.bucketBy(get_shuffle_partitions(spark), "block")
            .saveAsTable(
                table_name, "parquet", path=f"{folder}/blocks", compression="zstd"
            )
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _score_blocks(batches, order: int):
    for batch in batches:
        for block in batch.to_struct_array():
            unique_ngrams, costs = (
                field.to_numpy() for field in block["answers"].values.flatten()
            )
            ngrams = _extract_ngrams(
                zstandard.decompress(block["symbols"].as_buffer()), order
            )
            bounds = block["bounds"].values.to_numpy()
            lengths = np.diff(bounds)
            cross_entropy = row_sums(
                costs[pd.Index(unique_ngrams).get_indexer(ngrams)], bounds
            ) / lengths.clip(1)
            yield pa.record_batch(
                {
                    "key": block["keys"].values,
                    "lang": block["langs"].values,
                    "n_symbols": lengths,
                    "perplexity": pa.array(np.exp(cross_entropy), mask=lengths == 0),
                }
            )


def compute_perplexities(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Return ``(key, lang, n_symbols, perplexity)`` for every row.

    ``perplexity`` is null for texts without words.
    """
    order = model.order
    with _materialize_blocks(docs, order) as blocks, work_tables(
        docs.sparkSession
    ) as materialize:
        block_ngrams = blocks.select("block", explode("grams").alias("gram"))
        neg_log_prob = (-log("probability")).cast("float").alias("cost")
        ngram_costs = materialize(
            model.probabilities(block_ngrams, materialize).select("gram", neg_log_prob)
        )
        block_costs = (
            block_ngrams.join(ngram_costs, "gram")
            .repartition(get_shuffle_partitions(docs.sparkSession), "block")
            .groupBy("block")
            .agg(collect_list(struct("gram", "cost")).alias("answers"))
        )
        scored = (
            blocks.drop("grams")
            .join(block_costs, "block", "left")
            .withColumn("answers", coalesce("answers", array()))
            .mapInArrow(
                lambda batches: _score_blocks(batches, order),
                f"key {KEY_TYPE}, lang string, n_symbols bigint, perplexity double",
            )
        )
        return materialize_table(scored, "perplexities")


def _is_calibration_row(key: Column) -> Column:
    """Select calibration rows by text hash, so their duplicates cannot leak into training."""
    return pmod(key["text_hash"], lit(CALIBRATION_FOLDS)) == 0


def _score_and_classify(
    docs: DataFrame, labels: DataFrame, order: int, quantile: float, tolerance: float
) -> DataFrame:
    trusted = labels.where(col("quality") == 1)
    training = with_label(docs, trusted, "quality").where(
        ~_is_calibration_row(row_key())
    )
    scored = compute_perplexities(docs, train_language_model(training, order))
    scored = scored.withColumn("doc_id", col("key.doc_id"))

    # Deduplicate by text so that a large group of duplicates cannot dominate the quantile.
    calibration = (
        scored.where(_is_calibration_row(col("key")) & col("perplexity").isNotNull())
        .join(trusted.select("doc_id"), "doc_id", "semi")
        .groupBy("lang", "key.text_hash")
        .agg(F.min("perplexity").alias("perplexity"))
    )
    # Rounding limits cardinality, so the exact quantile aggregates map-side in bounded memory.
    threshold_agg = tolerance * exp(percentile(F.round(log("perplexity"), 3), quantile))
    thresholds = materialize_table(
        calibration.rollup("lang").agg(
            threshold_agg.alias("limit"),
            count("*").alias("texts"),
            grouping("lang").alias("pooled"),
        ),
        "perplexity-limits",
    )
    global_threshold = thresholds.where("pooled = 1").agg(F.max("limit")).first()[0]
    lang_thresholds = thresholds.where(
        f"pooled = 0 AND lang IS NOT NULL AND texts >= {MIN_CALIBRATION_TEXTS}"
    )
    threshold = coalesce("limit", lit(global_threshold).cast("double"))
    is_kept = coalesce(col("perplexity") <= threshold, col("perplexity").isNotNull())
    return join_salted(
        scored, lang_thresholds.select("lang", "limit"), ["lang"], "left"
    ).select(
        "key",
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        is_kept.alias("kept"),
    )


def classify_by_perplexity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = NGRAM_ORDER,
    quantile: float = 0.9,
    tolerance: float = 1.5,
) -> DataFrame:
    """Return ``(doc_id, lang, perplexity, threshold, kept)`` for every row of ``docs``.

    Trusted texts are those whose ``quality`` in ``labels`` is 1. They are split 80/20 into training
    and calibration sets. Each language's threshold is ``tolerance`` times the ``quantile`` of the
    perplexities of its deduplicated calibration texts. A document is kept if its perplexity is at
    or below that threshold. Duplicate labels count once.

    A null or rare ``lang`` falls back to the global threshold across all languages. Without trusted
    texts there is no threshold, and every text with at least one word is kept. A null or blank text
    has a null perplexity and is rejected. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    return _score_and_classify(docs, labels, order, quantile, tolerance).drop("key")


def filter_by_perplexity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = NGRAM_ORDER,
    quantile: float = 0.9,
    tolerance: float = 1.5,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that :func:`classify_by_perplexity` keeps."""
    rejected = _score_and_classify(docs, labels, order, quantile, tolerance).where(
        "NOT kept"
    )
    # A text may appear under several languages. Wrapping lang in a struct makes matching null-safe.
    rejected_langs = rejected.groupBy("key").agg(
        collect_set(struct("lang")).alias("rejected_as")
    )
    doc_lang = struct(col("document.lang").cast("string").alias("lang"))
    is_rejected = coalesce(array_contains("rejected_as", doc_lang), lit(False))
    return (
        join_document_results(docs, rejected_langs)
        .where(~is_rejected)
        .select("document.*")
    )
