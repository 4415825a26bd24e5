"""Predefined queries that run the text operators over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for a subset of the documents, and ``benchmark`` (item_id, text). Where an operator returns
full texts or token lists, its query returns their SHA-256 digests, which are easy to compare
between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from saldo.llm import bpe
from saldo.llm.boilerplate import remove_boilerplate
from saldo.llm.bpe_vocabulary import BpeVocabulary
from saldo.llm.corpus import materialize_table, read_table, with_label
from saldo.llm.decontamination import detect_contamination
from saldo.llm.language_id import identify_languages, train_language_id
from saldo.llm.near_duplicates import cluster_near_duplicates
from saldo.llm.perplexity import classify_by_perplexity
from saldo.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from saldo.llm.suffix_dedup import remove_repeats
from saldo.llm.token_counts import UnigramVocabulary, count_tokens
from saldo.llm.toxicity import score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.3


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_bpe(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return BpeVocabulary.from_file(
        _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )


def _is_held_out() -> Column:
    """Flag the 25% of documents held out from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return its token count and digests of its ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_byte_bpe(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes.

    Returns removal counts and a digest of the remaining text for each document.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the base and learned quality rules."""
    statistics = materialize_table(
        compute_text_statistics(read_table(spark, data_dir, "documents")), "statistics"
    )
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's perplexity and keep flag, using a model trained on high-quality texts."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_by_perplexity(docs, labels)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language and its probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_id(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per text: the overlapping word count and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that occur in at least ten sources and ten distinct texts."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability with a model fitted on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(with_label(docs, labels.filter(~_is_held_out()), "toxic"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each text's most likely segmentation under a 32k vocabulary."""
    vocabulary = UnigramVocabulary.from_file(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
