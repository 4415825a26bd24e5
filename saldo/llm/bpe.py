"""Byte-level BPE encoding and decoding, with a lexicon of frequent words to speed up encoding.

A first pass counts all words in the corpus. The most frequent are encoded once and compiled, with
their token IDs, into a minimal finite-state transducer that every executor memory-maps. Encoding
looks up each word in it and applies BPE merges only on a miss, so the lexicon affects performance
but never the token IDs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from saldo.llm.batches import (
    Words,
    build_binary_column,
    lengths_to_offsets,
    iter_chunks,
    flatten_binary_column,
    flatten_list_column,
    build_list_column,
)
from saldo.llm.bpe_vocabulary import SHORT_WORD_LENGTH, BpeVocabulary
from saldo.llm.corpus import filter_most_frequent, document_id, sanitized_text
from saldo.llm.transducer import Transducer
from saldo.session import new_scratch_path, work_tables
from saldo.sources import paths

ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
DECODED_SCHEMA = "doc_id bigint, n_tokens bigint, packed_ids binary, text string"

# Flush a word pool once its chunks' distinct words and dictionary codes reach this many bytes.
POOL_BYTES = 24 << 20

Batches = Iterable[pa.RecordBatch]
WordPool = tuple[pa.Array, list[tuple[pa.RecordBatch, Words]]]


def _build_word_pool(chunks: list[tuple[pa.RecordBatch, Words]]) -> WordPool:
    dictionaries = [words.distinct for _, words in chunks]
    shared = Words.of(
        pa.concat_arrays(dictionaries), lengths_to_offsets(list(map(len, dictionaries)))
    )
    return shared.distinct, [
        (
            chunk,
            Words(shared.distinct, shared.codes[offset:][words.codes], words.bounds),
        )
        for (chunk, words), offset in zip(chunks, shared.bounds)
    ]


def _iter_word_pools(batches: Batches, vocabulary: BpeVocabulary) -> Iterator[WordPool]:
    """Yield ``(distinct words, chunks)`` for groups of chunks that share one word dictionary."""
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for chunk in iter_chunks([batch]):
            words = vocabulary.split(chunk["text"])
            chunks.append((chunk, words))
            if (
                buffered_bytes := buffered_bytes
                + words.distinct.nbytes
                + words.codes.nbytes
            ) >= POOL_BYTES:
                yield _build_word_pool(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_word_pool(chunks)


def count_words(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Pre-tokenize the documents and return ``(word, count)`` for each distinct word."""

    def count_partition(batches):
        for distinct_words, chunks in _iter_word_pools(batches, vocabulary):
            counts = sum(
                np.bincount(words.codes, minlength=len(distinct_words))
                for _, words in chunks
            )
            yield pa.record_batch(
                {"word": distinct_words.cast(pa.binary()), "count": counts}
            )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    docs: DataFrame, vocabulary: BpeVocabulary, size: int = 100_000
) -> str:
    """Write a lexicon of up to ``size`` most frequent words to shared storage; return its path."""
    spark = docs.sparkSession
    short_word_counts = count_words(docs, vocabulary).filter(
        length("word") <= SHORT_WORD_LENGTH
    )
    with work_tables(spark) as materialize:
        top_words = (
            filter_most_frequent(materialize(short_word_counts), "count", size)
            .toArrow()["word"]
            .combine_chunks()
        )
    lexicon = Transducer.compile(
        zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist())
    )
    path = paths.qualify_path(spark, new_scratch_path(spark, "lexicon") + ".fst")
    paths.write_new_file(spark, path, lexicon.to_bytes())
    return path


def _distribute_lexicon(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None
) -> str:
    """Distribute the lexicon to current and future executors; return its ``SparkFiles`` name."""
    lexicon_path = lexicon_path or compile_lexicon(docs, vocabulary)
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    return posixpath.basename(lexicon_path)


def _encode_words(
    words: pa.Array, transducer: Transducer, vocabulary: BpeVocabulary
) -> pa.ListArray:
    """Return each word's token IDs from the lexicon, falling back to BPE merges on a miss."""
    encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
    for chunk in iter_chunks(
        [pa.record_batch({"word": words})], "word", rows=len(words)
    ):
        in_lexicon, lexicon_ids = transducer.look_up(chunk["word"])
        combined_ids = pa.concat_arrays(
            [lexicon_ids, vocabulary.merge(chunk["word"].filter(~in_lexicon))]
        )
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        encoded_chunks.append(combined_ids.take(indices))
    return pa.concat_arrays(encoded_chunks)


def _encode_batches(
    batches: Batches, vocabulary: BpeVocabulary, lexicon_name: str
) -> Batches:
    transducer = Transducer.memory_mapped(SparkFiles.get(lexicon_name))
    for distinct_words, chunks in _iter_word_pools(batches, vocabulary):
        encoded_words = _encode_words(distinct_words, transducer, vocabulary)
        for chunk, words in chunks:
            ids, word_offsets = flatten_list_column(encoded_words.take(words.codes))
            token_ids = build_list_column(ids, word_offsets[words.bounds])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})


def _decode_batches(batches: Batches, vocabulary: BpeVocabulary) -> Batches:
    token_bytes = pa.concat_arrays(
        [vocabulary.token_bytes, pa.array([b""], pa.large_binary())]
    )
    for chunk in iter_chunks(batches, "token_ids"):
        id_lists = chunk["token_ids"]
        is_valid = id_lists.flatten().is_valid().to_numpy(zero_copy_only=False)
        doc_offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = id_lists.flatten().drop_null().to_numpy().astype("<u4")
        data, token_offsets = flatten_binary_column(
            token_bytes.take(ids.clip(max=len(token_bytes) - 1))
        )
        raw_texts = build_binary_column(data, token_offsets[doc_offsets]).to_pylist()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(doc_offsets),
                "packed_ids": build_binary_column(
                    ids.view(np.uint8), 4 * doc_offsets
                ).cast(pa.binary()),
                "text": [text.decode(errors="replace") for text in raw_texts],
            }
        )


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for each row, matching the IDs from the tokenizers library.

    ``lexicon_path`` comes from :func:`compile_lexicon`; by default a lexicon is compiled from
    ``docs``. Special tokens in the text are mapped to their IDs, but none are added. Null or empty
    text produces no IDs, and nothing is truncated. Duplicate rows and rows with a null ``doc_id``
    are encoded normally, other columns are ignored, and empty input returns no rows.
    """
    lexicon_name = _distribute_lexicon(docs, vocabulary, lexicon_path)
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary, lexicon_name),
        ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row into ``(doc_id, n_tokens, packed_ids, text)``.

    ``packed_ids`` stores the IDs as little-endian unsigned 32-bit integers, as in training files.
    Special tokens are kept in the text. Null token IDs are dropped, unknown IDs produce no text,
    invalid UTF-8 becomes replacement characters, and a null list is treated as empty.
    """
    tokens_df = encoded.select(
        document_id(), col("token_ids").cast("array<int>").alias("token_ids")
    )
    return tokens_df.mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary), DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    lexicon_name = _distribute_lexicon(docs, vocabulary, lexicon_path)
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary, lexicon_name), vocabulary
        ),
        DECODED_SCHEMA,
    )
