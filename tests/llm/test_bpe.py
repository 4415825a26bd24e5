import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from saldo.llm import bpe, queries
from saldo.llm.batches import CHUNK_SIZE, flatten_list_column, build_list_column
from saldo.llm.bpe_vocabulary import BpeVocabulary
from saldo.llm.corpus import read_table
from saldo.llm.transducer import Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    table,
    get_tokenizer_path,
)

PIECES = [
    *"' s t re ve ll d m A é 7 . 世 \U00011de0 ՘".split(),
    *" \n\t ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=2)).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_bpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_locally(texts, vocabulary, monkeypatch):
    """Encode one batch in-process as a Spark task would, using an empty lexicon."""
    monkeypatch.setattr(bpe.SparkFiles, "get", str)
    monkeypatch.setattr(Transducer, "memory_mapped", lambda _: Transducer.compile([]))
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = pa.Table.from_batches(bpe._encode_batches([batch], vocabulary, "lexicon"))
    return encoded["token_ids"].to_pylist()


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_split_and_merge_match_reference_tokenizer(vocabulary, library, texts):
    words = vocabulary.split(pa.array(texts))
    ids, word_offsets = flatten_list_column(
        vocabulary.merge(words.distinct).take(words.codes)
    )
    expected = [encode_with_library(library, text) for text in texts]
    assert build_list_column(ids, word_offsets[words.bounds]).to_pylist() == expected


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoinshr", "=-", "日本語"])
@pytest.mark.parametrize("length", [48, 49, 5000])
def test_merge_matches_reference_tokenizer_for_short_and_long_words(
    vocabulary, library, alphabet, length
):
    word = "".join(random.Random(length).choices(alphabet, k=length))
    assert vocabulary.merge(pa.array([word.encode()])).to_pylist() == [
        encode_with_library(library, word)
    ]


def test_merge_reranks_only_adjacent_pairs(library, monkeypatch):
    vocabulary = queries.load_byte_bpe()
    word = "international" * 3
    ranked_pairs = []
    original_get_indexer = vocabulary.pairs.get_indexer

    def spy_get_indexer(pairs):
        ranked_pairs.extend(pairs)
        return original_get_indexer(pairs)

    monkeypatch.setattr(vocabulary.pairs, "get_indexer", spy_get_indexer)
    assert vocabulary.merge(pa.array([word.encode()])).to_pylist() == [
        encode_with_library(library, word)
    ]
    assert len(ranked_pairs) <= 3 * len(word)


def test_word_repeated_across_chunks_is_merged_once(vocabulary, library, monkeypatch):
    text = " spellbinding" * (CHUNK_SIZE // 13)
    merged_words = []
    original_merge = BpeVocabulary.merge

    def spy_merge(self, words):
        merged_words.extend(words.to_pylist())
        return original_merge(self, words)

    monkeypatch.setattr(BpeVocabulary, "merge", spy_merge)
    assert (
        encode_locally([text] * 3, vocabulary, monkeypatch)
        == [encode_with_library(library, text)] * 3
    )
    assert merged_words == [b" spellbinding"]


@pytest.mark.parametrize("pool_bytes", [1, 100_000, 1 << 30])
def test_token_ids_are_independent_of_pool_size(
    vocabulary, library, monkeypatch, pool_bytes
):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(f"row {n % 999}" for n in range(20_000)),
    ]
    monkeypatch.setattr(bpe, "POOL_BYTES", pool_bytes)
    expected = [encode_with_library(library, text) for text in texts]
    assert encode_locally(texts, vocabulary, monkeypatch) == expected


SHORT_WORDS = st.text("ab\0", max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(SHORT_WORDS),
)
def test_transducer_lookup_matches_only_compiled_entries(entries, extra_words):
    lookup_words = [*entries, *extra_words]
    found_mask, outputs = Transducer.compile(entries.items()).look_up(
        pa.array(lookup_words, pa.binary())
    )
    assert found_mask.tolist() == [word in entries for word in lookup_words]
    assert outputs.to_pylist() == [
        entries[word] for word in lookup_words if word in entries
    ]


def test_transducer_shares_suffixes_and_supports_memory_mapping(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"sing": 3}
    suffixes = {b"ing": 7, b"ers": 8}
    entries = [
        (stem + suffix, (stems[stem], suffixes[suffix]))
        for stem in stems
        for suffix in suffixes
    ]
    (path := tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    transducer = Transducer.memory_mapped(str(path))
    assert len(transducer.arcs) == 3 * 4 + 2 * 3 + 1
    assert transducer.look_up(pa.array([b"jumpers", b"jump"]))[1].to_pylist() == [
        [2, 8]
    ]


@pytest.mark.parametrize("lexicon_size", [0, 20, 100_000])
def test_token_ids_are_independent_of_lexicon_size(
    spark, vocabulary, library, lexicon_size
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    docs = make_documents(spark, texts)
    encoded = bpe.encode(
        docs, vocabulary, bpe.compile_lexicon(docs, vocabulary, lexicon_size)
    )
    encoded_rows = collect_by_doc_id(encoded)
    decoded_rows = collect_by_doc_id(bpe.decode(encoded, vocabulary))
    for doc_id, text in enumerate(texts):
        assert encoded_rows[doc_id].token_ids == encode_with_library(library, text)
        assert decoded_rows[doc_id].text == (text or "")


def test_decodes_arbitrary_unknown_and_null_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    sequences = [rng.choices([*range(100, 300), 50256, 60000], k=30) for _ in range(50)]
    rows = list(enumerate([*sequences, None, [None, 64]]))
    encoded = table(
        spark, rows, {"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())}
    )
    decoded_rows = collect_by_doc_id(bpe.decode(encoded, vocabulary))
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert [decoded_rows[doc_id].text for doc_id, _ in rows] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_query_digests_match_reference_tokenizer(spark, sample_dir, library):
    result = collect_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = encode_with_library(library, doc.text)
        payloads = (np.array(ids, "<u4").tobytes(), doc.text.encode())
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert tuple(result[doc.doc_id]) == (doc.doc_id, len(ids), *digests)
