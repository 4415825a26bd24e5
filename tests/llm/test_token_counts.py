import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from saldo.llm import queries
from saldo.llm.corpus import read_table
from saldo.llm.token_counts import PrefixTrie, UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    get_tokenizer_path,
)


def viterbi_count(text, vocabulary):
    """Count tokens in the most likely segmentation of the text, without word splitting or a trie."""
    log_probs = vocabulary.log_probabilities
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - vocabulary.longest, 0), end):
            (cost, n_tokens), piece = best[start], text[start:end]
            if piece in log_probs:
                candidates.append((cost - round(log_probs[piece] * 1e6), n_tokens + 1))
            elif len(piece) == 1:
                unk_score = round(vocabulary.unknown * 1e6)
                candidates.append((cost - unk_score, n_tokens + len(piece.encode())))
        best.append(min(candidates))
    return best[-1][1]


@settings(deadline=None)
@given(
    pieces=st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-4, -1)),
    words=st.lists(st.text("abé", min_size=1, max_size=100)),
    max_nodes=st.sampled_from([0, 20, 10_000]),
)
def test_trie_counts_match_reference_viterbi(pieces, words, max_nodes):
    vocabulary = UnigramVocabulary(pieces)
    trie = PrefixTrie(vocabulary, max_nodes)
    for word in [*words, *(word * 30 for word in words), *words]:
        assert trie.count(word.encode()) == viterbi_count(word, vocabulary)


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(UnigramVocabulary({"walk": -1, "ing": -1, "ed": -1}), 100)
    assert [trie.count(word) for word in (b"walking", b"walked", b"walk")] == [2, 2, 1]
    assert len(trie.children) == len("walk" + "ing" + "ed")


def test_rejects_pieces_spanning_multiple_words():
    with pytest.raises(ValueError, match="several words"):
        UnigramVocabulary({"of the": -1})


def test_token_counts_match_full_text_viterbi(spark):
    vocabulary = UnigramVocabulary.from_file(get_tokenizer_path("piece_bpe_32k.model"))
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(2, lang="cc"), "a" + " " * 40 + "b"]
    result = collect_by_doc_id(count_tokens(make_documents(spark, texts), vocabulary))
    for doc_id, text in enumerate(texts):
        expected = (
            viterbi_count(" " + text.replace("▁", " "), vocabulary) if text else 0
        )
        assert result[doc_id].n_tokens == expected


def test_query_approximates_sentencepiece_token_count(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    texts = [doc.text for doc in read_table(spark, sample_dir, "documents").collect()]
    total_tokens = sum(
        row.n_tokens
        for row in queries.unigram_token_counts(spark, sample_dir).collect()
    )
    assert total_tokens == pytest.approx(
        sum(map(len, tokenizer.encode(texts))), rel=0.03
    )
