import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    make_benchmark,
    make_documents,
    make_labels,
    prose,
    get_tokenizer_path,
)


def test_tokenized_output_reflects_all_stages(spark, tmp_path):
    clean_texts = [prose(n, 120) for n in range(60)]
    footer = prose(-100, 40)
    question = prose(-200, 20)
    texts_to_drop = [
        prose(60).upper().replace(" ", "!! "),
        footer,
        clean_texts[1],
        # A near-duplicate of the first document only after that document's footer is removed.
        f"{clean_texts[0]} kalo",
        f"{prose(61)} {question}",
        # Mirrored on enough sites to exceed the boilerplate threshold.
        *[clean_texts[2]] * 12,
    ]
    texts = [
        f"{text}\n{footer}" if n % 3 == 0 else text
        for n, text in enumerate(clean_texts)
    ] + texts_to_drop
    tables = {
        "documents": make_documents(
            spark, [(n, text, "aa", str(n)) for n, text in enumerate(texts)]
        ),
        "labels": make_labels(spark, [(n, 1) for n in range(50)]),
        "benchmark": make_benchmark(spark, [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.doc_id for row in result] == list(range(60))
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for row, text in zip(result, clean_texts):
        assert (
            np.frombuffer(row.packed_ids, "<u4").tolist() == tokenizer.encode(text).ids
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    for input_dir in ("corpus", "another"):
        make_documents(spark, ["a", "b", "c"]).write.parquet(
            f"{tmp_path}/{input_dir}/documents.parquet"
        )
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs, folder: started_stages.append(
            name
        ) or docs.filter(condition)

    def run_pipeline(second_condition, input_dir="corpus"):
        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", second_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, f"{tmp_path}/{input_dir}", f"{tmp_path}/output"
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id = 1 OR assert_true(text = 'b', 'stopped') IS NULL")
    assert [row.text for row in run_pipeline("doc_id > 1").collect()] == ["c"]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="begun from"):
        run_pipeline("true", "another")
