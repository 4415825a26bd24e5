"""Clean, deduplicate and tokenize a raw corpus with the text operators in :mod:`saldo.llm`.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Stage output is written to shared storage and read
back by the next stage, so losing an executor recomputes at most part of one stage.

Stages never truncate text, and return an empty table for empty input. All but the last preserve
the input columns, including any extra columns regardless of name.

Running ``spark-submit corpus_pipeline.py TABLES OUTPUT`` calls :func:`run_with_checkpoints`.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from saldo.llm import bpe
from saldo.llm.boilerplate import remove_boilerplate
from saldo.llm.corpus import materialize_table, read_table
from saldo.llm.decontamination import decontaminate
from saldo.llm.near_duplicates import drop_near_duplicates
from saldo.llm.perplexity import filter_by_perplexity
from saldo.llm.queries import load_byte_bpe
from saldo.session import create_session_builder, work_tables, materialize_to_parquet
from saldo.sources import paths

log = logging.getLogger(__name__)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the texts labelled good.

    Null and blank texts are also dropped; a text exactly at its threshold is kept. A null language
    uses the global threshold. Duplicate rows and null ids get no special handling.
    """
    return filter_by_perplexity(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents this leaves empty.

    A document mirrored by many sources keeps its own lines, so the next stage can retain one copy.
    Null and empty input texts are kept. Null sources are not counted, duplicate rows count once,
    and null ids get no special handling.
    """
    return remove_boilerplate(docs, drop_emptied=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Ties on id go to the text that sorts first. Null and empty texts are duplicates of each other.
    All rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Other documents pass through unchanged, including null and empty texts. Duplicate rows and null
    ids get no special handling.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE and return ``(doc_id, n_tokens, packed_ids, decoded_sha256)``.

    Returns one row per input row, regardless of duplicates or id. Null or empty text has no tokens.
    """
    return bpe.round_trip(docs, load_byte_bpe()).select(
        "doc_id", "n_tokens", "packed_ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, retaining only the final stage's output table."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with work_tables(spark) as write_work_table:
        for _, stage in filter_stages:
            docs = write_work_table(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir), final_name)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``output/<stage>`` and log its row count.

    A checkpoint is published only once complete, and completed stages are skipped, so repeating
    the call resumes an interrupted run. The input must not change between runs. Raises
    ``ValueError`` if ``output`` was created from a different input directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    source_path = paths.qualify_path(spark, sf_dir)
    marker_path = f"{output}/_source"
    if not paths.exists(spark, marker_path):
        paths.publish(spark, marker_path, source_path)
    if (recorded_source := paths.read_published(spark, marker_path)) != source_path:
        raise ValueError(f"{output} was begun from {recorded_source}")
    for name, stage in STAGES:
        table_path = f"{output}/{name}"
        if not paths.exists(spark, table_path):
            with paths.finished_folder(spark, table_path) as staging_path:
                materialize_to_parquet(stage(spark, docs, sf_dir), staging_path)
        docs = spark.read.parquet(table_path)
        log.info("%s: %d documents", name, docs.count())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="where each stage's table goes; a rerun skips those done"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(
        create_session_builder().getOrCreate(), args.tables, args.output
    )


if __name__ == "__main__":
    main()
