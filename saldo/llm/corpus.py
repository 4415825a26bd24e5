"""Shared Spark helpers for corpus operators: row keys, joining results to documents, and labels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from saldo.session import apply_defaults, new_scratch_path, materialize_to_parquet

# Maximum number of labels to broadcast, which is a hash table of a few tens of megabytes.
BROADCAST_LABELS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to a table in shared storage so that it survives executor loss."""
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(document_id(), xxhash64("text").alias("text_hash")).alias("key")


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Request a shuffle hash join with ``results`` as the build side.

    Results grow with the corpus, so they are not broadcast, and a sort-merge join would sort the
    document texts.
    """
    return results.hint("shuffle_hash")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row of ``docs`` in a ``document`` struct; left join ``results`` on :func:`row_key`.

    The struct prevents the caller's column names from colliding with the result columns.
    """
    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    return keyed_docs.join(hint_shuffle_hash(results), "key", "left")


def replace_document_text(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten ``document``, updating its text and any ``n_chars`` where ``text`` is non-null."""
    rows = rows.select("document", text.alias("new_text"))
    field_types = {
        field.name: field.dataType for field in rows.schema["document"].dataType
    }
    document = col("document").withField("text", coalesce("new_text", "document.text"))
    if "n_chars" in field_types:
        length = F.length("new_text").cast(field_types["n_chars"])
        document = document.withField("n_chars", coalesce(length, "document.n_chars"))
    return rows.select(document.alias("document")).select("document.*")


def deduplicate_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return distinct, non-null ``(doc_id, <name>)`` rows so duplicates cannot fan out a join."""
    return labels.select("doc_id", name).dropna().distinct()


def with_label(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Return ``(doc_id, text, <name>)`` for documents with a non-null label in column ``name``.

    Labels are broadcast when there are at most ``BROADCAST_LABELS``, to avoid shuffling the text.
    """
    distinct_labels = deduplicate_labels(labels, name)
    if distinct_labels.count() <= BROADCAST_LABELS:
        distinct_labels = broadcast(distinct_labels)
    return docs.select("doc_id", "text").join(distinct_labels, "doc_id")


def filter_most_frequent(counts: DataFrame, count: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, dropping ties that span the cutoff.

    The cutoff comes from a histogram, because a top-k would send ``limit`` rows from every
    partition to a single task.
    """
    histogram = (
        counts.groupBy(count).agg(F.count("*")).orderBy(desc(count)).limit(limit + 1)
    )
    for frequency, n_rows in histogram.collect():
        if (limit := limit - n_rows) < 0:
            return counts.filter(col(count) > frequency)
    return counts


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda Spark would recompute it per element."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def remove_at_indices(pieces: Column, indices: Column) -> Column:
    """Return the array ``pieces`` without the elements at the given 0-based ``indices``."""
    return let(
        pieces,
        lambda arr: transform(
            array_except(index_range(size(arr)), indices), lambda i: arr[i]
        ),
    )
