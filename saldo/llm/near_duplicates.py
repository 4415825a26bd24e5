"""Near-duplicate clustering with Order MinHash, with every match verified by banded alignment.

Texts are tokenised into lower-cased words. Two texts *match* if their occurrence-labelled k-mers
have a Jaccard similarity of at least ``similarity`` and their word edit distance is at most
``1 - similarity`` times the longer length. Clusters are the connected components of the matches.

No step compares all pairs in a bucket, and bucket sizes are not capped:

1. Texts with identical word sequences are deduplicated to one representative.
2. Each member of an LSH bucket is compared with the bucket's most central member. This resolves a
   cluster of near-duplicates with a number of comparisons linear in its size.
3. A bucket that still spans several clusters, such as unrelated texts that quote one passage, is
   resolved exactly by prefix filtering (Xiao et al., "Efficient similarity joins for near
   duplicate detection", 2008), which only generates candidate pairs that share a rare k-mer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
)

from saldo.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    flatten_list_column,
    build_list_column,
    extract_lowercase_words,
)
from saldo.llm.corpus import (
    document_id,
    hint_shuffle_hash,
    materialize_table,
    sanitized_text,
)
from saldo.llm.word_sequences import (
    bounded_edit_distance,
    jaccard_similarity,
    hash_labelled_kmers,
    generate_odd_multipliers,
    compute_order_minhash,
)
from saldo.operators.graphs import connected_components
from saldo.operators.skew import ROWS_PER_TASK, join_salted
from saldo.session import Materializer, work_tables

# Tolerance so that floating-point rounding does not reject a ratio equal to the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings.

    A sketch has ``bands`` bands of ``sampled`` k-mers, each ``kmer_words`` words long. A pair at
    the threshold shares no band with a probability of about
    ``(1 - similarity ** sampled) ** bands``: 1 in 40,000 by default, and far lower for more
    similar pairs.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    sampled: int = 4
    bands: int = 20

    def kmer_multipliers(self) -> np.ndarray:
        return generate_odd_multipliers(self.kmer_words, seed=1)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = extract_lowercase_words(texts)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32)
    return hashes.view(np.int32)[words.codes], words.bounds


def _rows(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def _to_hash_list_column(rows: list[np.ndarray]) -> pa.ListArray:
    return build_list_column(
        np.concatenate(rows).view(np.int64), lengths_to_offsets(list(map(len, rows)))
    )


def _compute_sketches(texts: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Return ``(doc_id, digest, size, bands)``: each text's content hash, k-mer count and sketch."""

    def sketch_batches(batches):
        kmer_multipliers = settings.kmer_multipliers()
        rank_multipliers = generate_odd_multipliers(settings.sampled, seed=2)
        band_multipliers = generate_odd_multipliers(settings.bands, seed=3)
        empty = np.zeros(0, np.uint64)
        for chunk in iter_chunks(batches):
            digests, sizes, bands = [], [], []
            for words, text in zip(_rows(*_hash_words(chunk["text"])), chunk["text"]):
                kmers = (
                    hash_labelled_kmers(words, kmer_multipliers)
                    if len(words)
                    else empty
                )
                content = words if len(words) else text.as_buffer()
                digests.append(xxhash.xxh128_digest(content, seed=len(kmers)))
                sizes.append(len(kmers))
                bands.append(
                    compute_order_minhash(kmers, band_multipliers, rank_multipliers)
                    if len(words)
                    else empty
                )
            columns = [chunk["doc_id"], digests, sizes, _to_hash_list_column(bands)]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "bands"])

    schema = "doc_id bigint, digest binary, size bigint, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_word_hash_lists(texts: DataFrame) -> DataFrame:
    def hash_batches(batches):
        for chunk in iter_chunks(batches):
            words = build_list_column(*_hash_words(chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "words": words})

    return texts.mapInArrow(hash_batches, "doc_id bigint, words array<int>")


def _find_candidate_buckets(
    unique_sketches: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``(bucket, doc_id, size, members)`` for buckets with more than one member."""
    entries = unique_sketches.select(explode("bands").alias("bucket"), "doc_id", "size")
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return materialize(join_salted(entries, bucket_sizes, ["bucket"]))


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``centre`` and drop the centre's own row.

    The centre is the member with the most collisions across all its buckets.
    """
    collision_count = F.sum("members").over(Window.partitionBy("doc_id"))
    sort_key = struct((-col("met")).alias("rank"), "doc_id", "size")
    centres = (
        buckets.withColumn("met", collision_count)
        .groupBy("bucket")
        .agg(F.min(sort_key).alias("centre"))
    )
    return join_salted(buckets, centres, ["bucket"]).filter("doc_id != centre.doc_id")


def _verified(pairs: DataFrame, words: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Return the ``(doc_id, partner)`` pairs that pass the Jaccard and edit distance checks."""

    def is_match(
        left: np.ndarray, right: np.ndarray, kmer_multipliers: np.ndarray
    ) -> bool:
        jaccard = jaccard_similarity(
            hash_labelled_kmers(left, kmer_multipliers),
            hash_labelled_kmers(right, kmer_multipliers),
        )
        if jaccard + EPSILON < settings.similarity:
            return False
        max_distance = math.floor(
            (1 - settings.similarity + EPSILON) * max(len(left), len(right))
        )
        return bounded_edit_distance(left, right, max_distance) is not None

    def verify_batches(batches):
        kmer_multipliers = settings.kmer_multipliers()
        for chunk in iter_chunks(batches, "words"):
            word_lists = (
                _rows(*flatten_list_column(chunk[column]))
                for column in ("words", "partner_words")
            )
            match_mask = [
                is_match(left, right, kmer_multipliers)
                for left, right in zip(*word_lists)
            ]
            yield chunk.select(["doc_id", "partner"]).filter(match_mask)

    # Salt the join: a large cluster's centre is paired with every member, making it a hot key.
    with_partner_words = join_salted(
        pairs, words.toDF("partner", "partner_words"), ["partner"]
    )
    return with_partner_words.join(words, "doc_id").mapInArrow(
        verify_batches, "doc_id bigint, partner bigint"
    )


def _build_clusters(edges: DataFrame, materialize: Materializer) -> DataFrame:
    num_partitions = 1 + edges.count() // ROWS_PER_TASK
    return connected_components(edges.coalesce(num_partitions), materialize).toDF(
        "doc_id", "leader"
    )


def _with_representative(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    return rows.join(clusters, "doc_id", "left").withColumn(
        "leader", coalesce("leader", "doc_id")
    )


def _find_unresolved_docs(
    non_centres: DataFrame, clusters: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``(doc_id, leader)`` for documents that need prefix filtering.

    These share a bucket with a document from another cluster that they were not compared with.
    """
    members = materialize(
        _with_representative(
            non_centres.filter("members > 2").select("bucket", "doc_id"), clusters
        )
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(leader) < max(leader) AS mixed"))
        .filter("mixed")
    )
    return (
        join_salted(members, mixed_buckets, ["bucket"], "semi")
        .select("doc_id", "leader")
        .distinct()
    )


def _build_prefix_index(
    texts: DataFrame, settings: OrderMinHash, materialize: Materializer
) -> DataFrame:
    """Index the k-mers that could be the rarest one shared by a matching pair.

    Returns ``(doc_id, leader, size, kmer, room)``. ``room`` is the largest partner size that can
    still reach the similarity threshold using this k-mer and those after it. K-mers unique to one
    cluster rank as the rarest and are omitted.
    """

    def extract_kmers(batches):
        kmer_multipliers = settings.kmer_multipliers()
        for chunk in iter_chunks(batches, "words"):
            kmers = [
                hash_labelled_kmers(words, kmer_multipliers)
                for words in _rows(*flatten_list_column(chunk["words"]))
            ]
            yield chunk.select(["doc_id", "leader"]).append_column(
                "kmers", _to_hash_list_column(kmers)
            )

    kmer_lists = texts.mapInArrow(
        extract_kmers, "doc_id bigint, leader bigint, kmers array<bigint>"
    )
    kmers = materialize(kmer_lists).selectExpr(
        "doc_id", "leader", "size(kmers) size", "explode(kmers) kmer"
    )
    shared_kmers = (
        kmers.groupBy("kmer")
        .agg(count("*").alias("texts"), expr("min(leader) < max(leader) AS mixed"))
        .filter("mixed")
        .drop("mixed")
    )
    ranked_kmers = (
        join_salted(kmers, shared_kmers, ["kmer"])
        .groupBy("doc_id", "leader", "size")
        .agg(sort_array(collect_list(struct("texts", "kmer")))["kmer"].alias("kmers"))
        .select(
            "*",
            F.size("kmers").alias("shared"),
            posexplode("kmers").alias("rank", "kmer"),
        )
    )
    threshold = settings.similarity - EPSILON
    max_overlap = col("shared") - col("rank")
    size = col("size")
    max_partner_size = max_overlap * (1 + threshold) / threshold - size
    return ranked_kmers.filter(max_overlap >= threshold * size).select(
        "doc_id", "leader", "size", "kmer", max_partner_size.alias("room")
    )


def _find_remaining_pairs(prefixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return cross-cluster ``(doc_id, partner)`` candidates that share a prefix k-mer.

    Each document's size must be within the other's maximum partner size (``room``).
    """
    cluster_stats = prefixes.groupBy("kmer", "leader").agg(
        count("*").alias("texts"), F.min("size").alias("least")
    )
    kmer_stats = cluster_stats.groupBy("kmer").agg(
        count("*").alias("classes"),
        F.min("least").alias("least"),
        F.max(struct("texts", "leader"))["leader"].alias("largest"),
    )
    candidates = join_salted(
        prefixes, kmer_stats.filter("classes > 1"), ["kmer"]
    ).filter("room >= least")
    candidates = materialize(candidates)
    # Every pair has a document outside the k-mer's largest cluster, so skip that cluster's self-join.
    outside_largest = candidates.filter("leader != largest").select(
        "kmer", struct("doc_id", "leader", "size", "room").alias("other")
    )
    return (
        join_salted(candidates, outside_largest, ["kmer"])
        .filter("leader != other.leader AND size <= other.room AND other.size <= room")
        .filter("leader = largest OR doc_id < other.doc_id")
        .select("doc_id", col("other.doc_id").alias("partner"))
        .distinct()
    )


def _compute_cluster_ids(docs: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every id except the smallest in each cluster."""
    texts = docs.select(document_id(), sanitized_text()).filter("doc_id IS NOT NULL")
    with work_tables(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, settings))
        canonical_ids = materialize(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("partner"))
        )
        with_canonical = materialize(
            join_salted(sketches, canonical_ids, ["digest"]).drop("digest")
        )
        exact_edges = with_canonical.filter("doc_id != partner").select(
            "doc_id", "partner"
        )

        buckets = _find_candidate_buckets(
            with_canonical.filter("doc_id = partner"), materialize
        )
        non_centres = materialize(_with_centres(buckets))
        words = materialize(
            _build_word_hash_lists(
                texts.join(hint_shuffle_hash(buckets), "doc_id", "semi").distinct()
            )
        )
        size_cols = ("size", "centre.size")
        length_filter = least(*size_cols) >= (settings.similarity - EPSILON) * greatest(
            *size_cols
        )
        pairs = non_centres.filter(length_filter).select(
            "doc_id", col("centre.doc_id").alias("partner")
        )
        centre_edges = materialize(
            _verified(materialize(pairs.distinct()), words, settings)
        )

        unresolved = _find_unresolved_docs(
            non_centres, _build_clusters(centre_edges, materialize), materialize
        )
        prefixes = materialize(
            _build_prefix_index(unresolved.join(words, "doc_id"), settings, materialize)
        )
        prefix_edges = materialize(
            _verified(
                materialize(_find_remaining_pairs(prefixes, materialize)),
                words,
                settings,
            )
        )

        members = _build_clusters(
            centre_edges.union(prefix_edges).union(exact_edges), materialize
        )
        cluster_ids = members.groupBy("leader").agg(F.min("doc_id").alias("class_id"))
        duplicates = join_salted(members, cluster_ids, ["leader"]).filter(
            "doc_id != class_id"
        )
        return materialize_table(
            duplicates.select("doc_id", "class_id"), "near-duplicates"
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every row; ``class_id`` is the smallest id in its cluster.

    A text shorter than a k-mer is treated as a single k-mer. Texts without words are clustered only
    with identical texts, with null treated as empty. Rows with the same id count as one document
    and share a cluster. Rows with a null id are never compared and get a null ``class_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(document_id()).join(
        _compute_cluster_ids(docs, settings), "doc_id", "left"
    )
    return rows.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by ascending text. All rows with a null
    id are kept.
    """
    rows = docs.select(document_id(), struct("*").alias("document"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .join(hint_shuffle_hash(_compute_cluster_ids(docs, settings)), "doc_id", "anti")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return deduplicated.select("document.*").union(
        rows.filter("doc_id IS NULL").select("document.*")
    )
