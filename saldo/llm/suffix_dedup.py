"""Exact substring deduplication using a sparse, range-partitioned suffix array.

1. Each window of ``min_bytes`` gets a content-defined anchor. Adjacent windows usually share an
   anchor, so only about one suffix in ``min_bytes / 3`` needs sorting. Each suffix is shuffled as
   a *segment* (an item of ``stretches``): the bytes of all windows that share its anchor.
2. Equal windows have equal *anchor prefixes*, the first bytes at the anchor. A suffix with a
   unique prefix hash (``lead_hash``) cannot be a duplicate, so its bytes are never shuffled.
3. The remaining suffixes are range-partitioned by prefix using sampled boundaries. Each bucket is
   sorted with multikey quicksort, and adjacent suffixes are compared byte by byte.
4. A boundary may fall among equal prefixes, which spreads a very common passage over many
   buckets. The distinct segments at both ends of each bucket are therefore compared again across
   the boundary. If even those are too large for one task, they are split into shorter segments
   with longer prefixes and sorted again, down to one window per segment.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from saldo.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    iter_chunks,
    flatten_binary_column,
    build_list_column,
)
from saldo.llm.corpus import KEY_TYPE, hint_shuffle_hash, materialize_table, row_key
from saldo.llm.suffix_sort import (
    AnchoredSegments,
    iter_anchored_segments,
    compare_bucket,
)
from saldo.operators.skew import join_salted
from saldo.session import Materializer, work_tables

MIN_BYTES = 400
BUCKET_BYTES = 8 << 20

# Maximum number of windows per segment in the second and third sort passes.
STRIDES = (16, 1)

# Duplicate spans set ``end``; segments that need further comparison set ``before`` and ``bytes``.
_COMPARISON_SCHEMA = (
    f"key {KEY_TYPE}, start bigint, end bigint, before bigint, bytes binary"
)


def _select_contents(docs: DataFrame) -> DataFrame:
    content = coalesce(col("text").cast("binary"), lit(b""))
    return docs.select(row_key(), content.alias("content"))


def _compute_anchors(contents: DataFrame, window: int, prefix_len: int) -> DataFrame:
    """Return the row key and :class:`AnchoredSegments` of each text, without the segment bytes."""

    def anchor_batches(batches):
        for chunk in iter_chunks(batches, "content"):
            data, offsets = flatten_binary_column(chunk["content"])
            if blocks := list(
                iter_anchored_segments(data, offsets, window, prefix_len)
            ):
                segments = AnchoredSegments(*map(np.concatenate, zip(*blocks)))
                row = np.searchsorted(offsets, segments.start, "right") - 1
                segments = segments._replace(start=segments.start - offsets[row])
                yield pa.record_batch(
                    {"key": chunk["key"].take(row), **segments._asdict()}
                )

    segment_fields = ", ".join(f"{name} bigint" for name in AnchoredSegments._fields)
    return contents.mapInArrow(anchor_batches, f"key {KEY_TYPE}, {segment_fields}")


def _find_candidate_repeats(anchors: DataFrame) -> DataFrame:
    """For each text, collect the segments whose prefix hash occurs more than once in the corpus."""
    duplicate_hashes = anchors.groupBy("lead_hash").count().filter("count > 1")
    return (
        join_salted(anchors.drop("periodic"), duplicate_hashes, ["lead_hash"], "semi")
        .groupBy("key")
        .agg(collect_set(struct("start", "size", "before")).alias("stretches"))
    )


def _extract_segments(contents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(key, start, before, bytes)`` for each candidate segment."""

    def extract_batches(batches):
        for chunk in iter_chunks(batches, "content"):
            data, offsets = flatten_binary_column(chunk["content"])
            row = chunk["stretches"].value_parent_indices().to_numpy()
            start, size, before = (
                f.to_numpy() for f in chunk["stretches"].flatten().flatten()
            )
            text, abs_start = data.tobytes(), offsets[row] + start
            segments = [
                text[a:b]
                for a, b in zip(abs_start.tolist(), (abs_start + size).tolist())
            ]
            columns = [
                chunk["key"].take(row),
                start,
                before,
                pa.array(segments, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "start", "before", "bytes"])

    schema = f"key {KEY_TYPE}, start bigint, before bigint, bytes binary"
    return contents.join(hint_shuffle_hash(candidates), "key").mapInArrow(
        extract_batches, schema
    )


def _compare_segments(
    bucket: pa.RecordBatch, window: int, prefix_len: int
) -> pa.RecordBatch:
    """Return a bucket's duplicate spans and boundary segments as ``_COMPARISON_SCHEMA`` rows."""
    start = bucket["start"].to_numpy()
    before = bucket["before"].to_numpy()
    matches = compare_bucket(
        *flatten_binary_column(bucket["bytes"]), before, window, prefix_len
    )
    anchor = start + before
    null_ints = pa.nulls(len(bucket), pa.int64())
    names = ["key", "start", "end", "before", "bytes"]
    null_bytes = pa.nulls(len(bucket), bucket["bytes"].type)
    spans = [
        bucket["key"],
        anchor - matches.back,
        anchor + matches.onward,
        null_ints,
        null_bytes,
    ]
    segments = [bucket["key"], start, null_ints, before, bucket["bytes"]]
    return pa.concat_batches(
        [
            pa.record_batch(spans, names).filter(matches.onward > 0),
            pa.record_batch(segments, names).take(matches.at_boundary),
        ]
    )


def _anchor_prefix(length: int) -> Column:
    return substring("bytes", col("before").cast("int") + 1, length)


def _sort_and_compare_buckets(
    stretches: DataFrame, window: int, prefix_len: int, bucket_bytes: int
) -> DataFrame:
    def compare_batches(batches):
        for bucket in iter_chunks(batches, "bytes", bucket_bytes):
            yield _compare_segments(bucket, window, prefix_len)

    # Sort by prefix so that a partition of any size can be split into buckets that fit in memory.
    partitioned = stretches.repartitionByRange(
        _anchor_prefix(prefix_len), xxhash64("key", "start")
    )
    return partitioned.sortWithinPartitions(_anchor_prefix(prefix_len)).mapInArrow(
        compare_batches, _COMPARISON_SCHEMA
    )


def _shorten(stretches: DataFrame, window: int, stride: int) -> DataFrame:
    """Split and re-anchor segments every ``stride`` windows, counting back from the anchor."""
    min_offset = col("before") - (F.length("bytes") - window)
    steps = sequence(floor(min_offset / stride), floor(col("before") / stride))
    shift = col("step") * stride
    first = least("before", shift + stride - 1)
    last = greatest(min_offset, shift)
    skipped = col("before") - first
    size = window + first - last
    return stretches.withColumn("step", explode(steps)).select(
        "key",
        (col("start") + skipped).alias("start"),
        (first - shift).alias("before"),
        substring("bytes", (skipped + 1).cast("int"), size.cast("int")).alias("bytes"),
    )


def _find_repeats_by_sorting(
    stretches: DataFrame,
    window: int,
    prefix_len: int,
    bucket_bytes: int,
    materialize: Materializer,
) -> list[DataFrame]:
    """Return ``_COMPARISON_SCHEMA`` rows whose spans cover every window shared by two segments."""
    compared = materialize(
        _sort_and_compare_buckets(stretches, window, prefix_len, bucket_bytes)
    )
    boundary_segments = (
        compared.filter("end IS NULL")
        .drop("end")
        .withColumn("lead", xxhash64(_anchor_prefix(prefix_len)))
    )
    group_sizes = boundary_segments.groupBy("lead").agg(
        count("*").alias("n"), F.sum(F.length("bytes")).alias("of")
    )
    # A prefix as long as the window leaves one segment per bucket, which cannot be split further.
    is_skewed = (col("of") > bucket_bytes) & lit(prefix_len < window)
    prefixes = materialize(
        group_sizes.filter("n > 1").select("lead", is_skewed.alias("crowded"))
    )

    def compare_group(group):
        return pa.table(
            _compare_segments(pa.concat_batches(group.to_batches()), window, prefix_len)
        )

    unskewed = boundary_segments.join(prefixes.filter("NOT crowded"), "lead", "semi")
    results = [
        compared,
        unskewed.groupBy("lead").applyInArrow(compare_group, _COMPARISON_SCHEMA),
    ]
    if prefixes.filter("crowded").isEmpty():
        return results
    stride = next(stride for stride in STRIDES if window - stride + 1 > prefix_len)
    skewed = _shorten(
        join_salted(boundary_segments, prefixes.filter("crowded"), ["lead"], "semi"),
        window,
        stride,
    )
    return results + _find_repeats_by_sorting(
        skewed, window, window - stride + 1, bucket_bytes, materialize
    )


def _remove_spans(batches):
    for chunk in iter_chunks(batches, "content"):
        data, offsets = flatten_binary_column(chunk["content"])
        row = chunk["spans"].value_parent_indices().to_numpy()
        start, end = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
        # Leave a one-byte gap between texts so that spans never merge across them.
        base = offsets[row] + row
        max_end = np.maximum.accumulate(base + end)
        is_start = base + start > np.append(-1, max_end)[:-1]
        row = row[is_start]
        start = start[is_start]
        end = (max_end - base)[np.roll(is_start, -1)]

        edges = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
        lengths = np.diff(edges, prepend=0, append=len(data))
        output_data = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        output_offsets = offsets - lengths_to_offsets(end - start)[span_offsets]
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["key"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": build_list_column(spans, span_offsets),
                "kept": build_binary_column(output_data, output_offsets).cast(
                    pa.binary()
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for each row.

    A UTF-8 byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere, in
    the same text or another. All occurrences are removed, including overlapping ones. ``spans``
    holds the maximal removed ranges, with exclusive ends. ``kept`` is the remaining text, stored
    as binary because a span may end inside a character. The result is exact: hashes only prune
    candidates, and ``bucket_bytes`` only limits how much a task sorts at a time.

    Null text is treated as empty, and matches never cross text boundaries. Duplicate rows match
    each other regardless of their ids, including null ids. Other columns are ignored, and empty
    input returns no rows.
    """
    contents = _select_contents(docs)
    prefix_len = max(min_bytes // 3, 1)
    with work_tables(docs.sparkSession) as materialize:
        anchors = materialize(_compute_anchors(contents, min_bytes, prefix_len))
        segments = _extract_segments(
            contents, materialize(_find_candidate_repeats(anchors))
        )
        results = _find_repeats_by_sorting(
            segments, min_bytes, prefix_len, bucket_bytes, materialize
        )
        results.append(
            anchors.filter("periodic > 0").withColumn("end", expr("start + periodic"))
        )
        spans = materialize_table(
            reduce(
                DataFrame.union, (df.select("key", "start", "end") for df in results)
            )
            .filter("end IS NOT NULL")
            .groupBy("key")
            .agg(sort_array(collect_set(struct("start", "end"))).alias("spans")),
            "repeated-spans",
        )
    return contents.join(hint_shuffle_hash(spans), "key", "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )
