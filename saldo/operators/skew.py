"""Mitigate data skew by distributing the rows of hot keys across tasks.

A settlement account can appear in a third of all postings. Sums handle this through map-side
aggregation. Joins and running totals cannot, so they use the helpers in this module.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from saldo.functions.amounts import or_zero
from saldo.session import materialize, get_shuffle_partitions

# A smaller share would exceed the one million values that Spark's frequent-items sketch can track.
MIN_SHARE = 1.25e-5

# Beyond one task per core, a task needs about this many rows to justify its overhead.
ROWS_PER_TASK = 1_000_000

# Keys with at most this many rows are never considered hot, however small the table.
SMALL_ROW_COUNT = 32


def approx_frequent_items(column: str, share: float) -> Column:
    """Aggregate to ``(item, count)`` pairs for values that may account for ``share`` of the rows.

    The sketch has a fixed size, and its count error is less than a quarter of that share.
    Raises ``ValueError`` if ``share`` is above 1 or too small to guarantee this error bound.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1, not at {share}")
    return expr(
        f"approx_top_k({column}, {math.ceil(2 / share)}, {math.ceil(12 / share)})"
    )


@dataclass(frozen=True)
class HotKeys:
    """Integer keys with too many rows for one of ``tasks`` partitions, grouped by salt count."""

    by_salts: Mapping[int, Sequence[int]]
    tasks: int

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Find the keys that would fill more than half a shuffle partition.

        Uses a frequent-items sketch, which takes one pass and no shuffle. Falls back to exact
        counts when the partition count is too high for the sketch's precision.
        """
        spark = df.sparkSession
        max_tasks = get_shuffle_partitions(spark)
        share = 0.5 / max_tasks
        if share >= MIN_SHARE:
            total_rows, frequent_items = df.agg(
                F.count("*"), approx_frequent_items(key, share)
            ).first()
        else:
            total_rows = df.count()
            frequent_items = (
                df.groupBy(key)
                .count()
                .filter(col("count") > share * total_rows)
                .collect()
            )
        num_tasks = min(
            max(total_rows // ROWS_PER_TASK, spark.sparkContext.defaultParallelism),
            max_tasks,
        )
        keys_by_salt_count = defaultdict(list)
        for value, count in frequent_items:
            if value is not None and count > max(share * total_rows, SMALL_ROW_COUNT):
                keys_by_salt_count[
                    2 ** math.ceil(math.log2(2 * count / (share * total_rows)))
                ].append(value)
        return cls(dict(keys_by_salt_count), num_tasks)

    def salts(self, key: str) -> Column:
        """Return the number of salt values for a row's key, which is 1 unless the key is hot."""
        cases = (
            f"WHEN {key} IN ({', '.join(map(str, values))}) THEN {salt_count}"
            for salt_count, values in self.by_salts.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END" if self.by_salts else "1")

    def scatter(self, df: DataFrame, key: str, *hash_cols: str) -> DataFrame:
        """Add a ``salt`` that splits hot keys by a hash of the partition ID and ``hash_cols``.

        The partition ID spreads even duplicate rows, and unlike a random number it is stable
        across task retries.
        """
        salt_hash = xxhash64(spark_partition_id(), *hash_cols)
        return df.withColumn("salt", pmod(salt_hash, self.salts(key)).cast("int"))

    def replicate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's rows once per ``salt`` value, for joining to salted rows."""
        return lookup_df.withColumn(
            "salt", explode(sequence(lit(0), self.salts(key) - 1))
        )


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping one copy of the key columns."""
    join_condition = expr(
        " AND ".join(f"base.{key} <=> lookup.{key}" for key in join_keys)
    )
    joined_df = df.alias("base").join(lookup_df.alias("lookup"), join_condition, how)
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in join_keys]
    )
    return joined_df.select("base.*", *(f"lookup.{name}" for name in lookup_cols))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_null_safe`, salting the hot keys of ``df``. Scans ``df`` twice."""
    # Spark compares struct fields with null-safe equality.
    key_exprs = {"key_hash": xxhash64(*join_keys), "whole_key": struct(*join_keys)}
    salted_keys = [*key_exprs, "salt"]
    hot_keys = HotKeys.find(df.withColumns(key_exprs), "key_hash")
    # Only integer columns are guaranteed to be deterministic across task retries.
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    df = hot_keys.scatter(df.withColumns(key_exprs), "key_hash", *integer_cols)
    if hot_keys.by_salts:
        # Duplicate rows compress so well that AQE would otherwise coalesce the salted partitions.
        df = df.repartition(hot_keys.tasks, *salted_keys)
    lookup_df = hot_keys.replicate(
        lookup_df.withColumns(key_exprs).drop(*join_keys), "key_hash"
    )
    return df.join(lookup_df, salted_keys, how).drop(*salted_keys)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals per key without sorting all of a key's rows in one task.

    Rows should be unique on ``keys`` and ``order_cols``. They are range-partitioned into blocks of
    similar size. Each block is summed independently, then offset by the total of preceding blocks.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable for both readers and retries.
    df = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = df.groupBy(*keys, "block").agg(
        *(
            or_zero(F.sum(F.sum(value)).over(preceding_window)).alias(f"carried_{name}")
            for name, value in totals.items()
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_cols)
    partial_totals = df.withColumns(
        {name: F.sum(value).over(block_window) for name, value in totals.items()}
    )
    return (
        join_null_safe(partial_totals, block_offsets, [*keys, "block"])
        .withColumns({name: or_zero(name) + col(f"carried_{name}") for name in totals})
        .drop("block", *(f"carried_{name}" for name in totals))
    )


def add_sequence_numbers(
    df: DataFrame, unique_key: str, condition: Column, output_col: str
) -> DataFrame:
    """Number the rows matching ``condition`` consecutively from 1, without a global sort.

    Other rows get null. The numbering is deterministic across task retries. Scans ``df`` twice.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn(
        "bucket", pmod(xxhash64(unique_key), lit(num_buckets)).cast("int")
    )
    bucket_counts = dict(df.groupBy("bucket").agg(count_if(condition)).collect())
    offsets = [0]
    for bucket in range(num_buckets - 1):
        offsets.append(offsets[-1] + bucket_counts.get(bucket, 0))
    offset = expr(f"array({', '.join(map(str, offsets))})[bucket]")
    rank_in_bucket = count_if(condition).over(
        Window.partitionBy("bucket").orderBy(unique_key)
    )
    return df.withColumn(output_col, when(condition, offset + rank_in_bucket)).drop(
        "bucket"
    )
