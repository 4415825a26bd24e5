"""Deterministic audit sampling with probability proportional to value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.operators.rates import with_rate
from saldo.session import get_shuffle_partitions
from saldo.sources.ledger import Ledger
from saldo.tables import POSTINGS

# Duplicate postings share a hash bucket, so the largest bucket bounds any duplicate count.
# With N buckets per expected sample row, roughly one in N postings is shuffled.
BUCKETS_PER_DRAW = 128

# Heavily duplicated postings are sampled in blocks of this size, distributed across the cluster.
COPY_BLOCK_SIZE = 10_000


def _hash_to_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and column values to a deterministic uniform value between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def sample_weighted_by_value(
    ledger: Ledger, expected_rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample postings independently, with ``probability`` proportional to rouble credit amount.

    Sampling hashes each posting's values, so the result is independent of the table's physical
    layout. Duplicate rows must still be sampled independently, so the hash determines the
    geometrically distributed index of the first sampled duplicate. For nearly all rows this index
    exceeds the upper bound on duplicate counts, and they are filtered out before the shuffle.
    """
    columns = POSTINGS.columns
    weighted_postings = with_rate(ledger.postings, ledger.rates).withColumn(
        "size", or_zero(F.abs(convert_to_roubles("credit_amount")))
    )
    total_weight, max_bucket_rows = (
        weighted_postings.groupBy(
            pmod(xxhash64(*columns), lit(BUCKETS_PER_DRAW * expected_rows + 1))
        )
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .agg(F.sum("size"), F.max("rows"))
        .first()
    )
    # Round the total, since the last digits of a floating-point sum depend on task order.
    scale = expected_rows / float(f"{total_weight:.11e}") if total_weight else 0.0

    probability = col("probability")
    trials_to_success = try_divide(
        log(_hash_to_uniform(seed, *columns)), log1p(-probability)
    )
    sampled_groups = (
        weighted_postings.withColumn(
            "probability", least(col("size") * scale, lit(1.0))
        )
        .withColumn(
            "first_copy", when(probability < 1, ceil(trials_to_success)).otherwise(1)
        )
        .filter((probability > 0) & (col("first_copy") <= (max_bucket_rows or 0)))
        .groupBy(*columns, "probability", "first_copy")
        .agg(count("*").alias("copies"))
        .filter("first_copy <= copies")
    )
    block_end = least(col("block") + (COPY_BLOCK_SIZE - 1), "copies")
    return (
        sampled_groups.withColumn(
            "block", explode(sequence("first_copy", "copies", lit(COPY_BLOCK_SIZE)))
        )
        .repartition(
            get_shuffle_partitions(sampled_groups.sparkSession), "block", "probability"
        )
        .withColumn("copy", explode(sequence("block", block_end)))
        .filter(
            (col("copy") == col("first_copy"))
            | (_hash_to_uniform(seed, *columns, "copy") < probability)
        )
        .select(*columns, "probability")
    )
