"""Column profiling and load throughput metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from saldo.functions.amounts import or_zero
from saldo.operators.skew import join_null_safe, add_running_totals

MICROSECONDS_PER_SECOND = 1e6


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        )
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    return reduce(
        DataFrame.unionByName, (profile_table(*table) for table in tables.items())
    )


def _compute_median_durations(timed_loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median ``duration`` per key.

    Avoids Spark's ``median``, which would collect all of a key's values in one task.
    """
    duration_counts = timed_loads.groupBy(*keys, "duration").agg(
        count("*").alias("equal")
    )
    ranked = add_running_totals(
        duration_counts, keys, ["duration"], {"up_to": col("equal")}
    )
    group_sizes = duration_counts.groupBy(*keys).agg(F.sum("equal").alias("size"))
    # Keep the middle values: at least half of the loads are at or below them, and half at or above.
    return (
        join_null_safe(ranked, group_sizes, keys)
        .filter("2 * up_to >= size AND 2 * (up_to - equal) <= size")
        .groupBy(*keys)
        .agg(avg("duration").alias("median"))
    )


def compute_throughput(load_logs: DataFrame) -> DataFrame:
    """Compute load counts, row counts and throughput per table and day.

    Timing metrics include only loads with a row count and a positive duration.
    """
    keys = ["table_name", "load_date"]
    elapsed_micros = expr(
        "bigint(CAST(end_time - start_time AS decimal(24, 6)) * 1000000)"
    )
    is_timed = isnotnull("row_count") & (col("end_time") > col("start_time"))
    loads = load_logs.select(
        upper("table_name").alias("table_name"),
        col("start_time").cast("date").alias("load_date"),
        "row_count",
        when(is_timed, elapsed_micros).alias("duration"),
    )
    timed_rows = F.sum(when(isnotnull("duration"), col("row_count")))
    totals = loads.groupBy(*keys).agg(
        count("*").alias("loads"),
        or_zero(F.sum("row_count")).alias("total_rows"),
        count("duration").alias("timed_loads"),
        (timed_rows / F.sum(col("duration") / MICROSECONDS_PER_SECOND)).alias(
            "rows_per_second"
        ),
    )
    medians = _compute_median_durations(loads.filter(isnotnull("duration")), keys)
    return join_null_safe(totals, medians, keys, "left").select(
        *keys,
        "loads",
        "total_rows",
        "timed_loads",
        (col("median") / MICROSECONDS_PER_SECOND).alias("median_seconds"),
        "rows_per_second",
    )
