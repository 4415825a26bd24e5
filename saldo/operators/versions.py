"""Point-in-time lookups on versioned tables, such as accounts and rates.

Versions may overlap or be duplicated, so joining facts to them directly would cause fan-out. They
are first resolved into a timeline of disjoint spans, so each fact matches at most one span.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from saldo.functions.dates import explode_periods, is_valid_on
from saldo.periods import get_covering_periods

# Timelines are resolved in buckets of this many days. A bucket has 5,050 possible date ranges,
# which bounds the data collected for one key in a task, regardless of its number of versions.
BUCKET_DAYS = 100


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str = "oper_date"
) -> list[date]:
    """Collect a column's distinct dates in order. The result size is bounded by the calendar."""
    return sorted(df.agg(collect_set(date_col)).first()[0])


def get_versions_valid_on(versions: DataFrame, day: date) -> DataFrame:
    """Return all versions valid on ``day``, with that date added as ``on_date``."""
    return versions.filter(is_valid_on(day)).select(lit(day).alias("on_date"), "*")


def _explode_date_buckets(versions: DataFrame, key: str) -> DataFrame:
    """Replicate each version for its key's date buckets, adding ``from_date`` and ``to_date``.

    A bucket starts at each ``BUCKET_DAYS`` calendar block in which a version of the key starts or
    ends, and extends until the next bucket.
    """
    bounds = array("data_actual_date", "data_actual_end_date")
    bucket_start_sql = f"bound - pmod(unix_date(bound), {BUCKET_DAYS})"
    bucket_sql = (
        f"(day AS from_date, nvl(get(starts, n + 1) - 1, DATE '{date.max}') AS to_date)"
    )
    bucket_starts = (
        versions.select(key, explode(bounds).alias("bound"))
        .groupBy(key)
        .agg(expr(f"sort_array(collect_set({bucket_start_sql})) AS starts"))
    )
    explode_buckets_sql = f"inline(transform(starts, (day, n) -> {bucket_sql}))"
    return versions.join(bucket_starts, key).selectExpr("*", explode_buckets_sql)


def build_timeline(
    versions: DataFrame,
    key: str,
    days: Iterable[date] | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Resolve versions into disjoint validity spans ``(key, from_date, to_date, *attributes)``.

    Each attribute is the maximum non-null value among the versions valid throughout the span.
    By default, spans cover the full history and depend only on the key's own versions. If ``days``
    is given, they extend only as far as needed to cover those dates, which avoids a join.
    """
    if days is None:
        bucketed_versions = _explode_date_buckets(versions, key)
    else:
        bucketed_versions = versions.select(
            "*", explode_periods(get_covering_periods(days, BUCKET_DAYS))
        )
    ranges = (
        bucketed_versions.select(
            key,
            col("from_date").alias("stretch"),
            greatest("data_actual_date", "from_date").alias("first"),
            least("data_actual_end_date", "to_date").alias("last"),
            *attributes,
        )
        .filter("first <= last")
        .groupBy(key, "stretch", "first", "last")
        .agg(count("*"), *(F.max(name).alias(name) for name in attributes))
        .groupBy(key, "stretch")
        .agg(collect_list(struct("first", "last", *attributes)).alias("ranges"))
    )
    # The set of valid versions is constant between consecutive range boundaries.
    boundaries_sql = (
        "sort_array(array_union(ranges.first, transform(ranges.last, day -> day + 1)))"
    )
    return (
        ranges.selectExpr(key, "ranges", f"{boundaries_sql} AS cuts")
        .selectExpr(
            "*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (cut, from_date)"
        )
        .selectExpr(
            key,
            "from_date",
            "cuts[cut + 1] - 1 AS to_date",
            "filter(ranges, each -> each.first <= from_date AND from_date <= each.last) AS valid",
        )
        .filter("size(valid) > 0")
        .select(
            key,
            "from_date",
            "to_date",
            *(array_max(f"valid.{name}").alias(name) for name in attributes),
        )
    )


def join_as_of(
    df: DataFrame, spans: DataFrame, *join_keys: str, day: str = "oper_date"
) -> DataFrame:
    """Add the :func:`build_timeline` attributes valid on each row's date, or nulls if unmatched."""
    attributes = [
        name
        for name in spans.columns
        if name not in (*join_keys, "from_date", "to_date")
    ]
    key_condition = " AND ".join(f"fact.{key} = span.{key}" for key in join_keys)
    range_condition = f"span.from_date <= fact.{day} AND fact.{day} <= span.to_date"
    # The planner cannot estimate a timeline's size, so hint a sort-merge join to prevent a broadcast.
    return (
        df.alias("fact")
        .join(
            spans.hint("merge").alias("span"),
            expr(f"{key_condition} AND {range_condition}"),
            "left",
        )
        .select("fact.*", *(f"span.{name}" for name in attributes))
    )
