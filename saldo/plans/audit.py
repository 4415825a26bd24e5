"""Build the audit log: one row per successful load, with a sequential id."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def audit_rows(loads: DataFrame, started: datetime) -> DataFrame:
    """Build audit rows from ``(log_id, target_table, row_count)``, with the end time set to now.

    Files loaded in the same batch share that batch's start and end times.
    """
    return loads.select(
        col("log_id").cast("bigint"),
        upper("target_table").alias("table_name"),
        timestamp_ntz_literal(started).alias("start_time"),
        timestamp_ntz_literal(datetime.now()).alias("end_time"),
        col("row_count").cast("bigint"),
    )
