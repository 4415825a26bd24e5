"""Date predicates and reporting periods.

A version of an account or rate is valid from ``data_actual_date`` through
``data_actual_end_date``, inclusive. A null end date means the version is open-ended.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    hour,
    inline,
    make_dt_interval,
    sequence,
    trunc,
)

from saldo.periods import Period


def _date_literal(day: date) -> str:
    """Build a SQL date literal. ``lit`` rejects years before 1000, which a typo can produce."""
    return f"DATE '{day}'"


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in ``days``, in a form that allows partition pruning."""
    if isinstance(days, Period):
        return col(column).between(
            expr(_date_literal(days.start)), expr(_date_literal(days.end))
        )
    date_literals = ", ".join(map(_date_literal, sorted(days)))
    return expr(f"{column} IN ({date_literals})" if days else "false")


def is_valid_during(start_date: date | Column, end_date: date | Column) -> Column:
    """Check whether a version starts by ``end_date`` and does not end before ``start_date``."""
    valid_to = col("data_actual_end_date")
    return (col("data_actual_date") <= end_date) & (
        valid_to.isNull() | (valid_to >= start_date)
    )


def is_valid_on(day: date | Column) -> Column:
    return is_valid_during(day, day)


def ends_before_start() -> Column:
    """Check whether a version ends before it starts and is therefore never valid."""
    valid_to = col("data_actual_end_date")
    return valid_to.isNotNull() & (valid_to < col("data_actual_date"))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month").alias("month_start")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a local timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return (midnight + make_dt_interval(hours=hour(timestamp_col))).alias("hour_start")


def delay_days() -> Column:
    """Return the number of days from a posting's booking date to its load date."""
    return datediff(col("loaded_at").cast("date"), "oper_date")


def is_late() -> Column:
    """Check whether a posting arrived more than one day after its booking date."""
    return delay_days() > 1


def arrived_before(column: str, day: date) -> Column:
    """Check whether a local timestamp is before the start of ``day``."""
    return col(column) < expr(_date_literal(day)).cast("timestamp_ntz")


def report_period(report_date: Column | str) -> list[Column]:
    """Return the start and end of the month before a report date, and the day before that month."""
    current_month = trunc(report_date, "month")
    from_date = add_months(current_month, -1)
    return [
        from_date.alias("from_date"),
        date_sub(current_month, 1).alias("to_date"),
        date_sub(from_date, 1).alias("prev_date"),
    ]


def explode_periods(periods: Iterable[Period]) -> Column:
    """Explode a small set of periods into rows with ``from_date`` and ``to_date`` columns."""
    bounds = ", ".join(
        f"({_date_literal(period.start)}, {_date_literal(period.end)})"
        for period in periods
    )
    return inline(
        expr(f"array({bounds})").cast("array<struct<from_date date, to_date date>>")
    )


def explode_date_range(
    start_col: str = "from_date", end_col: str = "to_date"
) -> Column:
    """Explode a date range into one row per day, in the ``on_date`` column."""
    return explode(sequence(start_col, end_col)).alias("on_date")
