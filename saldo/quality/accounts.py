"""Data quality checks and maintenance for the versioned account table.

Versions are aggregated per account and day before any window function is applied, so window
partition size is bounded by the number of dates, however many versions an account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    substring,
    unix_date,
    when,
)

from saldo.functions.accounts import (
    ASSET,
    LIABILITY,
    ROUBLE_CODES,
    balance_sign,
    ledger_account,
)
from saldo.functions.dates import ends_before_start
from saldo.functions.values import is_full_match
from saldo.tables import ACCOUNTS

ATTRIBUTE_COLUMNS = (
    "account_rk",
    "account_number",
    "char_type",
    "currency_rk",
    "currency_code",
)

# Sentinel epoch day for open-ended versions, greater than any real date.
OPEN_END = 2**31 - 1


def count_valid_versions(accounts: DataFrame) -> DataFrame:
    """Return ``(account_rk, from_date, versions)``: the active version count at each boundary."""
    deltas_df = (
        accounts.filter(~ends_before_start())
        .selectExpr(
            "account_rk",
            "stack(2, data_actual_date, 1, data_actual_end_date + 1, -1) AS (from_date, change)",
        )
        .filter(isnotnull("from_date"))
    )
    history_window = Window.partitionBy("account_rk").orderBy("from_date")
    return deltas_df.groupBy("account_rk", "from_date").agg(
        F.sum(F.sum("change")).over(history_window).alias("versions")
    )


def find_gaps_and_overlaps(accounts: DataFrame) -> DataFrame:
    """Find date ranges in an account's history with no version (``gap``) or several (``overlap``).

    Exact duplicate rows are counted once. ``to_date`` is null for an open-ended ``overlap``.
    """
    history_window = Window.partitionBy("account_rk").orderBy("from_date")
    version_count = col("versions")
    kind = col("kind")
    return (
        count_valid_versions(accounts.distinct())
        .withColumn(
            "kind",
            when(version_count == 0, "gap")
            .when(version_count == 1, "sound")
            .otherwise("overlap"),
        )
        .withColumns(
            {
                "to_date": date_sub(lead("from_date").over(history_window), 1),
                "changed": kind != lag(kind).over(history_window),
            }
        )
        .withColumn("run", count_if("changed").over(history_window))
        .filter((kind == "overlap") | ((kind == "gap") & isnotnull("to_date")))
        .groupBy("account_rk", "run", "kind")
        .agg(
            F.min("from_date").alias("from_date"),
            max_by("to_date", "from_date").alias("to_date"),
            F.max(version_count).cast("int").alias("max_versions"),
        )
        .drop("run")
    )


def compact_history(accounts: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal attributes, and drop empty date ranges."""
    history_window = Window.partitionBy(*ATTRIBUTE_COLUMNS).orderBy("data_actual_date")
    previous_max_end = F.max("last_day").over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_day = F.max("last_day")
    return (
        accounts.filter(~ends_before_start())
        .groupBy(*ATTRIBUTE_COLUMNS, "data_actual_date")
        .agg(
            F.max(coalesce(unix_date("data_actual_end_date"), lit(OPEN_END))).alias(
                "last_day"
            )
        )
        .withColumn("after_gap", unix_date("data_actual_date") - 1 > previous_max_end)
        .withColumn("run", count_if("after_gap").over(history_window))
        .groupBy(*ATTRIBUTE_COLUMNS, "run")
        .agg(
            F.min("data_actual_date").alias("data_actual_date"),
            date_from_unix_date(when(last_day < OPEN_END, last_day)).alias(
                "data_actual_end_date"
            ),
        )
        .select(ACCOUNTS.columns)
    )


def find_invalid_attributes(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Return ``(account_rk, data_actual_date, problem)`` for each failed attribute check."""
    account_number = col("account_number")
    currency_code = col("currency_code")
    char_type = col("char_type")
    chart_type = col("characteristic")
    chart_counts_df = chart.groupBy("ledger_account").agg(
        count(chart_type).alias("typed_rows"),
        count_if(chart_type == ASSET).alias("asset_rows"),
        count_if(chart_type == LIABILITY).alias("liability_rows"),
    )
    is_valid_number = account_number.isNotNull() & expr(
        is_full_match("account_number", "[0-9]{20}")
    )
    is_valid_currency = currency_code.isNotNull() & expr(
        is_full_match("currency_code", "[0-9]{3}")
    )
    embedded_currency = substring(account_number, 6, 3)
    is_same_currency = (currency_code == embedded_currency) | (
        currency_code.isin(*ROUBLE_CODES) & embedded_currency.isin(*ROUBLE_CODES)
    )
    matching_type_count = when(char_type == ASSET, col("asset_rows")).when(
        char_type == LIABILITY, col("liability_rows")
    )
    error_conditions = {
        "bad_dates": ends_before_start(),
        "bad_number": ~is_valid_number,
        "bad_type": balance_sign(char_type).isNull(),
        "bad_currency": ~is_valid_currency,
        "currency_mismatch": is_valid_number & is_valid_currency & ~is_same_currency,
        "not_in_chart": is_valid_number & isnull("typed_rows"),
        "type_mismatch": is_valid_number
        & (col("typed_rows") > 0)
        & (matching_type_count == 0),
    }
    errors = array(
        *(
            when(condition, error_code)
            for error_code, condition in error_conditions.items()
        )
    )
    return (
        accounts.select("*", ledger_account())
        .join(chart_counts_df, "ledger_account", "left")
        .select("account_rk", "data_actual_date", explode(errors).alias("problem"))
        .filter(isnotnull("problem"))
        .distinct()
    )
