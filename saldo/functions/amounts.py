"""Arithmetic on monetary amounts. No rounding is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

# Equality tolerance: amounts have two decimal places, so smaller differences are ignored.
HALF_KOPECK = 0.005


def or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def convert_to_roubles(amount_col: str) -> Column:
    """Convert an amount to roubles using the row's ``rate``."""
    return col(amount_col) * col("rate")


def format_plain_decimal(amount: Column) -> Column:
    """Format an amount as an exact, editable decimal, avoiding Spark's ``1.0E7`` notation."""
    digits = regexp_replace(
        amount.cast("decimal(38, 12)").cast("string"), r"(?<=\d)0+$", ""
    )
    return when(F.abs(amount).between(1e7, 1e20), digits).otherwise(
        amount.cast("string")
    )


def sum_by_currency_bucket(measure: str) -> list[Column]:
    """Sum a measure over rouble accounts, foreign-currency accounts and all accounts.

    Rows outside a ``bucket`` contribute 0 to it, so rows with no bucket count only in the total.
    """
    bucket_sums = [
        F.sum(when(col("bucket") == bucket, col(measure)).otherwise(0)).alias(
            f"{measure}_{bucket}"
        )
        for bucket in ("rub", "val")
    ]
    return [*bucket_sums, F.sum(measure).alias(f"{measure}_total")]
