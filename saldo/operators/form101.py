"""Form 101: the monthly trial balance by ledger account, all in roubles.

``_rub`` columns cover rouble accounts, ``_val`` columns foreign-currency accounts and ``_total``
columns all accounts, including those without a currency code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    struct,
    trim,
    trunc,
    when,
)

from saldo.functions.accounts import currency_bucket, ledger_account
from saldo.functions.amounts import sum_by_currency_bucket, or_zero
from saldo.functions.dates import explode_periods, is_in_dates, is_valid_during
from saldo.periods import Period
from saldo.tables import FORM_101, FORM_101_AMOUNTS, FORM_101_MEASURES


def get_versions_by_month(accounts: DataFrame, months: Sequence[Period]) -> DataFrame:
    """Return one row per account version and reporting month in which it is valid."""
    return accounts.select(explode_periods(months), "*").filter(
        is_valid_during(col("from_date"), col("to_date"))
    )


def _join_chapters(df: DataFrame, chapters: DataFrame) -> DataFrame:
    """Left-join the chart rows whose trimmed ``chapter`` equals the trimmed ``ledger_account``."""
    return df.join(
        chapters, trim("ledger_account") == trim("chapter"), "left"
    ).withColumn("chapter", coalesce(trim("chapter"), lit("")))


def map_accounts_to_chapters(
    accounts: DataFrame, chart: DataFrame, month: Period
) -> DataFrame:
    """Map account versions to report chapters, with one row per version and matching chart row."""
    versions = accounts.filter(is_valid_during(month.start, month.end)).select(
        "*", ledger_account()
    )
    return _join_chapters(versions, chart.select("chapter")).select(
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        "ledger_account",
        "chapter",
        currency_bucket(),
    )


def aggregate_account_months(
    balances: DataFrame, turnover: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Summarize the balance and turnover marts by account and month in a single aggregation.

    Returns the sums of the four report measures, the ``opening_rows``, ``turnover_rows`` and
    ``closing_rows`` counts, and the maximum opening balance as ``greatest_opening``.
    """
    opening_dates = [month.eve for month in months]
    closing_dates = [month.end for month in months]
    on_date = col("on_date")
    amount = col("balance_out_rub")
    is_opening = on_date == date_sub("from_date", 1)
    is_closing = on_date == col("to_date")
    snapshots = (
        balances.filter(is_in_dates("on_date", {*opening_dates, *closing_dates}))
        .select("on_date", "account_rk", amount, explode_periods(months))
        .filter(is_opening | is_closing)
        .select(
            "from_date",
            "account_rk",
            when(is_opening, "opening").otherwise("closing").alias("kind"),
            when(is_opening, amount).alias("balance_in"),
            when(is_closing, amount).alias("balance_out"),
        )
    )
    movements = turnover.filter(
        is_in_dates("on_date", Period(min(months).start, max(closing_dates)))
    ).select(
        trunc(on_date, "month").alias("from_date"),
        "account_rk",
        lit("turnover").alias("kind"),
        col("debet_amount_rub").alias("turn_deb"),
        col("credit_amount_rub").alias("turn_cre"),
    )
    return (
        snapshots.unionByName(movements, allowMissingColumns=True)
        .groupBy("from_date", "account_rk")
        .agg(
            *(F.sum(measure).alias(measure) for measure in FORM_101_MEASURES),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_rows")
                for kind in ("opening", "turnover", "closing")
            ),
            F.max("balance_in").alias("greatest_opening"),
        )
    )


def _aggregate_ledger_lines(accounts: DataFrame) -> DataFrame:
    return (
        accounts.select("*", currency_bucket())
        .groupBy(
            "from_date",
            "to_date",
            ledger_account(),
            col("char_type").alias("characteristic"),
        )
        .agg(
            *(
                total
                for measure in FORM_101_MEASURES
                for total in sum_by_currency_bucket(measure)
            )
        )
    )


def _scale_by_join_fanout(measure: str, *count_cols: str) -> Column:
    """Multiply a measure by the left-join fan-out implied by the row counts in ``count_cols``."""
    return expr(
        " * ".join(
            [measure, *(f"greatest({count_col}, 1)" for count_col in count_cols)]
        )
    )


def form_101(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Build Form 101 as filed, for any number of calendar months in a single query plan.

    The filed figures include join fan-out: they sum over the Cartesian product of an account's
    versions, chart rows, opening rows, turnover rows and closing rows. A balance is therefore
    counted once per turnover row, and every amount once per version. Use
    :func:`form_101_counted_once` for the true totals.

    The product is never materialized: each input is aggregated separately and multiplied by the
    row counts of the others.
    """
    months = sorted(set(months))
    version_counts = (
        get_versions_by_month(accounts, months)
        .withColumn("account_number", ledger_account())
        .groupBy(
            "from_date",
            "to_date",
            "account_rk",
            "account_number",
            "char_type",
            "currency_code",
        )
        .agg(count("*").alias("versions"))
    )
    scaled_measures = version_counts.join(
        aggregate_account_months(balances, turnover, months),
        ["from_date", "account_rk"],
        "left",
    ).withColumns(
        {
            "balance_in": _scale_by_join_fanout(
                "balance_in", "versions", "turnover_rows", "closing_rows"
            ),
            "turn_deb": _scale_by_join_fanout(
                "turn_deb", "versions", "opening_rows", "closing_rows"
            ),
            "turn_cre": _scale_by_join_fanout(
                "turn_cre", "versions", "opening_rows", "closing_rows"
            ),
            "balance_out": _scale_by_join_fanout(
                "balance_out", "versions", "opening_rows", "turnover_rows"
            ),
        }
    )
    # Chapters that differ only in leading or trailing spaces remain separate report lines.
    chapter_counts = chart.groupBy("chapter").agg(count("*").alias("chart_rows"))
    return (
        _join_chapters(_aggregate_ledger_lines(scaled_measures), chapter_counts)
        .withColumns(
            {
                amount: _scale_by_join_fanout(amount, "chart_rows")
                for amount in FORM_101_AMOUNTS
            }
        )
        .select(FORM_101.columns)
    )


def summarize_accounts(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Return the latest version and the four measures per account and month, without fan-out."""
    months = sorted(set(months))
    attributes = ("account_number", "char_type", "currency_code")
    return (
        get_versions_by_month(accounts, months)
        .groupBy("from_date", "account_rk")
        .agg(
            F.max("to_date").alias("to_date"),
            F.max(struct("data_actual_date", *attributes)).alias("latest"),
        )
        .join(
            aggregate_account_months(balances, turnover, months),
            ["from_date", "account_rk"],
            "left",
        )
        .select(
            "from_date",
            "to_date",
            "account_rk",
            *(f"latest.{name}" for name in attributes),
            col("greatest_opening").alias("balance_in"),
            or_zero("turnover_rows").alias("turnover_rows"),
            "turn_deb",
            "turn_cre",
            "balance_out",
        )
    )


def form_101_counted_once(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Build Form 101 with each account counted once and chapters looked up by ledger account."""
    chapters = chart.groupBy("ledger_account").agg(
        F.max(trim("chapter")).alias("chapter")
    )
    return (
        _aggregate_ledger_lines(
            summarize_accounts(accounts, balances, turnover, months)
        )
        .join(chapters, "ledger_account", "left")
        .fillna({"chapter": ""})
        .select(FORM_101.columns)
    )
