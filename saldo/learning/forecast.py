"""Forecasting each ledger account's daily rouble credit turnover."""

from calendar import FRIDAY
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    sequence,
)

from saldo.functions.accounts import ledger_account
from saldo.functions.amounts import convert_to_roubles, or_zero
from saldo.functions.dates import is_in_dates
from saldo.operators.rates import with_rate
from saldo.periods import ONE_DAY, Period
from saldo.session import materialize
from saldo.sources.ledger import Ledger

# Day type for the last working day of a month; 0-6 are the days of the week.
MONTH_END = 7

# Estimators of a ledger account's turnover share. The median is robust to outlier postings.
SHARE_ESTIMATORS = {
    "median_share": "median(try_divide(actual, weight))",
    "mean_share": "try_divide(sum(actual), sum(weight))",
}
VALIDATION_DAYS = 14


def _build_turnover_series(
    ledger: Ledger, training: Period, horizon: Period
) -> DataFrame:
    """Build zero-filled daily ``actual`` turnover for ledger accounts with training postings."""
    full_period = Period(training.start, horizon.end)
    ledger_accounts = (
        ledger.accounts.filter(isnotnull("account_number"))
        .groupBy("account_rk")
        .agg(F.max(ledger_account()).alias("ledger_account"))
    )
    series = (
        with_rate(
            ledger.postings.filter(is_in_dates("oper_date", full_period)), ledger.rates
        )
        .groupBy(col("credit_account_rk").alias("account_rk"), "oper_date")
        .agg(F.sum(convert_to_roubles("credit_amount")).alias("amount"))
        .join(ledger_accounts, "account_rk")
        .groupBy("ledger_account", "oper_date")
        .agg(F.sum("amount").alias("amount"))
    )
    date_spine = (
        series.filter(is_in_dates("oper_date", training))
        .select("ledger_account")
        .distinct()
        .withColumn(
            "oper_date", explode(sequence(lit(full_period.start), lit(full_period.end)))
        )
    )
    return date_spine.join(series, ["ledger_account", "oper_date"], "left").select(
        "ledger_account",
        col("oper_date").alias("on_date"),
        or_zero("amount").alias("actual"),
    )


def _get_day_type(day: date) -> int:
    """Return the weekday, or ``MONTH_END`` for the last working day of a month."""
    next_working_day = day + (3 if day.weekday() == FRIDAY else 1) * ONE_DAY
    is_month_end = day.weekday() <= FRIDAY and next_working_day.month != day.month
    return MONTH_END if is_month_end else day.weekday()


def _compute_day_weights(
    bank_totals: Mapping[date, float], period: Period
) -> list[float]:
    """Weight each day in the period by the bank's median training turnover for its day type."""
    by_day_type = defaultdict(list)
    for day, total in bank_totals.items():
        by_day_type[_get_day_type(day)].append(total)
    all_totals = list(bank_totals.values()) or [0.0]
    samples = (
        by_day_type[_get_day_type(day)] or by_day_type[day.weekday()] or all_totals
        for day in period
    )
    return [max(median(totals), 0.0) for totals in samples]


def _build_candidate_forecasts(
    series: DataFrame, training: Period, horizon: Period
) -> DataFrame:
    """Forecast the horizon with the ``baseline`` and each of the ``SHARE_ESTIMATORS``."""
    in_training = is_in_dates("on_date", training)
    bank_totals = dict(
        series.filter(in_training).groupBy("on_date").sum("actual").collect()
    )
    weights = _compute_day_weights(bank_totals, Period(training.start, horizon.end))
    series = series.withColumn(
        "weight", get(lit(weights), datediff("on_date", lit(training.start)))
    )
    estimates = (
        series.filter(in_training)
        .groupBy("ledger_account")
        .agg(
            avg("actual").alias("baseline"),
            *(
                expr(share_expr).alias(name)
                for name, share_expr in SHARE_ESTIMATORS.items()
            ),
        )
    )
    return (
        series.filter(is_in_dates("on_date", horizon))
        .join(estimates, "ledger_account")
        .withColumns(
            {name: expr(f"greatest({name} * weight, 0D)") for name in SHARE_ESTIMATORS}
        )
    )


def _select_best_estimator(series: DataFrame, training: Period) -> str:
    """Select the estimator with the lowest absolute error, holding out the last training days."""
    if len(training) < 2 * VALIDATION_DAYS:
        return next(iter(SHARE_ESTIMATORS))
    validation = Period(training.end - (VALIDATION_DAYS - 1) * ONE_DAY, training.end)
    candidates = _build_candidate_forecasts(
        series, Period(training.start, validation.eve), validation
    )
    errors = candidates.selectExpr(
        *(f"sum(abs({name} - actual)) AS {name}" for name in SHARE_ESTIMATORS)
    ).first()
    return min(SHARE_ESTIMATORS, key=lambda name: errors[name] or 0.0)


def forecast_turnover(ledger: Ledger, training: Period, horizon: Period) -> DataFrame:
    """Forecast daily turnover per ledger account over the horizon, using the training period.

    ``forecast`` is the bank's median turnover for the day type times the ledger account's share.
    The share estimator is selected by validation on the last two training weeks. ``actual`` and a
    constant ``baseline`` (the training mean) are included for evaluation.
    """
    if horizon.start <= training.end:
        raise ValueError("the horizon must follow the training days")
    series = materialize(_build_turnover_series(ledger, training, horizon))
    forecast = col(_select_best_estimator(series, training)).alias("forecast")
    return _build_candidate_forecasts(series, training, horizon).select(
        "ledger_account", "on_date", "actual", "baseline", forecast
    )
