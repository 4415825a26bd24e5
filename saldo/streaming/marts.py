"""Live marts fed by a stream of postings. Accounts, opening balances and rates are static.

Each job starts a query and returns it. For ``every``, see :func:`saldo.streaming.inbox.start`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from saldo.analytics.turnover import compute_ledger_turnover
from saldo.functions.accounts import balance_sign
from saldo.functions.dates import delay_days, truncate_to_hour, is_late, month_start
from saldo.operators.balances import (
    UNIT_SUFFIXES,
    compute_balance_spans,
    compute_balances_before,
    get_balances_on,
    net_debit,
)
from saldo.operators.turnover import credit_side_turnover
from saldo.operators.versions import join_as_of
from saldo.periods import Period
from saldo.session import Materializer, materialize, work_tables
from saldo.sources.ledger import Ledger, create_empty_df
from saldo.sources.warehouse import Warehouse
from saldo.streaming.inbox import start, get_stream_id
from saldo.streaming.totals import LiveTotals
from saldo.tables import (
    ACCOUNTS,
    BALANCE_MART,
    FORM_101_AMOUNTS,
    TURNOVER_AMOUNTS,
    TURNOVER_MART,
    Field,
    make_double_fields,
)

LIVE_TURNOVER = LiveTotals(
    "live_account_turnover",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("currency_rk", "bigint"),
    ),
    dict.fromkeys(make_double_fields(*TURNOVER_AMOUNTS), "sum"),
)

LIVE_BALANCES = LiveTotals(
    "live_closing_balances",
    (Field("on_date", "date"), Field("account_rk", "bigint")),
    dict.fromkeys(make_double_fields("balance_out", "balance_out_rub"), "sum"),
)

LIVE_LEDGER_TURNOVER = LiveTotals(
    "live_ledger_turnover",
    (Field("month_start", "date"), Field("ledger_account", "string")),
    dict.fromkeys(
        make_double_fields(
            *(name for name in FORM_101_AMOUNTS if name.startswith("turn"))
        ),
        "sum",
    ),
)

LIVE_ARRIVALS = LiveTotals(
    "live_posting_arrivals",
    (Field("month_start", "date"), Field("hour_start", "timestamp_ntz")),
    {
        Field("postings", "bigint"): "sum",
        Field("late_postings", "bigint"): "sum",
        Field("closed_month_postings", "bigint"): "sum",
        Field("max_delay_days", "int"): "max",
        Field("earliest_oper_date", "date"): "min",
    },
)


def _maintain_totals(
    warehouse: Warehouse,
    mart: LiveTotals,
    postings: DataFrame,
    aggregate_batch: Callable[[DataFrame, Materializer], DataFrame],
    every: str | None,
    suffix: str = "",
) -> StreamingQuery:
    name = mart.stream_name(warehouse) + suffix

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with work_tables(warehouse.spark) as materializer:
            mart.add(
                warehouse,
                aggregate_batch(batch_df, materializer),
                name,
                get_stream_id(warehouse, name),
                batch_id,
            )

    return start(postings, warehouse, name, process_batch, every)


def _filter_to_credited_accounts(
    rows: DataFrame, batch_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Keep only rows for the accounts credited in the batch.

    Materializing the keys lets Spark broadcast them for a small batch, so rows for other accounts
    are never shuffled.
    """
    credited_df = materializer(
        batch_df.select(col("credit_account_rk").alias("account_rk")).distinct()
    )
    return rows.join(credited_df, "account_rk", "semi")


def maintain_turnover(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain turnover per day, credit account and currency in ``LIVE_TURNOVER``."""

    def aggregate_batch(batch_df: DataFrame, _: Materializer) -> DataFrame:
        return credit_side_turnover(ledger.with_postings(batch_df))

    return _maintain_totals(warehouse, LIVE_TURNOVER, postings, aggregate_batch, every)


def maintain_ledger_turnover(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain Form 101's month-to-date turnover in ``LIVE_LEDGER_TURNOVER``."""

    def aggregate_batch(batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        accounts_df = _filter_to_credited_accounts(
            ledger.accounts, batch_df, materializer
        )
        return compute_ledger_turnover(
            ledger.with_postings(batch_df).replacing(ACCOUNTS, accounts_df)
        )

    return _maintain_totals(
        warehouse, LIVE_LEDGER_TURNOVER, postings, aggregate_batch, every
    )


def _get_closing_balance_spans(spans: DataFrame, period: Period) -> DataFrame:
    """Return the spans whose turnover contributes to the closing balance, with their ``sign``.

    A span qualifies if the account type is known on every day from its start to the period's end.
    """
    remaining_window = Window.partitionBy("account_rk").orderBy(desc("from_date"))
    return (
        spans.withColumn("sign", balance_sign(col("char_type")))
        .filter(isnotnull("sign"))
        .withColumn(
            "typed_days",
            F.sum(datediff("to_date", "from_date") + 1).over(remaining_window),
        )
        .filter(col("typed_days") == datediff(lit(period.end), "from_date") + 1)
        .select("account_rk", "from_date", "to_date", "sign")
    )


def maintain_closing_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    postings: DataFrame,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's period-end balance in ``LIVE_BALANCES``.

    A closing balance is linear in the postings, so the table is seeded with zero-turnover balances
    and each batch adds its signed turnover. Opening balances come from the balance mart for the day
    before the period. If that partition is missing, they are rolled forward from the ledger.
    """
    if period.eve in warehouse.stored_days(BALANCE_MART):
        opening_df = warehouse.read(BALANCE_MART).filter(col("on_date") == period.eve)
    else:
        opening_df = compute_balances_before(ledger, period)
    empty_turnover_df = create_empty_df(warehouse.spark, TURNOVER_MART)
    suffix = f"_{period.end:%Y%m%d}"
    spans = materialize(
        compute_balance_spans(ledger.accounts, opening_df, empty_turnover_df, period)
    )
    baseline_df = get_balances_on(spans, [period.end])
    LIVE_BALANCES.add(
        warehouse, baseline_df, f"opening{suffix}", str(period.start), batch_id=0
    )
    signs_df = materialize(_get_closing_balance_spans(spans, period))

    def aggregate_batch(batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        period_ledger = ledger.with_postings(batch_df).booked_on(period)
        batch_signs_df = _filter_to_credited_accounts(
            signs_df, period_ledger.postings, materializer
        )
        return (
            join_as_of(
                credit_side_turnover(period_ledger),
                batch_signs_df,
                "account_rk",
                day="on_date",
            )
            .filter(isnotnull("sign"))
            .groupBy("account_rk")
            .agg(
                lit(period.end).alias("on_date"),
                *(
                    F.sum(col("sign") * net_debit(unit)).alias(f"balance_out{unit}")
                    for unit in UNIT_SUFFIXES
                ),
            )
        )

    return _maintain_totals(
        warehouse, LIVE_BALANCES, postings, aggregate_batch, every, suffix
    )


def aggregate_hourly_arrivals(postings: DataFrame) -> DataFrame:
    """Aggregate posting counts and late-arrival metrics by hour of arrival."""
    arrival_month = month_start(col("loaded_at").cast("date"))
    return postings.groupBy(arrival_month, truncate_to_hour("loaded_at")).agg(
        count("*").alias("postings"),
        count_if(is_late()).alias("late_postings"),
        count_if(col("oper_date") < arrival_month).alias("closed_month_postings"),
        F.max(delay_days()).alias("max_delay_days"),
        F.min("oper_date").alias("earliest_oper_date"),
    )


def monitor_arrivals(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`aggregate_hourly_arrivals` metrics in ``LIVE_ARRIVALS``."""
    return _maintain_totals(
        warehouse,
        LIVE_ARRIVALS,
        postings,
        lambda batch_df, _: aggregate_hourly_arrivals(batch_df),
        every,
    )
