"""Streaming jobs that replay a stored table in micro-batches and return their sink table."""

from pyspark.sql import DataFrame, SparkSession

from saldo.periods import Period
from saldo.plans.ingest import read_file_audit
from saldo.queries.dates import JANUARY
from saldo.sources.ledger import Ledger, read_parquet
from saldo.sources.warehouse import Warehouse
from saldo.streaming import loads, marts
from saldo.streaming.inbox import replay
from saldo.tables import DELIVERIES, POSTING_VALUE_COLUMNS, POSTINGS


def _replay_postings(ledger: Ledger) -> DataFrame:
    return replay(ledger.postings, POSTINGS, "loaded_at")


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files as a stream and return the audit log."""
    warehouse = Warehouse.scratch(spark)
    files = replay(read_parquet(spark, data_dir, DELIVERIES), DELIVERIES, "received_at")
    loads.load_file_stream(warehouse, files).awaitTermination()
    return read_file_audit(warehouse).select("file_id", "table_name", "row_count")


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the posting stream and append it to the posting table."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    loads.load_posting_stream(warehouse, _replay_postings(ledger)).awaitTermination()
    return warehouse.read(POSTINGS).select(*POSTING_VALUE_COLUMNS)


def stream_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the turnover per day, account and currency from the posting stream."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    marts.maintain_turnover(
        warehouse, ledger, _replay_postings(ledger)
    ).awaitTermination()
    return marts.LIVE_TURNOVER.read(warehouse)


def stream_account_balances(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Update the period's closing balances from the posting stream."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    postings = _replay_postings(ledger)
    marts.maintain_closing_balances(
        warehouse, ledger, postings, period
    ).awaitTermination()
    return marts.LIVE_BALANCES.read(warehouse)


def stream_ledger_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Form 101 month-to-date turnover from the posting stream."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    marts.maintain_ledger_turnover(
        warehouse, ledger, _replay_postings(ledger)
    ).awaitTermination()
    return marts.LIVE_LEDGER_TURNOVER.read(warehouse)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly posting counts and arrival delays."""
    warehouse = Warehouse.scratch(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    marts.monitor_arrivals(warehouse, _replay_postings(ledger)).awaitTermination()
    return marts.LIVE_ARRIVALS.read(warehouse).drop("month_start")
