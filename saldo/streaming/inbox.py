"""File streams over an inbox: a landing directory for one table's incoming Parquet files."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from saldo.session import new_scratch_path
from saldo.sources import paths
from saldo.sources.warehouse import Warehouse
from saldo.tables import Table


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the inbox as a stream with the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


def replay(
    df: DataFrame, table: Table, arrival_column: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to rebuild a live table from history."""
    spark = df.sparkSession
    inbox_dir = new_scratch_path(spark, "inbox")
    files_per_batch = max(df.rdd.getNumPartitions() // num_batches, 1)
    # Rows of a large load share one arrival time, so split them by partition ID to avoid skew.
    (
        df.withColumn("task", spark_partition_id())
        .repartitionByRange(num_batches * files_per_batch, arrival_column, "task")
        .drop("task")
        .write.parquet(inbox_dir)
    )
    return read_inbox(spark, inbox_dir, table, files_per_batch)


def _get_checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    return f"{warehouse.root}/ctl/streams/{stream_name}"


def get_stream_id(warehouse: Warehouse, stream_name: str) -> str:
    """Return a started stream's query ID, which survives restarts but not checkpoint loss."""
    metadata = paths.read_text(
        warehouse.spark, f"{_get_checkpoint_path(warehouse, stream_name)}/metadata"
    )
    return json.loads(metadata)["id"]


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the checkpoint for ``stream_name``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes all
    available input and stops. An interrupted micro-batch is reprocessed on restart, so
    ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{warehouse.prefix}{stream_name}")
        .option("checkpointLocation", _get_checkpoint_path(warehouse, stream_name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
