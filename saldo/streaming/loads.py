"""Streaming ingestion into the detail layer.

Each loader starts a query and returns it. For ``every``, see :func:`saldo.streaming.inbox.start`.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.dates import is_in_dates
from saldo.operators.skew import join_null_safe
from saldo.operators.versions import collect_distinct_dates
from saldo.plans.ingest import load_files, load_rows
from saldo.plans.stages import StageFailed
from saldo.session import Materializer, materialize, work_tables
from saldo.sources.batch_log import ConcurrentLoadError
from saldo.sources.layouts import EXTRACT_LAYOUTS, FileLayout
from saldo.sources.warehouse import Warehouse
from saldo.streaming.inbox import start
from saldo.tables import POSTING_VALUE_COLUMNS, POSTINGS

log = logging.getLogger(__name__)

# Maximum Bloom filter blocks per scan, which caps the broadcast at tens of megabytes.
PER_SCAN = 500_000

# The 64-bit words of a block, each mapped to the hash bit offsets that select its two bits.
BLOOM_BLOCK_WORDS = {"low": (28, 34), "middle": (40, 46), "high": (52, 58)}

# Maximum retries for a batch when concurrent loads keep committing first.
MAX_RETRIES = 5


def _retry_on_conflict(load_fn: Callable[[], object]) -> None:
    for _ in range(MAX_RETRIES):
        try:
            load_fn()
            return
        except StageFailed as exc:
            if not isinstance(exc.__cause__, ConcurrentLoadError):
                raise
            log.warning("%s; trying again", exc)
    load_fn()


def load_file_stream(
    warehouse: Warehouse,
    files_df: DataFrame,
    layouts: Sequence[FileLayout] = EXTRACT_LAYOUTS,
    every: str | None = None,
) -> StreamingQuery:
    """Load and audit a stream of delivered files. The file journal ensures exactly-once loading."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _retry_on_conflict(lambda: load_files(warehouse, batch_df, layouts))

    return start(files_df, warehouse, "arriving_files", process_batch, every)


def find_duplicate_candidates(
    existing_df: DataFrame,
    postings: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return all rows of ``existing_df`` that duplicate ``postings``, plus any false positives.

    A Bloom filter is built from the postings' hashes and broadcast, so the existing rows it rules
    out are never shuffled. Its size is bounded: a batch of many millions of rows raises the false
    positive rate instead of using more memory.
    """
    row_hash = f"xxhash64({', '.join(POSTING_VALUE_COLUMNS)})"
    block_index = f"pmod({row_hash}, {PER_SCAN})"
    masks = {
        word: " | ".join(
            f"shiftleft(1L, int(shiftright({row_hash}, {n}) & 63))" for n in offsets
        )
        for word, offsets in BLOOM_BLOCK_WORDS.items()
    }
    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_df = materializer(
        postings.groupBy(expr(f"{block_index} AS block")).agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} | {mask}) = {word}" for word, mask in masks.items()
    )
    return existing_df.join(
        broadcast(bloom_df), expr(f"block = {block_index} AND {all_bits_set}"), "semi"
    )


def append_new_postings(warehouse: Warehouse, postings: DataFrame) -> int:
    """Deduplicate postings, load and audit those not yet stored, and return the number loaded.

    The earliest arrival is kept. Duplicates share a booking date, so only the partitions for
    ``postings`` are scanned. Values are compared only for rows from :func:`find_duplicate_candidates`.
    """
    with work_tables(warehouse.spark) as materializer:
        deduped_df = materializer(
            postings.groupBy(*POSTING_VALUE_COLUMNS).agg(
                F.min("loaded_at").alias("loaded_at")
            )
        )
        date_filter = is_in_dates("oper_date", collect_distinct_dates(deduped_df))

        def find_new_postings() -> DataFrame:
            candidates_df = find_duplicate_candidates(
                warehouse.read(POSTINGS).filter(date_filter), deduped_df, materializer
            )
            return join_null_safe(
                deduped_df, candidates_df, POSTING_VALUE_COLUMNS, "anti"
            )

        return load_rows(warehouse, POSTINGS, find_new_postings)


def load_posting_stream(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream postings into the detail table, dropping duplicates however late they arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _retry_on_conflict(lambda: append_new_postings(warehouse, batch_df))

    return start(postings, warehouse, "arriving_postings", process_batch, every)
