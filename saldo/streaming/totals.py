"""Stored aggregates that a stream updates incrementally.

The table itself is the stream's state, so no watermark is needed and postings may arrive
arbitrarily late. Each micro-batch appends partial aggregates without reading existing rows. Readers
merge the partial aggregates, and the stream periodically compacts them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saldo.functions.dates import is_in_dates
from saldo.operators.versions import collect_distinct_dates
from saldo.sources.warehouse import BATCH_COLUMN, Warehouse
from saldo.tables import Field, Table

# Number of micro-batches between checks for partitions to compact.
COMPACTION_INTERVAL = 64


class StreamMismatchError(RuntimeError):
    """The totals were written by a different stream, so batch IDs are not comparable."""


@dataclass(frozen=True)
class LiveTotals:
    """A mart of totals per key. The first key is the date partition column.

    ``measures`` maps each measure to the SQL aggregate function that merges its partial values.
    """

    name: str
    keys: tuple[Field, ...]
    measures: Mapping[Field, str]

    @property
    def table(self) -> Table:
        fields = (*self.keys, *self.measures)
        return Table(
            "dm", self.name, fields, self.keys[0].name, loaded=True, batch_log=self.name
        )

    def _folded(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            f"{agg}({field.name}) AS {field.name}"
            for field, agg in self.measures.items()
        )
        return partials_df.groupBy(*(key.name for key in self.keys)).agg(
            *map(expr, agg_exprs)
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._folded(warehouse.read(self.table))

    def stream_name(self, warehouse: Warehouse) -> str:
        """Return the source stream's checkpoint name, which changes on every :meth:`reset`."""
        return f"{self.name}_{warehouse.batch_log(self.name).latest().first_batch}"

    def reset(self, warehouse: Warehouse) -> None:
        """Discard all totals so the next stream reprocesses its inbox from the beginning."""
        with warehouse.rewrite_batch(self.table) as batch:
            batch.changes.update(first_batch=batch.number + 1, streams={})

    def add(
        self,
        warehouse: Warehouse,
        totals_df: DataFrame,
        stream_name: str,
        stream_id: str,
        batch_id: int,
    ) -> None:
        """Append a micro-batch's totals idempotently, skipping batches already committed.

        Raises :class:`StreamMismatchError` if the named stream has lost its checkpoint.
        """
        if (
            warehouse.batch_log(self.name).latest().rewrites
            or (batch_id + 1) % COMPACTION_INTERVAL == 0
        ):
            self.fold(warehouse)
        with warehouse.load_batch(self.name) as append:
            stored_stream_id, last_batch_id = append.before.streams.get(
                stream_name, (stream_id, -1)
            )
            if stored_stream_id != stream_id:
                raise StreamMismatchError(
                    f"{stream_name} has lost its checkpoint; rebuild {self.name}"
                )
            if batch_id > last_batch_id:
                append(self.table, totals_df)
                append.changes["streams"] = {
                    **append.before.streams,
                    stream_name: (stream_id, batch_id),
                }

    def fold(self, warehouse: Warehouse) -> None:
        """Compact partitions with many batches or at least half their rows outside the largest one.

        A large, old partition with only a few late postings is not rewritten.
        """
        day_column = self.table.day_column
        with warehouse.rewrite_batch(self.table) as batch:
            partials_df = warehouse.read_with_origin(self.table)
            needs_compaction = expr(
                f"count(*) >= {COMPACTION_INTERVAL} OR sum(count) >= 2 * max(count) AS due"
            )
            partitions_df = (
                partials_df.groupBy(day_column, BATCH_COLUMN)
                .count()
                .groupBy(day_column)
                .agg(needs_compaction)
            )
            if days := collect_distinct_dates(partitions_df.filter("due"), day_column):
                batch.replace(
                    self.table,
                    self._folded(partials_df.filter(is_in_dates(day_column, days))),
                    days,
                )
