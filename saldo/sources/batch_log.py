"""Commit log for load batches, with optimistic concurrency control.

A batch claims a unique ID and tags its rows with it. It commits by publishing the next commit
marker, which only one batch can do. If two loads overlap, one fails, and rows from a failed or
crashed load are never visible to readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import Column, SparkSession

from saldo.sources import paths


class ConcurrentLoadError(RuntimeError):
    """Another job modified the tables first. Nothing was committed, and the load can be retried."""


@dataclass(frozen=True)
class CommitMarker:
    """Snapshot of the committed state, used by readers and the next load.

    Rows are visible if their batch ID is between ``first_batch`` and ``last_batch`` inclusive and
    not in ``abandoned``. ``streams`` maps each stream name to its ID and last batch. ``rewrites``
    maps each table being rewritten to the directory of its new rows and the dates they cover.
    """

    sequence: int = 0
    first_batch: int = 1
    last_batch: int = 0
    abandoned: list[int] = field(default_factory=list)
    last_log_id: int = 0
    streams: dict[str, tuple[str, int]] = field(default_factory=dict)
    rewrites: dict[str, tuple[str, list[str]]] = field(default_factory=dict)

    def counts(self, batch_id: Column) -> Column:
        return batch_id.between(self.first_batch, self.last_batch) & ~batch_id.isin(
            self.abandoned
        )


class BatchLog:
    """File-based log of batch ID claims and commit markers.

    Only the latest marker is read, and it is located without a directory listing.
    ``last_foreign`` is the sequence number of the latest marker published by another writer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._seen, self.last_foreign = CommitMarker(), 0

    def latest(self) -> CommitMarker:
        def is_missing(sequence: int) -> bool:
            return not paths.exists(self.spark, f"{self.folder}/finished/{sequence}")

        marker, step = self._seen, 1
        while not is_missing(marker.sequence + step):
            step *= 2
        if step > 1:
            lower_bound = marker.sequence + step // 2
            latest_seq = (
                bisect_left(
                    range(marker.sequence + step), True, lower_bound, key=is_missing
                )
                - 1
            )
            text = paths.read_published(
                self.spark, f"{self.folder}/finished/{latest_seq}"
            )
            marker = self._seen = CommitMarker(**json.loads(text))
            self.last_foreign = latest_seq
        return marker

    def claim(self, previous: CommitMarker) -> int:
        """Reserve and return the lowest available batch ID after ``previous``."""
        batch_ids = count(previous.last_batch + 1)
        return next(
            n
            for n in batch_ids
            if paths.publish(self.spark, f"{self.folder}/claims/{n}")
        )

    def is_claimed(self, batch_id: int) -> bool:
        return paths.exists(self.spark, f"{self.folder}/claims/{batch_id}")

    def publish(self, previous: CommitMarker, **changes) -> None:
        """Commit ``changes`` on top of ``previous``; raise if another writer committed first."""
        marker = replace(previous, sequence=previous.sequence + 1, **changes)
        path = f"{self.folder}/finished/{marker.sequence}"
        if not paths.publish(self.spark, path, json.dumps(asdict(marker))):
            raise ConcurrentLoadError("another load finished while this one ran")
        self._seen = marker
