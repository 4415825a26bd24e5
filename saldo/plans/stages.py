"""Named pipeline stages that identify where a job failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails, aborting later stages. ``__cause__`` holds the original error."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a stage's duration and wrap any failure in :class:`StageFailed`."""
    start_time = time.monotonic()
    try:
        yield
    except StageFailed:
        raise
    except Exception as error:
        log.error("%s failed after %.1f s", name, time.monotonic() - start_time)
        raise StageFailed(name, error) from error
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
