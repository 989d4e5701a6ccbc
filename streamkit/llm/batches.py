"""Texts in small steps, so that a Python worker stays small beside its executor."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

STEP_ROWS = 500


def in_steps(batches: Iterator[pa.RecordBatch], *caches: dict) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches``, at most ``STEP_ROWS`` at a time.

    A worker serves many tasks in turn.  At the end of each, ``caches`` are
    emptied and unused memory goes back to the machine, so that what one
    job's texts took does not stay beside the next job's.
    """
    try:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                yield batch.slice(start, STEP_ROWS)
    finally:
        batch = None
        for cache in caches:
            cache.clear()
        release_memory()


def release_memory() -> None:
    """Give memory that was freed, but is still held for later use, back to the machine."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
