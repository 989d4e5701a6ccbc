"""Removing repeated loads of the same record, on tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe(df: DataFrame, keys: Sequence[str], time: str | None = None,
           delay: str | None = None, identical_copies: bool = True) -> DataFrame:
    """Keep one row per key; which copy survives is open.

    On a table with ``identical_copies`` (rows equal in the keys are equal
    in every column) this is a hash aggregate on the whole row, combined
    partially before the shuffle; otherwise one row per key is kept by a
    sort-based aggregate.  On a stream pass the arrival ``time`` column and a
    ``delay``: state for a key is kept until the watermark on ``time``
    passes it, which still catches every copy when copies share their
    arrival time, and keeps the state bounded.
    """
    if df.isStreaming:
        if time is None or delay is None:
            raise ValueError("a stream needs a time column and a delay to bound its state")
        return df.withWatermark(time, delay).dropDuplicatesWithinWatermark(list(keys))
    return df.distinct() if identical_copies else df.dropDuplicates(list(keys))
