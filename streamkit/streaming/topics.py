"""Runners that carry live topics into tables and other topics.

The step that stores rows is a function ``(rows, batch_id)`` given by the
caller.  A micro-batch that was interrupted is replayed with the same rows
and the same ``batch_id``, so the step must store a replay only once:
:func:`streamkit.sources.jdbc.insert_new_jdbc` does for a database, whose
generated ids then stay unique, and :func:`batch_folders` for files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.operators.speed import truncate_to_int
from streamkit.operators.topics import (
    message_alerts,
    repeat_violation_rows,
    routed_messages,
    speed_violation_rows,
)
from streamkit.streaming.jobs import (
    RefreshingDimension,
    _start,
    repeat_violations_stream,
    write_once,
)

Store = Callable[[DataFrame, int], None]


def batch_folders(table: str) -> Store:
    """Store each micro-batch in its own folder below ``table``, once."""
    return lambda rows, batch_id: write_once(rows, f"{table}/batch_id={batch_id}")


def _each_batch(rows: DataFrame, each: Store, checkpoint: str, trigger: str | None,
                available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now)


def run_speeding_alerts(messages: DataFrame, load_limits: Callable[[], DataFrame], store: Store,
                        checkpoint: str, refresh_seconds: float = 10.0,
                        trigger: str | None = None, available_now: bool = False
                        ) -> StreamingQuery:
    """Append an alert for each message over 110 % of the limit in force at its arrival.

    The limits are loaded again once they are ``refresh_seconds`` old.
    """
    limits = RefreshingDimension(load_limits, refresh_seconds, reduce=lambda versions: versions)
    return _each_batch(messages, lambda batch, n: store(message_alerts(batch, limits.current()), n),
                       checkpoint, trigger, available_now)


def run_repeat_violations(lines: DataFrame, store: Store, checkpoint: str,
                          trigger: str | None = None, available_now: bool = False
                          ) -> StreamingQuery:
    """Append violation lines whose plate repeats within 5 seconds to the violation table."""
    rows = repeat_violation_rows(repeat_violations_stream(lines, require_64_bit=True))
    return _each_batch(rows, store, checkpoint, trigger, available_now)


def run_speed_violations(messages: DataFrame, store: Store, checkpoint: str,
                         trigger: str | None = None, available_now: bool = False
                         ) -> StreamingQuery:
    """Append messages whose speed text exceeds 60 to the violation table.

    :func:`streamkit.sources.streams.read_kafka` starts a first run at the
    latest offsets, as this feed should.
    """
    return _each_batch(speed_violation_rows(messages), store, checkpoint, trigger, available_now)


def run_topic_router(messages: DataFrame, publish: Store, monitor_table: Store, unreadable: Store,
                     checkpoint: str, trigger: str | None = None, available_now: bool = False
                     ) -> StreamingQuery:
    """Split a mixed topic into readings and violations and publish both as text.

    ``publish`` gets one ``value`` column with the readings and violations
    as they came; ``monitor_table`` the readings above 60, with the speed
    truncated to a whole number; ``unreadable`` the other messages with
    offset and reason.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        routed = routed_messages(batch).persist()
        readings, lines = (routed.where(F.col("route") == r) for r in ("reading", "violation"))
        publish(readings.select("value").unionAll(lines.select("value")), batch_id)
        monitor_table(readings.where("fast").select(
            "msg_offset", "monitor_id", "road_id", truncate_to_int("speed").alias("speed_limit"),
            "area_id"), batch_id)
        unreadable(routed.where(F.col("route") == "unreadable")
                   .select("msg_offset", "value", "reason"), batch_id)
        routed.unpersist()

    return _each_batch(messages, each, checkpoint, trigger, available_now)
