"""When a stream closes its windows, and what it has counted by then, worked out over a table.

A stream that reads rows in arrival order publishes a window as soon as some
row's event time lies ``delay`` past the window's end.  That moment is the least
arrival time among all rows at or beyond that point, so one minimum per window
length and a running minimum from the last window back give every closing
time; no batch has to be replayed, and batch sizes play no part.

The table of closing times has one row per window, over all keys.  It grows with the time
that the rows span, not with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.aggregates import top_n_per_group
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.totals import with_least_so_far
from streamkit.operators.windows import _interval_seconds, cumulate_totals
from streamkit.session import stored


def _floor_us(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def closing_times(rows: DataFrame, ends: DataFrame, time: str, arrival: str, step: str, delay: str) -> DataFrame:
    """For each window end in ``ends`` (``end_us``, multiples of ``step``) its ``emitted_at``.

    That is the earliest ``arrival`` of a row whose ``time`` is at least
    ``delay`` past the end.  Ends that no row closes are left out.
    """
    step_us = _interval_seconds(step) * 1_000_000
    passed = _floor_us(F.unix_micros(time) - _interval_seconds(delay) * 1_000_000, step_us)
    reached = rows.where(F.col(time).isNotNull()).groupBy(passed.alias("end_us")).agg(F.min(arrival).alias("first"))
    points = reached.unionByName(ends.select("end_us", F.lit(None).cast("timestamp").alias("first"))).groupBy(
        "end_us").agg(F.min("first").alias("first"))
    return with_least_so_far(points, F.desc("end_us"), "first", "emitted_at").select("end_us", "emitted_at").where(
        "emitted_at IS NOT NULL")


def published_top_n(rows: DataFrame, time: str, arrival: str, item: str, value: str, size: str, delay: str,
                    n: int) -> DataFrame:
    """The first ``n`` items of each tumbling window as a stream publishes them when it closes.

    Rows that arrive after their window's ``emitted_at`` are missing; those that
    arrive at that very instant count.  Items rank by the sum of ``value``, null sums last, ties
    by item.  Rows without an item close windows but have no rank.
    """
    size_us = _interval_seconds(size) * 1_000_000
    rows = rows.select(time, arrival, item, value).withColumn(
        "end_us", _floor_us(F.unix_micros(time), size_us) + size_us)
    closed = closing_times(rows, rows.select("end_us").distinct(), time, arrival, size, delay)
    sums = (rows.where(F.col(item).isNotNull()).join(sized_broadcast(closed), "end_us")
            .where(F.col(arrival) <= F.col("emitted_at"))
            .groupBy("end_us", "emitted_at", item).agg(F.sum(value).cast("bigint").alias("cnt")))
    ranked = top_n_per_group(sums, ["end_us"], [F.desc_nulls_last("cnt"), F.asc(item)], n, "rn")
    return ranked.select(item, "cnt", F.col("rn").cast("int").alias("rn"),
                         F.timestamp_micros(F.col("end_us") - size_us).alias("window_start"),
                         F.timestamp_micros("end_us").alias("window_end"), "emitted_at")


def published_totals(rows: DataFrame, time: str, arrival: str, keys: list[str], counts: dict[str, Column],
                     sums: dict[str, Column], step: str, size: str, delay: str) -> DataFrame:
    """Cumulative totals per key as a stream publishes them when each step of a period closes.

    A row first counts in the first window of its period that ends after it
    and closes no earlier than the row arrives, then in all later ones.
    Closing times never fall from one window to the next, so that window is
    found in the period's list of them, and the totals up to it are those
    of a table in which the row had happened there.
    """
    step_us, size_us = (_interval_seconds(t) * 1_000_000 for t in (step, size))
    rows = rows.where(F.col(time).isNotNull())
    period = _floor_us(F.unix_micros(time), size_us)
    ends = rows.select(period.alias("p")).distinct().select(
        F.explode(F.sequence(F.col("p") + step_us, F.col("p") + size_us, F.lit(step_us))).alias("end_us"))
    closed = stored(closing_times(rows, ends, time, arrival, step, delay), "closing-times")
    lists = closed.groupBy(_floor_us(F.col("end_us") - 1, size_us).alias("_period")).agg(
        F.sort_array(F.collect_list(F.struct("end_us", "emitted_at"))).alias("_closed"))
    counting = F.filter("_closed", lambda w: (w["end_us"] > F.unix_micros(time)) & (w["emitted_at"] >= F.col(arrival)))
    counted = (rows.withColumn("_period", period).join(sized_broadcast(lists), "_period")
               .withColumn("_first", F.timestamp_micros(F.get(counting, F.lit(0))["end_us"] - step_us)))
    totals = cumulate_totals(counted, "_first", keys, counts, sums, step, size)
    return totals.withColumn("end_us", F.unix_micros("window_end")).join(
        sized_broadcast(closed), "end_us").drop("end_us")
