"""Jobs that show how watermarks treat late rows: window emission and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.lateness import batch_watermarks, with_batch_watermark, with_emission_batch
from streamkit.sources.tables import read_table

TRIGGER_SECONDS = 60


def late_aware_window_emission(spark: SparkSession, tables_dir: str, delay_seconds: int = 60,
                               size_seconds: int = 600,
                               trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Per user and 10-minute window: what a 1-minute-delay stream emits, and when.

    Purchases are replayed in arrival order with a one-minute trigger.
    Columns: ``username``, ``window_start``, ``window_end``,
    ``total_price`` (over rows the stream keeps), ``counted_rows``,
    ``late_rows`` (dropped because their window had closed before they
    arrived), ``emitted_at`` (end of the micro-batch after which the
    window is emitted; null while still open at the end of input) and
    ``batch_total_price`` (the total a batch job over all rows reports, for
    comparison).
    """
    p = read_table(spark, tables_dir, "purchase_events").where(F.col("event_time").isNotNull())
    ev = F.unix_micros("event_time")
    marks = batch_watermarks(p, ev, "arrival_time", trigger_seconds, delay_seconds).cache()
    size = size_seconds * 1_000_000
    rows = with_batch_watermark(p, marks, "arrival_time", trigger_seconds)
    rows = rows.withColumn("_ws", ev - F.pmod(ev, F.lit(size)))
    late = F.coalesce(F.col("_ws") + size <= F.col("wm_before_us"), F.lit(False))
    windows = rows.groupBy("username", "_ws").agg(
        F.sum(F.when(~late, F.col("price"))).cast("bigint").alias("total_price"),
        F.count(F.when(~late, 1)).alias("counted_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.sum("price").cast("bigint").alias("batch_total_price"))
    emitted = with_emission_batch(windows, marks, F.col("_ws") + size)
    trigger_us = trigger_seconds * 1_000_000
    return emitted.select(
        "username", F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + size).alias("window_end"),
        "total_price", "counted_rows", "late_rows",
        F.timestamp_micros(F.col("emitted_batch_us") + trigger_us).alias("emitted_at"),
        "batch_total_price")


def late_rows_quarantine(spark: SparkSession, tables_dir: str, delay_seconds: int = 600,
                         trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Readings that arrive behind the event-time watermark, diverted with their lateness.

    Readings are replayed in arrival order with a one-minute trigger and a
    10-minute delay on ``action_time``.  A reading whose event time is at or
    behind the watermark in force when it arrives would be dropped by a
    windowed stream; here it goes to this side table instead, with
    ``watermark`` and ``behind_seconds``.
    """
    r = read_table(spark, tables_dir, "speed_readings")
    ev = F.col("action_time") * 1_000_000
    marks = batch_watermarks(r, ev, "arrival_time", trigger_seconds, delay_seconds)
    rows = with_batch_watermark(r, marks, "arrival_time", trigger_seconds)
    late = rows.where(ev <= F.col("wm_before_us"))
    return late.select(
        *r.columns, F.timestamp_micros("wm_before_us").alias("watermark"),
        ((F.col("wm_before_us") - ev) / F.lit(1e6)).alias("behind_seconds"))
