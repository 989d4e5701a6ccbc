"""How a stream with a watermark treats late rows, computed over a whole table.

A stream reads rows in arrival order, a micro-batch per trigger interval.
After each batch the watermark becomes (largest event time seen so far) -
delay; during a batch, a row whose window has already ended at or before
the watermark in force is dropped, and a window is emitted once the
watermark passes its end.  These functions replay that rule over a table
so that a team can see, before going live, which windows would emit when
and which rows a given delay would lose.

The per-batch watermark table has one row per trigger interval of the
arrival span (bounded by time, not by data volume), so it is scanned in
one ordered pass and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast

# Most micro-batches a replay may broadcast (four years of one-minute triggers).
MAX_BATCHES = 2_000_000
# Event-time bucket used to look up emission batches with an equi-join.
LOOKUP_BUCKET_US = 3600 * 1_000_000


def batch_of(arrival: str, trigger_seconds: int) -> Column:
    """Start of the trigger interval (epoch microseconds) in which a row arrives."""
    step = trigger_seconds * 1_000_000
    arr = F.unix_micros(F.col(arrival))
    return arr - F.pmod(arr, F.lit(step))


def batch_watermarks(df: DataFrame, event_us: Column, arrival: str, trigger_seconds: int,
                     delay_seconds: int) -> DataFrame:
    """One row per micro-batch: ``_batch``, ``wm_before_us``, ``wm_after_us``, ``_first_us``.

    Watermarks are epoch microseconds before and after the batch (null
    before any row); ``_first_us`` is the least event time of the whole
    input, repeated on each row.
    """
    per = (df.groupBy(batch_of(arrival, trigger_seconds).alias("_batch"))
           .agg(F.max(event_us).alias("_max"), F.min(event_us).alias("_min")))
    order = Window.orderBy("_batch")
    delay = delay_seconds * 1_000_000
    return per.select(
        "_batch",
        (F.max("_max").over(order.rowsBetween(Window.unboundedPreceding, -1)) - delay)
        .alias("wm_before_us"),
        (F.max("_max").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - delay).alias("wm_after_us"),
        F.min("_min").over(order.rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing)).alias("_first_us"))


def with_batch_watermark(df: DataFrame, marks: DataFrame, arrival: str,
                         trigger_seconds: int) -> DataFrame:
    """Add ``_batch`` and ``wm_before_us`` (the watermark in force) to each row."""
    rows = df.withColumn("_batch", batch_of(arrival, trigger_seconds))
    return rows.join(sized_broadcast(marks.select("_batch", "wm_before_us"), MAX_BATCHES),
                     "_batch", "left")


def with_emission_batch(windows: DataFrame, marks: DataFrame, end_us: Column) -> DataFrame:
    """Add ``emitted_batch_us``: the batch after which the watermark first reaches the end.

    Null when it never does (the window is still open when input ends).
    Watermarks never decrease, so batch b emits exactly the ends in
    (watermark after b-1, watermark after b].  Those intervals are split
    into hour buckets and equi-joined on the bucket of the end, with the
    range test as a filter, instead of comparing every window with every
    batch.
    """
    order = Window.orderBy("_batch")
    iv = marks.select(
        "_batch",
        F.coalesce(F.lag("wm_after_us").over(order), F.col("_first_us") - 1).alias("_lo"),
        F.col("wm_after_us").alias("_hi"))
    iv = iv.where(F.col("_hi") > F.col("_lo"))
    b = F.lit(LOOKUP_BUCKET_US)
    iv = iv.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("_lo") / b), F.floor(F.col("_hi") / b))))
    w = windows.withColumn("_end_us", end_us).withColumn(
        "_bucket", F.floor(F.col("_end_us") / b))
    cond = ((w["_bucket"] == iv["_bucket"]) & (w["_end_us"] > iv["_lo"])
            & (w["_end_us"] <= iv["_hi"]))
    hit = sized_broadcast(iv.select("_bucket", "_lo", "_hi",
                                    F.col("_batch").alias("emitted_batch_us")), MAX_BATCHES)
    joined = w.join(hit.alias("_iv"), cond, "left")
    return joined.select(*windows.columns, "emitted_batch_us")
