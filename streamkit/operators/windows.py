"""Time-window aggregation: tumbling, sliding (hop) and cumulative windows.

Windows are epoch-aligned and half-open, ``[start, end)``.  Every function
works on a batch table and on a stream; on a stream, call
:func:`with_event_time` first so that the watermark closes windows and
bounds the state kept for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.time import REPORT_FORMAT, utc_text

Keys = Sequence[str | Column]


def _interval_seconds(text: str) -> int:
    """Seconds in a duration such as ``"10 minutes"`` or ``"1 hour"``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * factor


def with_event_time(df: DataFrame, time: str | Column, delay: str | None = None,
                    unit: str | None = None, name: str = "event_time") -> DataFrame:
    """Add the event-time column ``name`` and bound disorder by ``delay``.

    ``unit`` says how ``time`` is written: ``"s"`` for epoch seconds,
    ``"ms"`` for epoch milliseconds, ``None`` for a timestamp already.  On a
    stream the watermark trails the largest time seen by ``delay``; a
    window is final once the watermark passes its end, and rows for windows
    already final are dropped.  On a table the watermark has no effect.
    """
    c = F.col(time) if isinstance(time, str) else time
    if unit == "s":
        c = F.timestamp_seconds(c)
    elif unit == "ms":
        c = F.timestamp_millis(c)
    elif unit is None:
        c = c.cast("timestamp")
    else:
        raise ValueError(f"unknown time unit {unit!r}")
    df = df.withColumn(name, c)
    if delay is not None:
        df = df.withWatermark(name, delay)
    return df


def _flatten_window(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def tumble(df: DataFrame, time: str, keys: Keys, aggs: Sequence[Column],
           size: str) -> DataFrame:
    """Aggregate per key and tumbling window of ``size``.

    Result columns: ``window_start``, ``window_end``, the keys, the aggregates.
    Spark aggregates partially before the shuffle, so a hot key costs one
    partial row per task, not one row per reading.
    """
    grouped = df.groupBy(F.window(time, size).alias("window"), *keys).agg(*aggs)
    return _flatten_window(grouped)


def hop(df: DataFrame, time: str, keys: Keys, aggs: Sequence[Column],
        size: str, slide: str) -> DataFrame:
    """Aggregate per key and sliding window: ``size`` long, one every ``slide``.

    Each row falls in ``size / slide`` windows.
    """
    grouped = df.groupBy(F.window(time, size, slide).alias("window"), *keys).agg(*aggs)
    return _flatten_window(grouped)


def cumulate(df: DataFrame, time: str, keys: Keys, aggs: Sequence[Column],
             step: str, size: str) -> DataFrame:
    """Cumulative windows: from each period start, ends growing by ``step``.

    A period is ``size`` long and epoch-aligned (a UTC day for ``1 day``).
    Every row counts in the window ending at each step end after it, up to
    the period end, so ``window_start`` is the period start and
    ``window_end`` runs over the step ends.  This is expressed as a sliding
    window of the full size whose ends are the step ends, keeping only
    windows that end within the row's own period; such windows are final
    as soon as the watermark passes their end, so a stream emits them hour
    by hour.  For decomposable measures on a table prefer
    :func:`cumulate_totals`, which fans out pre-aggregated steps instead of
    rows.
    """
    size_s, step_s = _interval_seconds(size), _interval_seconds(step)
    if size_s % step_s:
        raise ValueError("size must be a multiple of step")
    t = F.col(time)
    us = F.unix_micros(t)
    period_us = size_s * 1_000_000
    period_start = F.timestamp_micros(us - F.pmod(us, F.lit(period_us)))
    win = F.window(t, size, step)
    fanned = (df.withColumn("window", win)
              .where(F.col("window.end") <= period_start + F.expr(f"INTERVAL {size_s} SECONDS")))
    grouped = fanned.groupBy("window", *keys).agg(*aggs)
    end_us = F.unix_micros(F.col("window.end")) - 1
    return grouped.select(
        F.timestamp_micros(end_us - F.pmod(end_us, F.lit(period_us))).alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c != "window"])


def cumulate_totals(df: DataFrame, time: str, keys: Sequence[str],
                    counts: dict[str, Column], sums: dict[str, Column],
                    step: str, size: str) -> DataFrame:
    """Cumulative counts and sums on a table, pre-aggregated per step.

    Rows are first reduced to one partial row per key and step (map-side,
    before any shuffle); only those partials fan out to the later step
    ends of their period.  ``counts`` maps output names to the expression
    counted (``F.lit(1)`` counts rows); ``sums`` maps names to the
    expression summed.  A sum stays null while all its values are null.
    """
    size_s, step_s = _interval_seconds(size), _interval_seconds(step)
    if size_s % step_s:
        raise ValueError("size must be a multiple of step")
    sec = F.unix_seconds(F.col(time))
    parts = (df.where(F.col(time).isNotNull())
             .groupBy(*keys, (sec - F.pmod(sec, F.lit(step_s))).alias("_step"))
             .agg(*[F.count(e).alias(n) for n, e in counts.items()],
                  *[F.sum(e).alias(n) for n, e in sums.items()]))
    period = F.col("_step") - F.pmod(F.col("_step"), F.lit(size_s))
    fanned = parts.withColumn(
        "_end", F.explode(F.sequence(F.col("_step") + step_s, period + size_s, F.lit(step_s))))
    out = fanned.groupBy(*keys, "_end").agg(
        *[F.sum(n).alias(n) for n in counts], *[F.sum(n).alias(n) for n in sums])
    return out.select(
        *keys,
        F.timestamp_seconds(F.col("_end") - F.pmod(F.col("_end") - 1, F.lit(size_s)) - 1)
        .alias("window_start"),
        F.timestamp_seconds("_end").alias("window_end"),
        *[F.col(n).cast("bigint").alias(n) for n in counts],
        *[F.col(n) for n in sums])


def count_by_window(df: DataFrame, keys: Keys, size: str, slide: str | None = None,
                    time: str | None = None, name: str = "count") -> DataFrame:
    """Row counts per key and window of arrival (processing) time.

    ``time`` names the arrival column; without it each micro-batch is
    stamped with the time it runs, as a live feed would be.  Tumbling when
    ``slide`` is omitted, sliding otherwise.
    """
    if time is None:
        df, time = df.withColumn("_arrival", F.current_timestamp()), "_arrival"
    aggs = [F.count(F.lit(1)).alias(name)]
    return tumble(df, time, keys, aggs, size) if slide is None else hop(
        df, time, keys, aggs, size, slide)


def report_line(*cols: Column | str) -> Column:
    """Join values with single commas; timestamps as UTC ``yyyy-MM-dd HH:mm:ss``.

    Nulls are written as empty text, so every line has the same number of
    fields.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                else c.cast("string"), F.lit("")))
    return F.concat_ws(",", *parts)


def ts_text(c: str | Column) -> Column:
    return utc_text(c, REPORT_FORMAT)
