"""Dimension handling: current limit per monitor, lookups, as-of joins, alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension that is broadcast to every task; bigger ones are joined
# by a shuffle (with adaptive skew splitting for hot keys).
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count runs on the (small, reduced) dimension before the join is
    planned, so the broadcast has a checked size; otherwise the join falls
    back to a shuffle join.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls lowest), then in ``columns``.

    A hash aggregate of one struct per key, combined partially before the
    shuffle, instead of sorting each key's rows.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o).alias(f"_o{i}") if isinstance(o, str) else o.alias(f"_o{i}")
                  for i, o in enumerate(order)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_cols, *[F.col(c) for c in columns]))
                                 .alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], latest_by: Sequence[str],
           columns: Sequence[str] | None = None, on_missing: str = "keep") -> DataFrame:
    """Attach one dimension row per event: the row greatest in ``latest_by``.

    Duplicate dimension rows never multiply events.  ``on_missing`` is
    ``"keep"`` (unknown keys get nulls), ``"drop"`` (inner join) or
    ``"fail"`` (stop the job on the first unknown key).
    """
    one = latest_per_key(dim, list(on), list(latest_by), columns)
    if on_missing == "drop":
        return df.join(sized_broadcast(one), list(on), "inner")
    marked = one.withColumn("_found", F.lit(True))
    out = df.join(sized_broadcast(marked), list(on), "left")
    if on_missing == "fail":
        out = out.where(F.coalesce(F.col("_found"),
                                   F.raise_error(F.lit("event without a dimension row"))))
    elif on_missing != "keep":
        raise ValueError(f"on_missing must be keep, drop or fail, not {on_missing!r}")
    return out.drop("_found")


def current_limits(limits: DataFrame) -> DataFrame:
    """The current row of each monitor: highest version, then latest
    ``updated_at``, then greatest ``speed_limit`` (nulls lowest).

    Monitor ids match exactly; a trailing space makes another monitor.
    """
    return latest_per_key(
        limits, ["monitor_id"], ["version", "updated_at", "speed_limit"],
        ["road_id", "speed_limit", "area_id", "version", "updated_at"])


def with_current_limit(readings: DataFrame, limits: DataFrame,
                       columns: Sequence[str] = ("speed_limit",)) -> DataFrame:
    """Left-join each reading with its monitor's current limit row.

    One output row per reading; never multiplied by dimension duplicates,
    because the dimension is reduced to one row per monitor first.
    """
    cur = current_limits(limits).select("monitor_id", *columns)
    return readings.join(sized_broadcast(cur), "monitor_id", "left")


def over_limit(speed: Column, limit: Column, factor: float = 1.1) -> Column:
    """``limit * factor < speed`` in doubles (50 * 1.1 is 55.00000000000001).

    Null when either side is null, so missing limits raise nothing.
    """
    return limit.cast("double") * F.lit(float(factor)) < speed.cast("double")


def validity_intervals(limits: DataFrame, key: str = "monitor_id",
                       since: str = "updated_at") -> DataFrame:
    """Turn versioned dimension rows into ``[valid_from, valid_to)`` intervals.

    Rows with the same key and ``since`` collapse to the one with the
    highest version, then the greatest limit.  ``valid_to`` is the next
    row's ``since``, or null for the last one.
    """
    one = latest_per_key(limits, [key, since], ["version", "speed_limit"],
                         ["speed_limit", "version"])
    w = Window.partitionBy(key).orderBy(since)
    return one.select(key, F.col(since).alias("valid_from"),
                      F.lead(since).over(w).alias("valid_to"), "speed_limit", "version")


def as_of_join(events: DataFrame, limits: DataFrame, at: Column,
               key: str = "monitor_id") -> DataFrame:
    """Attach the dimension version in effect at ``at`` to every event.

    The version in effect is the one with the greatest ``updated_at`` not
    after ``at``.  An equi-join on the key with a range condition on the
    interval: each event finds at most one interval, so rows are never
    multiplied, and events before the first version or for unknown keys
    get nulls.  The interval table is broadcast when its checked size
    allows; else Spark shuffles both sides by key and splits hot keys.
    """
    iv = validity_intervals(limits, key)
    ev = events.withColumn("_at", at)
    cond = ((ev[key] == iv[key]) & (iv["valid_from"] <= ev["_at"])
            & (iv["valid_to"].isNull() | (ev["_at"] < iv["valid_to"])))
    joined = ev.join(sized_broadcast(iv).alias("_iv"), cond, "left")
    return joined.select(*[ev[c] for c in events.columns],
                         F.col("_iv.speed_limit").alias("speed_limit"),
                         F.col("_iv.version").alias("version"))
