"""Stream-friendly joins: windowed equi-joins and tagged unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_start(time: str, size_seconds: int, offset_seconds: int = 0):
    """Start of the ``[k*size + offset, (k+1)*size + offset)`` window holding ``time``."""
    us = F.unix_micros(F.col(time))
    size, off = size_seconds * 1_000_000, offset_seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us - F.lit(off), F.lit(size)))


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                size_seconds: int = 10, offset_seconds: int = 5) -> DataFrame:
    """Inner join of rows with equal ``key`` in the same tumbling window.

    Each side gets its window start and the join is an equi-join on
    (key, window start): both sides shuffle on those two columns, so a hot
    key is split by window.  Every pair is emitted, duplicates included.
    The times themselves are compared as well: on streams whose two times
    carry watermarks, that range is what lets Spark drop the state of closed
    windows, since a computed window start has no watermark.
    """
    l_ = left.withColumn("window_start", tumbling_start(left_time, size_seconds, offset_seconds))
    r_ = right.withColumn("window_start", tumbling_start(right_time, size_seconds, offset_seconds))
    r_ = r_.withColumnRenamed(key, "_rkey").withColumnRenamed("window_start", "_rws")
    apart = F.expr(f"INTERVAL {size_seconds} SECONDS")
    joined = l_.join(r_, (l_[key] == r_["_rkey"]) & (l_["window_start"] == r_["_rws"])
                     & (r_[right_time] > l_[left_time] - apart)
                     & (r_[right_time] < l_[left_time] + apart))
    return joined.drop("_rkey", "_rws")


def tagged_union(inputs: dict[str, DataFrame], tag: str = "tag") -> DataFrame:
    """Merge differently typed inputs into one table, keeping origin and duplicates.

    Each row gets its input's name in ``tag``; columns missing from an input
    are null.  There is no order across inputs.
    """
    frames = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def route(df: DataFrame, conditions: dict, tag: str = "tag") -> dict[str, DataFrame]:
    """Split one table into named outputs, one filter per output.

    ``conditions`` maps an output name to a Column condition, or to a tag
    value.  To feed several sinks from one stream, call this inside
    ``foreachBatch`` on a persisted batch.
    """
    out = {}
    for name, cond in conditions.items():
        if isinstance(cond, str):
            cond = F.col(tag) == cond
        out[name] = df.where(cond)
    return out
