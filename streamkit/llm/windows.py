"""Word windows inside array columns, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_hashes(words: str, size: int, stride: int = 1) -> Column:
    """64-bit hashes of the runs of ``size`` words that start at every ``stride``-th word.

    ``words`` names an array column without nulls; a shorter array gives an empty one.
    """
    last = F.size(words) - size

    def run(at: Column) -> Column:
        return F.xxhash64(*[F.get(F.col(words), at + k) for k in range(size)])

    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(stride)), run))


def covered(spans: Column) -> Column:
    """How many places lie inside any of ``spans``, an ascending array of (``at``, ``len``)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum"))

    def extend(a: Column, x: Column) -> Column:
        end = x["at"] + x["len"]
        more = F.greatest(F.lit(0), end - F.greatest(a["end"], x["at"]))
        return F.struct(F.greatest(a["end"], end).alias("end"), (a["sum"] + more).alias("sum"))

    return F.aggregate(spans, start, extend, lambda a: a["sum"])
