"""Keyed aggregates: sums, maxima, exact percentiles, roll-ups, top-N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize
from streamkit.operators.windows import tumble


def keyed_sum(df: DataFrame, keys: Sequence[str], value: Column | None = None,
              name: str = "total") -> DataFrame:
    """Sum of ``value`` per key (count of rows when ``value`` is omitted).

    The sum of whole numbers is a whole number, that of fractions a fraction.
    """
    total = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(*keys).agg(total.alias(name))


def keyed_max(df: DataFrame, keys: Sequence[str], value: str, numeric: bool = False,
              name: str | None = None) -> DataFrame:
    """Max of ``value`` per key in the column's own order.

    For text that order is binary, so ``"9"`` beats ``"35"``; pass
    ``numeric=True`` to compare as doubles instead.  On a stream, write it
    in ``update`` mode to an upsert sink.
    """
    v = F.col(value).try_cast("double") if numeric else F.col(value)
    return df.groupBy(*keys).agg(F.max(v).alias(name or value))


def nearest_rank_percentiles(df: DataFrame, key: str, value: str,
                             percents: dict[str, int], partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``.

    With the n values sorted, the p-th percentile is the one at position
    ceil(p * n / 100).  Rows are first counted per (key, value), combined
    before the shuffle.  A distributed order statistic then keeps every task
    bounded, whatever the skew:

    1. range-partition the counts by (key, value), so a key with many
       values is spread over several partitions in sorted ranges, and write
       them once (the partition of each row must not change between passes);
    2. total each (key, partition): a table of at most keys + partitions
       rows, whose running sums give every partition's starting rank;
    3. rank values inside each (key, partition) only.

    Each percentile is the first value whose running count reaches its
    position.  Output: ``key``, ``readings`` (n) and one column per entry of
    ``percents``.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(parts, key, value)
                         .withColumn("_pid", F.spark_partition_id()))
    per_part = ranged.groupBy(key, "_pid").agg(F.sum("_n").alias("_pn"))
    order = Window.partitionBy(key).orderBy("_pid")
    starts = per_part.select(
        key, "_pid",
        F.coalesce(F.sum("_pn").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_pn").over(Window.partitionBy(key)).alias("_total"))
    ranked = ranged.join(sized_broadcast(starts), [key, "_pid"])
    upto = (Window.partitionBy(key, "_pid").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = ranked.select(key, value, "_total",
                        (F.col("_before") + F.sum("_n").over(upto)).alias("_cum"))
    picks = [F.min(F.when(F.col("_cum") >= F.floor((F.col("_total") * p + 99) / 100),
                          F.col(value))).alias(name)
             for name, p in percents.items()]
    return cum.groupBy(key).agg(F.max("_total").alias("readings"), *picks)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in ``rank``.

    Spark plans ``row_number() <= n`` with a group limit before the shuffle,
    so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    ``orderBy().limit()`` keeps a top-n per task and merges them, so no task
    ever sorts the whole input; the numbering then runs over n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def window_top_n(df: DataFrame, time: str, item: str, value: str, size: str, n: int,
                 rank: str = "rn") -> DataFrame:
    """Sum ``value`` per item and tumbling window, keep the first ``n`` items per window.

    Items are numbered by sum descending, null sums last, ties by item
    ascending.  For a stream use
    :func:`streamkit.streaming.jobs.run_window_top_n`, which ranks each
    window as it closes.
    """
    per = tumble(df, time, [item], [F.sum(value).cast("bigint").alias("cnt")], size)
    ranked = top_n_per_group(per, ["window_start", "window_end"],
                             [F.desc_nulls_last("cnt"), F.asc(item)], n, rank)
    return ranked.withColumn(rank, F.col(rank).cast("int"))
