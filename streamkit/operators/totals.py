"""Running totals, running minima and exact ranks over a whole table.

A window without keys would sort all rows in one task.  Here the rows are
dealt to partitions by range of the order and written once; the partitions'
totals, one small row each, go to all later partitions and add up to their
starts, and windows run inside the partitions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.session import stored


def _dealt(df: DataFrame, order: Sequence[str | Column], parts: int) -> DataFrame:
    """The rows in ``parts`` ranges of ``order``, written once, with their range's number as ``part``."""
    return stored(df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranges")


def _with_starts(ranged: DataFrame, parts: int, fold: Callable[[str], Column], values: dict[str, str]) -> DataFrame:
    """Add, for each entry of ``values``, its column folded over all earlier parts; null in the first."""
    totals = ranged.groupBy("part").agg(*[fold(v).alias(v) for v in values.values()])
    later = F.explode(F.sequence(F.col("part") + 1, F.lit(parts)))
    starts = totals.select(later.alias("part"), *values.values()).groupBy("part").agg(
        *[fold(v).alias(name) for name, v in values.items()])
    return ranged.join(F.broadcast(starts), "part", "left")


def with_totals_before(df: DataFrame, order: Sequence[str | Column], sums: dict[str, Column],
                       partitions: int | None = None) -> DataFrame:
    """Add, for each entry of ``sums``, its total over all rows before this one in ``order``.

    The first row has 0, nulls add nothing, and ``F.lit(1)`` numbers the rows
    from 0.  Nulls in ``order`` come first, and rows equal in it follow each
    other in any order.  ``order`` should tell most rows apart: equal rows
    share a partition.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys, values = [f"o{i}" for i in range(len(order))], [f"s{i}" for i in range(len(sums))]
    keyed = df.select(F.struct("*").alias("row"),
                      *[(F.col(o) if isinstance(o, str) else o).alias(k) for k, o in zip(keys, order)],
                      *[F.coalesce(c, F.lit(0)).alias(v) for v, c in zip(values, sums.values())])
    ranged = _with_starts(_dealt(keyed, keys, parts), parts, F.sum, {f"start_{v}": v for v in values})
    inside = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.select(
        "row.*", *[(F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.coalesce(f"start_{v}", F.lit(0))).alias(name)
                   for v, name in zip(values, sums)])


def with_least_so_far(df: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the least ``value`` of this row and all before it in ``order``; nulls are passed over."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _with_starts(_dealt(df, [order], parts), parts, F.min, {"_start": value})
    inside = Window.partitionBy("part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.withColumn(name, F.least(F.min(value).over(inside), "_start")).drop("part", "_start")


def with_rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of ``df`` have a strictly smaller ``value``.

    Equal values are counted once each before they are ranked, so ties cost
    nothing however many there are.  Null is a value, the smallest.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = with_totals_before(counts, ["_value"], {name: F.col("_rows")}).drop("_rows")
    return df.join(sized_broadcast(ranks), F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
