"""Shards of near-equal size by sampled splitters.

1. Rows are keyed by a hash of their group (by default the text), so equal
   texts lie side by side.  A sample in which a row's chance grows with its
   size gives the quantiles of the keys: ranges of about equal bytes.
2. Exact counts find the overfull ranges, which are sliced by group, and the
   groups that are too large for one task, such as a text copied a million
   times, which are cut by row.
3. Running totals, over the range table and then inside each range, place
   every row on one line from 0 to the corpus size.  Equal stretches of that
   line are the shards, so sizes differ by less than two rows' sizes.

Each window holds a bounded number of rows, ranges grow in number with the
corpus, and what is broadcast has at most a few entries per ``RANGE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 500_000
SAMPLE_PER_RANGE = 50
ROW_BYTES = 16


def row_size(text: str) -> Column:
    """UTF-8 bytes of a text (null: none) plus a fixed cost per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Ascending keys that cut ``(key, id, size)`` into ``ranges`` of about equal size.

    A row enters the sample if its hash falls below its share of the total
    size, so a retried task draws the same rows.
    """
    if ranges < 2:
        return []
    draw = F.pmod(F.xxhash64("id", "key", F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    wanted = ranges * SAMPLE_PER_RANGE
    sample = rows.where(draw * total < F.col("size") * wanted)
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)],
                                          10 * ranges)).first()[0]
    return sorted(set(cuts or []))


def range_of(key: Column, cuts: list[int]) -> Column:
    """How many of ``cuts`` are at most ``key``, by binary search inside the expression."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = F.lit(cuts)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get(table, at + step - 1) <= key, F.lit(False)), at + step)
        .otherwise(at))


def assign_shards(df: DataFrame, shards: int, size: Column, group: Column,
                  row_id: str = "doc_id", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in each shard).

    ``size`` is a row's non-negative size, ``group`` what should lie
    together.  Rows of a group share a shard unless its end falls among them
    or the group is overfull.  The total size of each shard is the corpus
    size over ``shards``, give or take the sizes of the rows at its ends.
    Null groups and ids are values like any other; rows equal in group and
    id follow in any order.  The input is read several times; if it is costly,
    pass it written once.  Existing columns
    ``shard`` and ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    key = F.xxhash64(group)
    slim = df.select(key.alias("key"), F.col(row_id).alias("id"), size.alias("size"))
    count, total = slim.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cuts = splitters(slim, max(1, -(-count // range_rows), min(shards, count // 1000)), total)

    hot = (slim.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > range_rows)
           .select("_key", F.ceil(F.col("_n") / range_rows).alias("_cuts")))
    full = (slim.groupBy(range_of(F.col("key"), cuts).alias("_range"))
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 2 * range_rows)
            .select("_range", F.ceil(F.col("_n") / range_rows).alias("_slices")))
    rows = (df.select(F.struct("*").alias("row"), key.alias("_key"), size.alias("_size"), F.col(row_id).alias("_id"))
            .withColumn("_range", range_of(F.col("_key"), cuts))
            .join(F.broadcast(full), "_range", "left").join(F.broadcast(hot), "_key", "left")
            .withColumns({
                "_slice": F.pmod(F.xxhash64("_key", F.lit(3)), F.coalesce("_slices", F.lit(1))),
                "_cut": F.pmod(F.xxhash64("_id", F.lit(5)), F.coalesce("_cuts", F.lit(1)))}))

    place = ["_range", "_slice", "_cut"]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    table = rows.groupBy(*place).agg(F.sum("_size").alias("_bytes"))
    starts = table.select(*place, (F.sum("_bytes").over(
        Window.orderBy(*place).rowsBetween(*so_far)) - F.col("_bytes")).alias("_start"))
    order = ["_key", "_id", "_size"]
    inside = Window.partitionBy(*place).orderBy(*order)
    middle = F.col("_start") + F.sum("_size").over(inside.rowsBetween(*so_far)) - F.col("_size") / 2
    dealt = (rows.join(F.broadcast(starts), place)
             .withColumn("_middle", middle)
             .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                 F.col("_middle") * shards / F.lit(float(max(total, 1)))).cast("int"))))
    own = Window.partitionBy(*place, "shard").orderBy("_middle", *order)
    dealt = dealt.withColumn("_row", F.row_number().over(own))
    first = (dealt.groupBy(*place, "shard").agg(F.count(F.lit(1)).alias("_n"))
             .select(*place, "shard", (F.sum("_n").over(
                 Window.partitionBy("shard").orderBy(*place).rowsBetween(*so_far))
                 - F.col("_n")).alias("_first")))
    return dealt.join(F.broadcast(first), [*place, "shard"]).select(
        "row.*", "shard", (F.col("_first") + F.col("_row") - 1).cast("bigint").alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int, text: str = "text",
                 row_id: str = "doc_id") -> None:
    """Write whole rows as Parquet, one folder ``shard=N`` per shard, in slot order."""
    dealt = assign_shards(df, shards, row_size(text), F.col(text), row_id)
    (dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
