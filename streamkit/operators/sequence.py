"""Per-key scans in arrival or time order: previous row, running max, running list.

The jobs that keep per-key state on a stream (last time per plate, max per
sensor, list of high readings per sensor) become scans on a table.  A plain
``Window.partitionBy(key).orderBy(...)`` would sort all rows of one key in
one task, and a hot key (one plate or sensor may carry a third of all rows)
would then stall the job.  Each scan here therefore runs per key **and
bucket** of the order column (a slice of its time or offset range), and a
small per-bucket summary carries state across bucket edges:

1. scan inside each (key, bucket) with a window function;
2. summarise each (key, bucket) in one row (its last row, its max, its list);
3. scan the summaries per key in bucket order to get the state before
   each bucket (one row per key and bucket, so even a hot key has only as
   many rows as buckets);
4. join that state back on (key, bucket), which is how the window output
   is already partitioned, so the large side is not shuffled again.

``bucket`` must never decrease along the order within a key, for example
``floor(action_time / 3600)`` when ordering by ``action_time``.
:func:`balanced_buckets` derives one from the data: keys with few rows keep
a single bucket, and only keys over a row budget are cut, each into
buckets of about that many rows.  Pass a bucket as
the name of an existing column to chain scans: the column stays in the
output and the next scan reuses the partitioning by (key, bucket) instead
of shuffling the rows again.

Each scan reads its input twice (rows and per-bucket summary).  When the
input itself ends in a shuffle, such as a de-duplication, call
:func:`materialize` on it first so that the shuffle runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.session import shared_dir

_B = "_bucket"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and let later passes read the result.

    The rows are written to the shared checkpoint folder
    (``spark.checkpoint.dir``, which must be set) and the lineage is cut, so
    a lost executor does not replay it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def balanced_buckets(df: DataFrame, keys: Sequence[str], order: str,
                     rows_per_bucket: int = 1_000_000, name: str = _B) -> DataFrame:
    """Add ``name``, a bucket that splits only the keys with many rows.

    One aggregate counts each key's rows and range of ``order`` (numeric:
    epoch seconds, offsets, sequence numbers).  Keys with more than
    ``rows_per_bucket`` rows get equal-width slices of their range; all
    other keys keep one bucket.  Rows may still crowd into one slice (a
    burst), so each round counts the rows per slice of the hot keys and
    cuts every slice over twice the budget again, across its own range,
    into slices sized to its count, until none is over it or its rows share
    one ``order`` value.  The
    bucket is the path of slice numbers (an array, compared element by
    element), so it never decreases along ``order`` within a key.  Each
    table of slices to cut has at most (rows / rows_per_bucket) entries; it
    is written once and broadcast after a size check.
    """
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"),
                                   F.max(order).alias("_hi"))
             .where(F.col("_n") > rows_per_bucket))
    hot = materialize(stats.select(*keys, "_lo", ((F.col("_hi") - F.col("_lo") + 1)
                                                  * rows_per_bucket / F.col("_n")).alias("_width")))
    if hot.isEmpty():
        return df.withColumn(name, F.array(F.lit(0).cast("bigint")))
    rows = df.join(sized_broadcast(hot), list(keys), "left")
    first = F.floor((F.col(order) - F.col("_lo")) / F.col("_width")).cast("bigint")
    rows = rows.select(*df.columns, F.col("_width").isNotNull().alias("_hot"),
                       F.array(F.coalesce(first, F.lit(0).cast("bigint"))).alias("_path"))
    while True:
        crowded = materialize(
            rows.where("_hot").groupBy(*keys, "_path")
            .agg(F.count(F.lit(1)).alias("_c"), F.min(order).alias("_a"),
                 F.max(order).alias("_z"))
            .where((F.col("_c") > 2 * rows_per_bucket) & (F.col("_z") > F.col("_a")))
            .select(*keys, "_path", "_a",
                    ((F.col("_z") - F.col("_a") + 1) * rows_per_bucket / F.col("_c"))
                    .alias("_w")))
        if crowded.isEmpty():
            break
        rows = rows.join(sized_broadcast(crowded), [*keys, "_path"], "left")
        deeper = F.concat("_path", F.array(
            F.floor((F.col(order) - F.col("_a")) / F.col("_w")).cast("bigint")))
        rows = rows.select(*df.columns, "_hot",
                           F.when(F.col("_w").isNotNull(), deeper).otherwise(F.col("_path"))
                           .alias("_path"))
    return rows.select(*df.columns, F.col("_path").alias(name))


def _with_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn(_B, bucket), _B


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column | str, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value in the previous row.

    The previous row is the one just before in ``order`` among rows with the
    same ``keys``; it is null for a key's first row.  ``order`` must be
    unique within a key.  Rows with a null key are scanned as their own key.
    """
    d, b = _with_bucket(df, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*_order_cols(order))
    scanned = d.select("*", *[F.lag(v).over(w_in).alias(prefix + v) for v in values],
                       F.row_number().over(w_in).alias("_rn"))
    last = (d.groupBy(*keys, b)
            .agg(F.max(F.struct(*[F.col(o) for o in order],
                                *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]))
                 .alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy(b)
    before = last.select(*keys, b, F.lag("_last").over(w_b).alias("_before"))
    joined = scanned.join(before, [*keys, b], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[F.when(F.col("_rn") == 1, F.col(f"_before._v{i}")).otherwise(F.col(prefix + v))
          .alias(prefix + v) for i, v in enumerate(values)])
    return out


def silences(df: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Where more than ``gap`` passes between a key's times, and each key's last time.

    ``time`` is a whole number.  Output: the key, ``last`` (the time before
    the silence) and ``next`` (the first one after it, null if there is
    none).  Two times in one cell of ``gap`` units are never that far apart,
    so the rows are first reduced to the least and greatest time per key and cell;
    a key then has as many rows as cells, however often it reports.
    """
    cell = F.col(time) - F.pmod(F.col(time), F.lit(gap))
    cells = df.groupBy(key, cell.alias("_cell")).agg(F.min(time).alias("_first"), F.max(time).alias("last"))
    later = F.lead("_first").over(Window.partitionBy(key).orderBy("_cell"))
    return cells.select(key, "last", later.alias("next")).where("next IS NULL OR next - last > " + str(gap))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                bucket: Column | str, out: str = "running_max") -> DataFrame:
    """Add ``out``: the max of non-null ``value`` over the key's rows up to this one.

    Null while the key has seen only nulls; a row with a null value repeats
    the current max.
    """
    d, b = _with_bucket(df, bucket)
    w_in = (Window.partitionBy(*keys, b).orderBy(*_order_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = d.withColumn("_run", F.max(value).over(w_in))
    per_bucket = d.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    w_b = (Window.partitionBy(*keys).orderBy(b)
           .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_bucket.select(*keys, b, F.max("_bmax").over(w_b).alias("_prior"))
    joined = scanned.join(prior, [*keys, b], "left")
    return joined.select(*df.columns, F.greatest("_run", "_prior").alias(out))


def with_run(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str,
             bucket: Column | str, out: str = "run") -> DataFrame:
    """The rows of which ``flag`` is true, with ``out``: the number of their unbroken run.

    Rows of a key share a run if no row between them in ``order`` has a false
    ``flag``.  The number is the count of false rows before the run; each
    bucket adds those of earlier buckets to its own, so a run goes on across buckets.
    """
    d, b = _with_bucket(df, bucket)
    broken = F.when(F.col(flag), 0).otherwise(1)
    w_in = (Window.partitionBy(*keys, b).orderBy(*_order_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = d.withColumn("_breaks", F.sum(broken).over(w_in)).where(flag)
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = (d.groupBy(*keys, b).agg(F.sum(broken).alias("_n"))
             .select(*keys, b, F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_prior")))
    return scanned.join(prior, [*keys, b]).select(*df.columns, (F.col("_breaks") + F.col("_prior")).alias(out))


def running_list(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 bucket: Column | str, out: str = "history") -> DataFrame:
    """Add ``out``: the list of the key's values up to and including this row, in order.

    The output is quadratic in a key's row count by nature; each bucket
    only carries the list of earlier buckets, so no task holds more than
    one bucket of a key plus that prefix.
    """
    d, b = _with_bucket(df, bucket)
    order_cols = _order_cols(order)
    w_in = (Window.partitionBy(*keys, b).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = d.withColumn("_run", F.collect_list(value).over(w_in))
    per_bucket = (d.groupBy(*keys, b)
                  .agg(F.sort_array(F.collect_list(F.struct(*order_cols, F.col(value).alias("_v"))))
                       .alias("_items"))
                  .select(*keys, b, F.col("_items._v").alias("_blist")))
    w_b = (Window.partitionBy(*keys).orderBy(b)
           .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_bucket.select(*keys, b, F.flatten(F.collect_list("_blist").over(w_b)).alias("_prior"))
    joined = scanned.join(prior, [*keys, b], "left")
    empty = F.array().cast(f"array<{d.schema[value].dataType.simpleString()}>")
    return joined.select(*df.columns,
                         F.concat(F.coalesce("_prior", empty), "_run").alias(out))


def repeat_within(df: DataFrame, keys: Sequence[str], time: str, order: str, gap: int,
                  rows_per_bucket: int = 1_000_000, flag: str = "_repeat") -> DataFrame:
    """Add ``flag``: the row's time is within ``gap`` of the key's previous row.

    "Previous" is in ``order`` (arrival order: an offset or sequence
    number), the difference is absolute and inclusive, the key's first row
    is never flagged, and every row becomes the next row's previous one.
    """
    bucketed = balanced_buckets(df, keys, order, rows_per_bucket)
    scanned = with_previous(bucketed, keys, [order], [time], _B)
    diff = F.try_subtract(F.col(time), F.col(f"prev_{time}"))  # null beyond 64 bits: far apart
    return scanned.withColumn(flag, F.coalesce(diff.between(-gap, gap), F.lit(False))).drop(
        _B, f"prev_{time}")


def threshold_history(df: DataFrame, keys: Sequence[str], value: str, order: str,
                      threshold: float, min_count: int,
                      rows_per_bucket: int = 1_000_000) -> DataFrame:
    """From a key's ``min_count``-th value above ``threshold`` on, the list of them so far.

    Only rows strictly above the threshold take part; others neither count
    nor reset anything.  Each qualifying row from the ``min_count``-th on
    gets ``history`` (all the key's qualifying values so far, in ``order``,
    itself last) and ``history_size``.  Output grows quadratically per key.
    """
    hot = balanced_buckets(df.where(F.col(value) > threshold), keys, order, rows_per_bucket)
    listed = running_list(hot, keys, [order], value, _B)
    return (listed.withColumn("history_size", F.size("history"))
            .where(F.col("history_size") >= min_count).drop(_B))
