"""Bounded-memory summaries: heavy hitters, approximate distincts and percentiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Fold one partition's batches into at most ``capacity`` counters.

    Each batch is counted exactly, added to the running counters, and when
    more than ``capacity`` items are held, the (capacity+1)-th largest count
    is subtracted from all and non-positive counters are dropped.  Memory
    is one batch plus ``capacity`` counters, whatever the partition size.
    Every count is an under-estimate by at most (rows in the partition) /
    (capacity + 1).
    """
    counters = pd.Series(dtype="int64")
    for batch in batches:
        items = batch["item"].dropna()
        counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"item": counters.index.astype(object),
                        "count": counters.values.astype("int64")})


def frequent_items(df: DataFrame, column: str, support: float = 0.001,
                   error: float = 0.0001) -> DataFrame:
    """Items making up at least ``support`` of all rows (nulls count in N), in one pass.

    Each partition keeps a Misra-Gries summary of ceil(1 / error) counters;
    the per-partition summaries are summed per item (a small shuffle of at
    most that many rows per partition).  The summed count under-estimates
    the true count by at most ``error * N``, so keeping items with an
    estimate of at least ``(support - error) * N`` returns every item at
    ``support`` or above and none below ``support - error``.
    Output: ``item``, ``est_count``.
    """
    capacity = math.ceil(1.0 / error)
    total = df.count()
    summaries = df.select(F.col(column).alias("item")).mapInPandas(
        lambda it: _misra_gries(it, capacity), "item string, count long")
    estimates = (summaries.groupBy("item").agg(F.sum("count").alias("est_count")))
    out = estimates.where(F.col("est_count") >= F.lit((support - error) * total))
    return out.select("item", F.least(F.col("est_count"), F.lit(total)).cast("bigint")
                      .alias("est_count"))


def approx_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int],
                       accuracy: int = 10_000) -> DataFrame:
    """Percentiles per key within a rank error of n / ``accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary per key and
    task, so nothing is sorted and a hot key costs one summary per task.
    """
    ps = list(percents.values())
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(value, [p / 100.0 for p in ps], accuracy).alias("_q"))
    return agg.select(key, "readings",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(percents)])
