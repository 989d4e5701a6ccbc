"""Running totals and ranks over whole tables equal a plain ordered pass."""

from __future__ import annotations

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from streamkit.operators.aggregates import keyed_sum
from streamkit.operators.totals import with_rows_below, with_totals_before


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_totals_before_each_row(spark, partitions):
    rng = random.Random(partitions)
    # Made-up rows: the order has a null, the values have nulls.
    rows = [(i if i else None, rng.choice([None, 1, 5, -2])) for i in range(500)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "at long, v long")
    got = with_totals_before(df, ["at"], {"n": F.lit(1), "total": F.col("v")}, partitions)
    total = 0
    for i, r in enumerate(sorted(got.collect(), key=lambda r: r["at"] or 0)):
        assert (r["at"] or 0, r["n"], r["total"]) == (i, i, total)
        total += r["v"] or 0
    assert got.columns == ["at", "v", "n", "total"]


def test_rows_below_with_many_ties(spark):
    rng = random.Random(4)
    values = [rng.choice([1, 1, 1, 2, 7, rng.randrange(50)]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values)
    got = with_rows_below(df, "v", "below").collect()
    assert len(got) == 2000 and all(r.below == bisect_left(ordered, r.v) for r in got)
    assert with_rows_below(df.limit(0), "v", "below").count() == 0


def test_sums_keep_fractions(spark):
    df = spark.createDataFrame([("a", 0.4, 2), ("a", 0.5, 3)], "k string, v double, n int")
    assert keyed_sum(df, ["k"], F.col("v")).first().total == pytest.approx(0.9)
    assert keyed_sum(df, ["k"], F.col("n")).first().total == 5
    assert keyed_sum(df, ["k"]).first().total == 2
