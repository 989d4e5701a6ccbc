"""Per-key scans split into buckets equal a plain ordered pass, whatever the split."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamkit.operators.sequence import (
    balanced_buckets,
    running_list,
    running_max,
    with_previous,
)


def _skewed(seed: int, n: int = 3000) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    # Made-up keys: one key holds about a third of the rows.
    keys = np.where(rng.random(n) < 0.34, "hot", rng.choice(["a", "b", "c", None], n))
    vals = rng.integers(30, 45, n).astype(float)
    vals[rng.random(n) < 0.1] = np.nan
    return pd.DataFrame({"seq": rng.permutation(n).astype("int64"), "k": keys,
                         "v": pd.array(vals, dtype="Int64")})


@pytest.mark.parametrize("seed,per_bucket", [(1, 50), (2, 7), (3, 100_000)])
def test_bucketed_scans_match_pandas(spark, seed, per_bucket):
    pdf = _skewed(seed)
    df = spark.createDataFrame(pdf, "seq long, k string, v int")
    b = balanced_buckets(df, ["k"], "seq", per_bucket)
    if per_bucket < 100:
        assert b.where(F.col("k") == "hot").select("_bucket").distinct().count() > 5
    want = pdf.sort_values("seq").copy()
    grp = want.groupby("k", dropna=False)
    want["prev_v"] = grp["v"].shift(1)
    want["running_max"] = grp["v"].cummax()
    want["running_max"] = want.groupby("k", dropna=False)["running_max"].ffill()

    prev = {r.seq: r.prev_v for r in with_previous(b, ["k"], ["seq"], ["v"], "_bucket").collect()}
    rmax = {r.seq: r.running_max for r in running_max(b, ["k"], ["seq"], "v", "_bucket").collect()}
    for row in want.itertuples():
        assert prev[row.seq] == (None if pd.isna(row.prev_v) else row.prev_v)
        assert rmax[row.seq] == (None if pd.isna(row.running_max) else row.running_max)

    hot = b.where(F.col("v") > 38)
    lists = {r.seq: r.history for r in running_list(hot, ["k"], ["seq"], "v", "_bucket").collect()}
    seen = {}
    for row in want[want.v.notna() & (want.v > 38)].itertuples():
        seen.setdefault(row.k, []).append(int(row.v))
        assert lists[row.seq] == seen[row.k]


def test_exact_percentiles_with_a_hot_key_and_many_values(spark):
    from streamkit.operators.aggregates import nearest_rank_percentiles
    rng = np.random.default_rng(7)
    n = 5000
    # Made-up data: one key holds most rows, all with distinct values.
    keys = np.where(rng.random(n) < 0.7, "hot", rng.choice(["x", "y"], n))
    vals = rng.normal(60, 15, n).round(6)
    pdf = pd.DataFrame({"k": keys, "v": vals})
    df = spark.createDataFrame(pdf, "k string, v double")
    got = {r.k: r for r in nearest_rank_percentiles(
        df, "k", "v", {"p50": 50, "p95": 95}, partitions=16).collect()}
    for k, grp in pdf.groupby("k"):
        v = np.sort(grp.v.to_numpy())
        m = len(v)
        assert got[k].readings == m
        assert got[k].p50 == v[(50 * m + 99) // 100 - 1]
        assert got[k].p95 == v[(95 * m + 99) // 100 - 1]


def test_bursts_inside_a_hot_key_are_split(spark):
    rng = np.random.default_rng(11)
    # Made-up times: one key spans a long range, but most of its rows fall in one short burst.
    spread = rng.integers(0, 1_000_000, 400)
    burst = rng.integers(500_000, 500_100, 1600)
    pdf = pd.DataFrame({"k": ["hot"] * 2000 + ["cold"] * 50,
                        "t": np.concatenate([spread, burst, rng.integers(0, 10, 50)]).astype("int64"),
                        "seq": np.arange(2050, dtype="int64"),
                        "v": pd.array(rng.integers(30, 45, 2050), dtype="Int64")})
    df = spark.createDataFrame(pdf, "k string, t long, seq long, v int")
    b = balanced_buckets(df, ["k"], "t", 100)
    sizes = [r["count"] for r in b.groupBy("k", "_bucket").count().collect()]
    assert max(sizes) <= 400
    want = pdf.sort_values(["t", "seq"])
    want["prev"] = want.groupby("k")["v"].shift(1)
    got = {r.seq: r.prev_v for r in with_previous(b, ["k"], ["t", "seq"], ["v"], "_bucket").collect()}
    for row in want.itertuples():
        assert got[row.seq] == (None if pd.isna(row.prev) else row.prev)
