"""Key ranges are even however the keys are spread, and share all rows among them."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from streamkit.sources.ranges import even_cuts, export_ranges, range_predicates


def spread(name: str) -> list[int]:
    rng = random.Random(name)
    return {
        "skewed": [int(rng.random() ** 9 * 10**12) for _ in range(5000)],
        "frequent": [rng.choice([7, 7, 8, 500, rng.randrange(1000)]) for _ in range(5000)],
        "one": [3] * 100,
        "few": [1, 2, 3],
        "none": [],
    }[name]


@pytest.mark.parametrize("name", ["skewed", "frequent", "one", "few", "none"])
def test_no_range_holds_more_than_twice_the_mean(spark, scratch_dir, name):
    keys = spread(name)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "id long, other string")
    got = export_ranges(df, "id", f"{scratch_dir}/export").collect()
    assert len(got) <= 16 and sum(r.rows for r in got) == len(keys)
    assert [r.range_no for r in got] == list(range(1, len(got) + 1))
    assert all(a.last_id < b.first_id for a, b in zip(got, got[1:]))
    for r in got:
        assert r.rows == sum(r.first_id <= k <= r.last_id for k in keys)
        assert r.rows <= max(len(keys) / 8, 1) or r.first_id == r.last_id
    back = spark.read.parquet(f"{scratch_dir}/export").select("id", "other").collect() if keys else []
    assert Counter(map(tuple, back)) == Counter((k, str(k)) for k in keys)


def test_every_row_meets_one_predicate(spark):
    keys = [*spread("frequent"), None]
    cuts = even_cuts(spark.createDataFrame([(k,) for k in keys], "id long"), "id", 16)
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?) AS id", [keys])
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in range_predicates("id", cuts)]
    assert sum(counts) == len(keys) and len(counts) == len(cuts) + 1 > 4
