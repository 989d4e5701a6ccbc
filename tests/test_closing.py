"""What a stream publishes as its windows close equals a plain loop over the arrivals.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from streamkit.operators.closing import published_top_n, published_totals
from streamkit.plans.limits import streaks

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def moment(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def seconds(t: datetime) -> int:
    return int((t.astimezone(timezone.utc) - START).total_seconds())


def arrivals(seed: int, n: int = 1500):
    """(event second, arrival second, key, value) in arrival order; some rows are hours late."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        at = rng.randrange(40 * 3600)
        late = rng.choice([0, 0, 2, 30, rng.randrange(6 * 3600)])
        rows.append((at, at + late, rng.choice(["a", "b", "c", "d"]), rng.choice([None, -1, 1, 2, 5])))
    return sorted(rows, key=lambda r: r[1])


def test_top_items_are_those_of_a_loop_over_the_arrivals(spark):
    rows = arrivals(1) + [(None, 5, "a", 1)]
    rows += [(at, arrival, None, v) for at, arrival, _, v in arrivals(2, 50)]
    top, sums, closed, want = -1, defaultdict(lambda: defaultdict(list)), {}, []
    rows.sort(key=lambda r: r[1])
    for k, (at, arrival, item, value) in enumerate(rows):
        if at is None:
            continue
        top = max(top, at)
        for end in range(3600, top - 10 + 1, 3600):
            closed.setdefault(end, arrival)
        end = at // 3600 * 3600 + 3600
        if item is not None and arrival <= closed.get(end, arrival):
            sums[end][item].append(value)
    for end, emitted in closed.items():
        totals = {i: sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None
                  for i, vs in sums[end].items()}
        best = sorted(totals, key=lambda i: (totals[i] is None, -(totals[i] or 0), i))[:2]
        want += [(i, totals[i], r + 1, end - 3600, end, emitted) for r, i in enumerate(best)]
    shuffled = random.Random(3).sample(rows, len(rows))
    df = spark.createDataFrame([(None if at is None else moment(at), moment(ar), i, v) for at, ar, i, v in shuffled],
                               "ts timestamp, at timestamp, item string, v int")
    got = published_top_n(df, "ts", "at", "item", "v", "1 hour", "10 seconds", 2)
    times = [F.unix_seconds(c) - int(START.timestamp()) for c in ("window_start", "window_end", "emitted_at")]
    assert sorted(map(tuple, got.select("item", "cnt", "rn", *times).collect()), key=str) == sorted(want, key=str)


def test_a_late_purchase_counts_only_in_hours_that_close_after_it(spark):
    at = [("u", 10, 10, 1), ("u", 20, 5400, 10), ("v", 3700, 3700, 1), ("v", 7300, 7300, 1), ("v", 10900, 10900, 1)]
    df = spark.createDataFrame([(u, moment(e), moment(a), p) for u, e, a, p in at],
                               "u string, ts timestamp, at timestamp, p int")
    out = published_totals(df, "ts", "at", ["u"], {"n": F.lit(1)}, {"total": F.col("p")}, "1 hour", "1 day", "3 seconds")
    found = {(r.u, seconds(r.window_end) // 3600): (r.n, r.total, seconds(r.emitted_at)) for r in out.collect()}
    assert found == {("u", 1): (1, 1, 3700), ("u", 2): (2, 11, 7300), ("u", 3): (2, 11, 10900),
                     ("v", 2): (1, 1, 7300), ("v", 3): (2, 2, 10900)}


def test_streaks_do_not_depend_on_the_slices_of_a_hot_car(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot", "hot", "b"]), rng.choice(["m", "n", "unknown"]), rng.randrange(3000),
             rng.choice([None, 40.0, 80.0, 90.0, 100.0])) for i in range(2500)]
    readings = spark.createDataFrame(rows + rows[:99], "reading_id long, car string, monitor_id string, action_time long, speed double")
    since = datetime(1969, 1, 1, tzinfo=timezone.utc)
    limits = spark.createDataFrame([("m", 50, 1, since), ("n", 70, 1, since), ("n", 99, 2, START)],
                                   "monitor_id string, speed_limit int, version int, updated_at timestamp")
    want, runs = [], defaultdict(list)
    for i, car, monitor, t, speed in sorted(rows, key=lambda r: (r[3], r[0])):
        limit = {"m": 50, "n": 70}.get(monitor)
        if speed is None or limit is None:
            continue
        if limit * 1.1 < speed:
            runs[car].append((i, t, monitor, speed))
        else:
            want.append((car, runs.pop(car, [])))
    want += runs.items()
    want = {(r[0][0], car, r[0][1], r[-1][1], len(r), len({m for _, _, m, _ in r}), max(s for *_, s in r))
            for car, r in want if len(r) >= 3}
    assert len(want) > 30
    for size in (20, 300, 10**6):
        assert {tuple(r) for r in streaks(readings, limits, rows_per_bucket=size).collect()} == want
