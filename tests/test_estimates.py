"""Jobs without an exact SQL statement, checked against brute force or held-out data."""

from __future__ import annotations

import json
import math
import unicodedata

import numpy as np
import pandas as pd

from streamkit.plans import lateness, readings, search
from tests.oracle import duck


def test_approx_percentiles_within_one_percent_of_rank(spark, sf001):
    got = readings.road_speed_percentiles_approx(spark, sf001).toPandas().set_index("road_id")
    speeds = duck(sf001).sql(
        "SELECT DISTINCT reading_id, road_id, speed FROM speed_readings "
        "WHERE speed IS NOT NULL AND road_id IS NOT NULL").df()
    assert set(got.index) == set(speeds.road_id)
    for road, grp in speeds.groupby("road_id"):
        v = np.sort(grp.speed.to_numpy())
        n = len(v)
        row = got.loc[road]
        assert row.readings == n
        assert row.p50 <= row.p85 <= row.p95
        for p in (50, 85, 95):
            q = row[f"p{p}"]
            assert q in set(v)
            at_or_below = np.searchsorted(v, q, side="right") / n
            below = np.searchsorted(v, q, side="left") / n
            assert below <= (p + 1) / 100 and at_or_below >= (p - 1) / 100


def test_approx_distinct_cars_within_bound(spark, sf001):
    got = readings.distinct_cars_per_monitor_day_approx(spark, sf001).toPandas()
    want = readings.distinct_cars_per_monitor_day(spark, sf001).toPandas()
    m = got.merge(want, on=["monitor_id", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    err = (m.approx_distinct_cars - m.distinct_cars).abs()
    assert (err <= np.maximum(0.05 * m.distinct_cars, 2)).all()


def test_frequent_plates_meet_their_guarantee(spark, sf001):
    got = readings.frequent_plates_approx(spark, sf001).toPandas().set_index("car")
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM speed_readings").fetchall()[0][0]
    true = con.sql("SELECT car, count(*) AS c FROM speed_readings WHERE car IS NOT NULL "
                   "GROUP BY car").df().set_index("car").c
    must = set(true[true >= 0.001 * n].index)
    assert must <= set(got.index)
    for car, row in got.iterrows():
        assert true[car] >= 0.0009 * n
        assert abs(row.est_count - true[car]) <= 0.0001 * n and row.est_count <= n


def test_frequent_plates_with_tiny_summaries(spark, sf001):
    from streamkit.operators.sketches import frequent_items
    # Few counters force the summary to evict; the error bound must still hold.
    r = spark.read.parquet(f"{sf001}/speed_readings.parquet").repartition(5)
    got = frequent_items(r, "car", support=0.01, error=0.005).toPandas().set_index("item")
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM speed_readings").fetchall()[0][0]
    true = con.sql("SELECT car, count(*) AS c FROM speed_readings WHERE car IS NOT NULL "
                   "GROUP BY car").df().set_index("car").c
    assert set(true[true >= 0.01 * n].index) <= set(got.index)
    for car, row in got.iterrows():
        assert true[car] - 0.005 * n <= row.est_count <= true[car]


def test_published_json_round_trips(spark, sf001):
    pub = readings.publish_readings_json(spark, sf001).toPandas()
    src = spark.read.parquet(f"{sf001}/speed_readings.parquet").toPandas()
    assert len(pub) == len(src)
    cols = ["action_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id"]
    for (_, p), (_, s) in zip(pub.sort_values("reading_id", kind="stable").iterrows(),
                              src.sort_values("reading_id", kind="stable").iterrows()):
        obj = json.loads(p.value)
        want = {c: s[c] for c in cols if not (s[c] is None or (isinstance(s[c], float)
                                                                and math.isnan(s[c])))}
        assert set(obj) == set(want)
        for c, v in want.items():
            assert obj[c] == (v.item() if hasattr(v, "item") else v)


def _fold(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_top_terms_match_python(spark, sf001):
    got = search.top_search_terms_daily(spark, sf001).toPandas()
    df = duck(sf001).sql("SELECT CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS day, value "
                         "FROM search_terms WHERE value IS NOT NULL").df()
    df["term"] = df.value.map(_fold)
    df = df[df.term != ""]
    cnt = df.groupby(["day", "term"]).size().reset_index(name="cnt")
    cnt["term_bytes"] = cnt.term.map(lambda t: t.encode("utf-8"))
    cnt = cnt.sort_values(["day", "cnt", "term_bytes"], ascending=[True, False, True])
    cnt["rank"] = cnt.groupby("day").cumcount() + 1
    want = cnt[cnt["rank"] <= 10]
    g = {(pd.Timestamp(r.day).date(), r.rank): (r.term, r.cnt) for r in got.itertuples()}
    w = {(pd.Timestamp(r.day).date(), r.rank): (r.term, r.cnt) for r in want.itertuples()}
    assert g == w


def _simulate(rows, trigger_us, delay_us):
    """Plain-Python micro-batch replay: rows are (arrival_us, event_us, key)."""
    batches = {}
    for a, e, k in rows:
        batches.setdefault(a - a % trigger_us, []).append((e, k))
    wm, out = None, []
    for b in sorted(batches):
        for e, k in batches[b]:
            out.append((k, e, wm))
        top = max(e for e, _ in batches[b]) - delay_us
        wm = top if wm is None else max(wm, top)
    return out


def test_late_rows_quarantine_matches_replay(spark, sf0001):
    got = lateness.late_rows_quarantine(spark, sf0001).toPandas()
    src = duck(sf0001).sql("SELECT epoch_us(arrival_time) AS a, action_time, reading_id "
                           "FROM speed_readings").df()
    rows = list(zip(src.a, src.action_time * 1_000_000, src.reading_id))
    sim = _simulate(rows, 60_000_000, 600_000_000)
    late = sorted(k for k, e, wm in sim if wm is not None and e <= wm)
    assert sorted(got.reading_id) == late


def test_late_window_emission_matches_replay(spark, sf0001):
    got = lateness.late_aware_window_emission(spark, sf0001).toPandas()
    src = duck(sf0001).sql("SELECT username, epoch_us(event_time) AS ev, "
                           "epoch_us(arrival_time) AS arr FROM purchase_events "
                           "WHERE event_time IS NOT NULL").df()
    ev, arr = src.ev.to_numpy(), src.arr.to_numpy()
    size = 600_000_000
    keys = list(zip(src.username, ev - ev % size))
    sim = _simulate(list(zip(arr, ev, range(len(src)))), 60_000_000, 60_000_000)
    late = {i: wm is not None and (ev[i] - ev[i] % size) + size <= wm for i, e, wm in sim}
    want = {}
    for i, key in enumerate(keys):
        c = want.setdefault(key, [0, 0])
        c[1 if late[i] else 0] += 1
    g = {(r.username, int(pd.Timestamp(r.window_start, tz="UTC").value // 1000)):
         [r.counted_rows, r.late_rows] for r in got.itertuples()}
    assert g == {(u, int(w)): v for (u, w), v in want.items()}
    emitted = got[got.emitted_at.notna()]
    assert (emitted.emitted_at >= emitted.window_end).all()
