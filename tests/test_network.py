"""Graph jobs against plain-Python computations over the same transitions."""

from __future__ import annotations

import heapq

import numpy as np
import pytest

from streamkit.operators.graph import shortest_paths
from streamkit.plans import network
from streamkit.plans.readings import TRANSITIONS_CTE
from tests.oracle import duck


def _edges(tables_dir):
    sql = TRANSITIONS_CTE + "SELECT from_monitor, to_monitor, count(*) FROM moves GROUP BY ALL"
    return duck(tables_dir).sql(sql).fetchall()


def _pagerank(edges, d=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    out = np.zeros(m)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        nxt = np.zeros(m)
        for s, t, w in edges:
            nxt[idx[t]] += r[idx[s]] * w / out[idx[s]]
        dangling = r[out == 0].sum()
        nxt = (1 - d) / m + d * (nxt + dangling / m)
        if np.max(np.abs(nxt - r) / r) < 1e-13:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_flow_rank_matches_power_iteration(spark, sf0001):
    want = _pagerank(_edges(sf0001))
    got = {row.monitor_id: row.rank for row in network.monitor_flow_rank(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_flow_groups_match_union_find(spark, sf001):
    edges = _edges(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t, _ in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {e[0] for e in edges} | {e[1] for e in edges}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.monitor_id: (r.group_id, r.group_size)
           for r in network.monitor_flow_groups(spark, sf001).collect()}
    assert got == want


def test_quickest_routes_match_dijkstra(spark, sf001):
    con = duck(sf001)
    links = {}
    for a, b, seconds in con.sql(TRANSITIONS_CTE + "SELECT from_monitor, to_monitor, avg(travel) "
                                 "FROM moves GROUP BY ALL").fetchall():
        links.setdefault(a, {})[b] = seconds
    start = con.sql("SELECT monitor_id FROM speed_readings GROUP BY 1 "
                    "ORDER BY count(DISTINCT reading_id) DESC, 1 LIMIT 1").fetchall()[0][0]
    want, ahead = {}, [(0.0, start)]
    while ahead:
        seconds, monitor = heapq.heappop(ahead)
        if monitor not in want:
            want[monitor] = seconds
            for b, more in links.get(monitor, {}).items():
                heapq.heappush(ahead, (seconds + more, b))
    got = {r.monitor_id: r for r in network.quickest_routes(spark, sf001).collect()}
    assert len(want) > 100 and got.keys() == want.keys()
    for monitor, row in got.items():
        assert row.travel_seconds == pytest.approx(want[monitor], abs=1e-6)
        if monitor == start:
            assert row.previous_monitor is None
        else:
            before = row.previous_monitor
            assert row.travel_seconds == pytest.approx(want[before] + links[before][monitor], abs=1e-6)


def test_routes_lead_back_across_links_of_no_length(spark):
    edges = spark.createDataFrame(
        [("s", "a", 2.0), ("a", "b", 0.0), ("b", "a", 0.0), ("s", "b", 2.0), ("b", "c", 1.0),
         ("s", "c", 9.0), ("x", "s", 1.0), (None, "c", 0.0), ("a", "s", 0.0)],
        "src string, dst string, weight double")
    got = {r.node: (r.distance, r.previous)
           for r in shortest_paths(edges, spark.createDataFrame([("s",)], "node string")).collect()}
    assert got == {"s": (0.0, None), "a": (2.0, "s"), "b": (2.0, "s"), "c": (3.0, "b")}
    nowhere = shortest_paths(edges, spark.createDataFrame([], "node string"))
    assert nowhere.collect() == []
