"""Small hand-built inputs for the edge cases each operator must get right.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from streamkit.functions.text import split_dropping_trailing
from streamkit.operators.aggregates import keyed_max, top_n_per_group
from streamkit.operators.joins import route, tagged_union, window_join
from streamkit.operators.limits import as_of_join, current_limits
from streamkit.operators.sequence import running_list, running_max, with_previous
from streamkit.operators.windows import (
    cumulate,
    cumulate_totals,
    hop,
    report_line,
    ts_text,
    tumble,
    with_event_time,
)
from streamkit.plans.search import tokenize, word_count

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_split_keeps_leading_and_inner_empty_pieces(spark):
    rows = [("tram bus bus ferry ",), ("bus owl heron",), ("bus fox",), ("a  b ",), (" a",),
            ("",), ("  ",), (None,), ("x\ty",)]
    df = spark.createDataFrame(rows, "value string")
    got = [r.p for r in df.select(split_dropping_trailing("value").alias("p")).collect()]
    assert got[3:] == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty"]]
    counts = {r.word: r.word_count for r in word_count(df.limit(3)).collect()}
    assert counts == {"tram": 1, "bus": 4, "ferry": 1, "owl": 1, "heron": 1, "fox": 1}
    toks = tokenize(spark.createDataFrame([(" a",)], "value string")).collect()
    assert [(t.position, t.token) for t in toks] == [(0, ""), (1, "a")]


def _traffic(spark):
    readings = spark.createDataFrame(
        [(1682219447, "0001", 34.5), (1682219500, "0001", 60.0), (1682219700, "0001", 66.0),
         (1682219710, "0001", 66.5), (1682219720, "0002", 60.9)],
        "action_time long, monitor_id string, speed double")
    limits = spark.createDataFrame(
        [("0001", "01", 30, "01", 1, ts("2023-01-01T00:00:00")),
         ("0001", "01", 60, "01", 2, ts("2023-04-01T00:00:00"))],
        "monitor_id string, road_id string, speed_limit int, area_id string, version int, "
        "updated_at timestamp")
    return readings, limits


def test_current_row_and_as_of(spark):
    limits = spark.createDataFrame(
        [("m", 50, 1, ts("2024-01-01T00:00:00")), ("m", 70, 2, ts("2024-02-01T00:00:00")),
         ("m", 60, 2, ts("2024-02-01T00:00:00")), ("m ", 90, 3, ts("2024-03-01T00:00:00"))],
        "monitor_id string, speed_limit int, version int, updated_at timestamp")
    limits = limits.withColumn("road_id", F.lit(None).cast("string")).withColumn(
        "area_id", F.lit("01"))
    cur = {r.monitor_id: r.speed_limit for r in current_limits(limits).collect()}
    assert cur == {"m": 70, "m ": 90}
    ev = spark.createDataFrame([("m", ts("2023-12-31T00:00:00")), ("m", ts("2024-01-15T00:00:00")),
                                ("m", ts("2024-02-01T00:00:00")), ("x", ts("2024-05-01T00:00:00"))],
                               "monitor_id string, t timestamp")
    got = [(r.speed_limit, r.version) for r in as_of_join(ev, limits, F.col("t")).orderBy("t")
           .collect()]
    assert got == [(None, None), (50, 1), (70, 2), (None, None)]


def test_tumbling_sum_and_report_line(spark):
    rows = [(7, ts("2025-05-04T08:14:50"), 5), (8, ts("2025-05-04T08:11:05"), 9),
            (7, ts("2025-05-04T08:16:30"), 12), (9, ts("2025-05-04T08:21:10"), 3),
            (7, ts("2025-05-04T08:26:40"), 6), (7, ts("2025-05-04T08:30:15"), 8)]
    df = with_event_time(spark.createDataFrame(rows, "id int, date timestamp, cars long"), "date")
    w = tumble(df, "event_time", ["id"], [F.sum("cars").alias("total")], "10 minutes")
    lines = sorted(r.line for r in w.select(report_line(
        F.col("id"), F.col("total"), ts_text("window_start"), ts_text("window_end"))
        .alias("line")).collect())
    assert lines[0] == "7,17,2025-05-04 08:10:00,2025-05-04 08:20:00"
    assert len(lines) == 5


def test_running_max_and_fever_history(spark):
    vals = [37, 38, 39, 35, 40, 41, 40]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(vals)],
                               "seq long, sensor_key string, value int")
    rm = running_max(df, ["sensor_key"], ["seq"], "value", F.floor(F.col("seq") / 2))
    assert [r.running_max for r in rm.orderBy("seq").collect()] == [37, 38, 39, 39, 40, 41, 41]
    hot = df.where("value > 38")
    hist = running_list(hot, ["sensor_key"], ["seq"], "value", F.floor(F.col("seq") / 3))
    got = [r.history for r in hist.orderBy("seq").collect() if len(r.history) >= 3]
    assert got == [[39, 40, 41], [39, 40, 41, 40]]


def test_repeat_within_five_seconds(spark):
    t = 1746346000
    rows = [(i + 1, "plate", t + d) for i, d in enumerate([0, 5, 11, 8, 8])]
    df = spark.createDataFrame(rows, "msg_offset long, car string, create_time long")
    prev = with_previous(df, ["car"], ["msg_offset"], ["create_time"],
                         F.floor(F.col("msg_offset") / 2))
    flagged = prev.where(F.abs(F.col("create_time") - F.col("prev_create_time")) <= 5)
    assert sorted(r.msg_offset for r in flagged.collect()) == [2, 4, 5]


def test_text_max_and_numeric_max(spark):
    df = spark.createDataFrame([("c", "35"), ("c", "9"), ("c", "100")],
                               "city string, temperature string")
    assert keyed_max(df, ["city"], "temperature").first().temperature == "9"
    assert keyed_max(df, ["city"], "temperature", numeric=True).first().temperature == 100.0


def test_purchase_windows(spark):
    times = ["08:20:15", "08:20:25", "08:20:50", "08:21:05", "08:21:09", "08:22:30",
             "09:22:30", "09:22:30", "10:22:30"]
    rows = [("u", 7 if i == 1 else 12, ts(f"2025-05-04T{t}")) for i, t in enumerate(times)]
    df = with_event_time(spark.createDataFrame(rows, "username string, price int, event_time timestamp"),
                         "event_time")
    aggs = [F.count(F.lit(1)).alias("cnt"), F.sum("price").alias("total")]
    minute = {r.window_start.strftime("%H:%M"): (r.cnt, r.total)
              for r in tumble(df, "event_time", ["username"], aggs, "60 seconds").collect()}
    assert minute == {"08:20": (3, 31), "08:21": (2, 24), "08:22": (1, 12), "09:22": (2, 24),
                      "10:22": (1, 12)}
    hopped = {r.window_start.strftime("%H:%M"): (r.cnt, r.total)
              for r in hop(df, "event_time", ["username"], aggs, "10 minutes", "5 minutes")
              .collect()}
    assert hopped == {"08:15": (6, 67), "08:20": (6, 67), "09:15": (2, 24), "09:20": (2, 24),
                      "10:15": (1, 12), "10:20": (1, 12)}
    want = {9: (6, 67), 10: (8, 91), **{h: (9, 103) for h in range(11, 25)}}
    for out in (cumulate(df, "event_time", ["username"], aggs, "1 hour", "1 day"),
                cumulate_totals(df, "event_time", ["username"], {"cnt": F.lit(1)},
                                {"total": F.col("price")}, "1 hour", "1 day")):
        got = {}
        for r in out.collect():
            assert r.window_start == dt.datetime(2025, 5, 4) or \
                r.window_start.replace(tzinfo=None) == dt.datetime(2025, 5, 4)
            end = r.window_end.replace(tzinfo=None)
            hour = 24 if end.day == 5 else end.hour
            got[hour] = (r.cnt, r.total)
        assert got == want


def test_top_pages_tie_break(spark):
    rows = [(ts("2024-01-01T10:00:00"), 1, 5), (ts("2024-01-01T10:10:00"), 2, 9),
            (ts("2024-01-01T10:20:00"), 3, 7), (ts("2024-01-01T10:30:00"), 1, 2)]
    df = with_event_time(spark.createDataFrame(rows, "ts timestamp, page_id int, clicks int"), "ts")
    per = tumble(df, "event_time", ["page_id"], [F.sum("clicks").alias("cnt")], "1 hour")
    top = top_n_per_group(per, ["window_start"], [F.desc_nulls_last("cnt"), F.asc("page_id")], 2,
                          rank="rn")
    assert [(r.rn, r.page_id, r.cnt) for r in top.orderBy("rn").collect()] == [(1, 2, 9), (2, 1, 7)]


def test_window_join_pairs_once(spark):
    left = spark.createDataFrame([("k", "1", ts("2024-01-01T10:34:33")),
                                  ("k", "3", ts("2024-01-01T10:34:35"))],
                                 "key string, value string, ts timestamp")
    right = spark.createDataFrame([("k", "2", ts("2024-01-01T10:34:33"))],
                                  "key string, rvalue string, rts timestamp")
    pairs = window_join(left, right, "key", "ts", "rts", 10, 5).collect()
    assert [(p.key, p.value, p.rvalue) for p in pairs] == [("k", "1", "2")]
    assert pairs[0].window_start.replace(tzinfo=None).strftime("%H:%M:%S") == "10:34:25"


def test_tagged_union_and_route(spark):
    words = spark.createDataFrame([(w,) for w in ["a", "b", "c", "d"]], "word string")
    nums = spark.createDataFrame([(i,) for i in range(7)], "number int")
    merged = tagged_union({"word": words, "number": nums})
    parts = route(merged, {"word": "word", "number": "number"})
    assert merged.count() == 11
    assert parts["word"].count() == 4 and parts["number"].count() == 7


def test_plate_pattern(spark):
    from streamkit.functions.text import is_plate
    # Made-up plates: well formed, lower case, a non-letter first, too long, padded.
    plates = ["豫A12345", "豫a12345", "·A12345", "豫A123456", " 豫A12345", "AA12345", "豫AB1C2D"]
    df = spark.createDataFrame([(p,) for p in plates], "car string")
    got = {r.car: r.ok for r in df.select("car", is_plate("car").alias("ok")).collect()}
    assert got == {"豫A12345": True, "豫a12345": False, "·A12345": False, "豫A123456": False,
                   " 豫A12345": False, "AA12345": False, "豫AB1C2D": True}
