"""Jobs from raw topics to tables, in batch and as stopped and resumed streams.

All messages, plates and limits here are made up for the tests, broken ones included.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F
from streamkit.plans import readings
from streamkit.sources.jdbc import insert_new_statement
from streamkit.streaming import topics

MESSAGES = "msg_offset long, msg_time timestamp, value string"
LIMITS = ("monitor_id string, road_id string, speed_limit int, area_id string, version int, "
          "updated_at timestamp")


def at(minute: int) -> datetime:
    return datetime(2025, 3, 3, 10, minute, tzinfo=timezone.utc)


LIMIT_ROWS = [("7", "1", 50, "1", 1, at(0)), ("7", "1", 100, "1", 2, at(30)), ("8", "1", None, "1", 1, at(0))]
READINGS = [
    (1, at(10), '{"monitor_id":"7","speed":70,"action_time":5,"car":"A","road_id":"3"}'),
    (2, at(40), '{"monitor_id":"7","speed":70,"action_time":5,"car":"A"}'),      # limit now 100
    (3, at(10), '{"monitorId":"7","speed":"70.5","actionTime":5999,"car":"B"}'),
    (4, at(10), '{"monitor_id":"7","speed":55.0,"action_time":5}'),              # 50 * 1.1 is not below
    (5, at(10), '{"monitor_id":"8","speed":300,"action_time":5}'),               # no limit given
    (6, at(10), '{"monitor_id":"9","speed":300,"action_time":5}'),               # unknown monitor
    (7, at(10), '{"speed":300}'), (8, at(10), '{"monitor_id":"7","speed":300'),
    (9, at(10), None), (10, at(10), ''), (11, at(10), '{"monitor_id":"7","speed":"fast"}'),
    (12, at(10), '{"monitor_id":"7","speed":1e2}'),
]
ALERTS = [(1, "A", "7", "3", 70.0, 50, 5), (3, "B", "7", None, 70.5, 50, 5),
          (12, None, "7", None, 100.0, 50, None)]


def rows(df, order="msg_offset"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def folder_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def add_file(spark, folder, data, schema):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def test_alert_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    src, out, state = (os.path.join(scratch_dir, d) for d in ("src", "out", "state"))
    limits = spark.createDataFrame(LIMIT_ROWS, LIMITS)
    for part in (READINGS[:2], READINGS[2:]):
        add_file(spark, src, part, MESSAGES)
        query = topics.run_speeding_alerts(folder_stream(spark, src, MESSAGES), lambda: limits,
                                           topics.batch_folders(out), state, available_now=True)
        assert query.awaitTermination(120)
    assert rows(spark.read.parquet(out).drop("batch_id")) == ALERTS


LINES = [(1, "1,A,x,100"), (2, "2,A,y,105"), (3, "3,A,x,111"), (4, "4,A,x"), (5, "5,A,x,106,more"),
         (6, "6, A,x,106"), (7, "7,A,x,99999999999999999999"), (8, "8,A,x,9223372036854775807"),
         (9, "9,A,x,-5"), (10, None), (11, "11,A,z,-1")]


def test_repeat_stream_resumes_with_each_plates_last_time(spark, scratch_dir):
    src, out, state = (os.path.join(scratch_dir, d) for d in ("src", "out", "state"))
    schema = "msg_offset long, value string"
    for part in (LINES[:1], LINES[1:]):
        add_file(spark, src, part, schema)
        query = topics.run_repeat_violations(folder_stream(spark, src, schema),
                                             topics.batch_folders(out), state, available_now=True)
        assert query.awaitTermination(120)
    assert rows(spark.read.parquet(out).drop("batch_id")) == [
        ("repeat", 2, "A", "y", 105, None), ("repeat", 5, "A", "x", 106, None),
        ("repeat", 11, "A", "z", -1, None)]


MIXED = [(1, '{"monitor_id":"7","action_time":5,"car":"A,B","speed":"60.5","road_id":"3"}'),
         (2, '{"monitorId":"7","actionTime":"5000","speed":60}'), (3, "1, C ,x,5"), (4, "1,C,x"),
         (5, None), (6, '{"monitor_id":"7","action_time":"soon","speed":99}'), (7, ""), (8, "-1,,x,-5,y")]
ROUTES = [(1, "reading", "A,B", True), (2, "reading", None, False), (3, "violation", " C ", False),
          (4, "unreadable", None, False), (5, "unreadable", None, False),
          (6, "unreadable", None, False), (7, "unreadable", None, False), (8, "violation", "", False)]


def test_router_stream_feeds_its_outputs(spark, scratch_dir):
    src, topic, monitor, bad, state = (os.path.join(scratch_dir, d)
                                       for d in ("src", "topic", "monitor", "bad", "state"))
    schema = "msg_offset long, value string"
    for part in (MIXED[:3], MIXED[3:]):
        add_file(spark, src, part, schema)
        query = topics.run_topic_router(folder_stream(spark, src, schema),
                                        *map(topics.batch_folders, (topic, monitor, bad)), state,
                                        available_now=True)
        assert query.awaitTermination(120)
    sent = [v for n, v in MIXED if ROUTES[n - 1][1] != "unreadable"]
    assert sorted(r["value"] for r in spark.read.parquet(topic).collect()) == sorted(sent)
    assert rows(spark.read.parquet(monitor).drop("batch_id")) == [(1, "7", "3", 60, None)]
    assert [r[0] for r in rows(spark.read.parquet(bad))] == [4, 5, 6, 7]


def test_replayed_rows_are_inserted_once_with_generated_ids():
    db = duckdb.connect()
    db.execute("CREATE SEQUENCE ids; CREATE TABLE alerts (id BIGINT DEFAULT nextval('ids'), n INT, car TEXT)")
    db.execute("CREATE TABLE stage AS SELECT * FROM (VALUES (1, 'A'), (2, NULL)) v(n, car)")
    for _ in range(2):
        db.execute(insert_new_statement("alerts", "stage", ["n"], ["n", "car"]))
    assert db.execute("SELECT n, car FROM alerts ORDER BY n").fetchall() == [(1, "A"), (2, None)]
    assert db.execute("SELECT count(DISTINCT id) FROM alerts").fetchone() == (2,)


@pytest.fixture()
def plate_tables(spark, scratch_dir):
    """A table folder with the given readings (id, time, monitor, plate) and violation lines."""
    def write(readings, lines=()):
        table = spark.createDataFrame(readings, "reading_id long, action_time long, monitor_id string, car string")
        none = F.lit(None)
        (table.withColumn("camera_id", none.cast("string")).withColumn("speed", none.cast("double"))
         .withColumn("road_id", F.lit("1")).withColumn("area_id", F.lit("2"))
         .withColumn("arrival_time", F.timestamp_seconds("action_time"))
         .write.parquet(f"{scratch_dir}/speed_readings.parquet"))
        (spark.createDataFrame(list(lines), "msg_offset long, value string")
         .withColumn("msg_partition", F.lit(0)).withColumn("msg_time", F.timestamp_seconds(F.lit(0)))
         .write.parquet(f"{scratch_dir}/violation_messages.parquet"))
        return scratch_dir
    return write


def test_distinct_cars_are_grouped_by_tasks_of_bounded_size(spark, plate_tables, monkeypatch):
    monkeypatch.setattr(readings, "GROUPED_ROWS", 2)
    folder = plate_tables([(1, 0, "a", "A"), (1, 0, "a", "A"), (2, 5, "a", "A"), (3, 6, "a", "B"), (4, 90000, "a", ""),
                           (5, 90000, "b", "B")])
    got = readings.distinct_cars_per_monitor_day(spark, folder)
    assert rows(got.select("monitor_id", "distinct_cars", "readings"), "monitor_id") == [("a", 2, 3), ("b", 1, 1)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert ", 4), REPARTITION_BY_NUM" in plan
