"""Validation, replays and long inputs: what must be rejected, kept or left unchanged.

All messages and rows here are made up for the tests, broken ones included.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from streamkit.functions.text import split_dropping_trailing
from streamkit.operators.graph import connected_components
from streamkit.operators.ingest import ingest_delimited, parse_reading_messages, parse_violation_lines, with_json_object
from streamkit.operators.joins import window_join
from streamkit.operators.sequence import repeat_within
from streamkit.sources import jdbc
from streamkit.streaming import jobs


def one_column(df, name):
    return [r[name] for r in df.collect()]


def test_line_breaks_do_not_hide_at_the_end_of_a_number(spark):
    lines = ["1,car,x,100", "1,car,x,100\r", "1,car,x,100\n", "1\n,car,x,100", "-1,car,x,-5"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "msg_offset long, value string")
    assert one_column(parse_violation_lines(df).orderBy("msg_offset"), "_reason") == [
        None, "bad_time", "bad_time", "bad_id", None]


def test_tokens_keep_line_breaks(spark):
    df = spark.createDataFrame([("a \n",)], "t string")
    assert df.select(split_dropping_trailing("t").alias("p")).first()["p"] == ["a", "\n"]


def test_delimited_numbers_are_not_trimmed(spark):
    df = spark.createDataFrame([("1,2",), (" 1,2",), ("1,2\n",), ("1,2d",)], "value string")
    got = ingest_delimited(df, "a INT, b DOUBLE", on_error="keep").collect()
    assert [tuple(r) for r in got] == [(1, 2.0), (None, 2.0), (1, None), (1, None)]


def test_delimited_times_need_a_whole_date(spark):
    df = spark.createDataFrame([("2023",), ("2023-01-02 03:04:05",)], "value string")
    got = one_column(ingest_delimited(df, "t TIMESTAMP", on_error="keep"), "t")
    assert got[0] is None and got[1] is not None


@pytest.mark.parametrize(("message", "speed"), [
    ('{"speed": 67.40}', "67.40"), ('{"speed":1e2,"car":"x"}', "1e2"),
    ('{"speed": 12345678.9 }', "12345678.9"), ('{"speed":"70"}', "70"), ('{"speed": null}', None),
    ('{"note":"a \\": 5, b", "speed":-7}', "-7"), ('{"a":{"b":1},"speed":3}', "3")])
def test_json_numbers_keep_their_text(spark, message, speed):
    df = with_json_object(spark.createDataFrame([(message,)], "value string"))
    row = df.select(F.col("_j").isNotNull().alias("ok"), F.col("_j")["speed"].alias("speed")).first()
    assert (row.ok, row.speed) == (True, speed)


@pytest.mark.parametrize("message", [
    '{"speed":70} x', '{"speed":70}{"speed":71}', '{"speed":70},{"speed":71}', "{'speed':70}",
    '{"speed":1.2.3}', '{"speed":70', "[1]", "70", "null", "", "text", None])
def test_only_whole_json_objects_are_read(spark, message):
    df = with_json_object(spark.createDataFrame([(message,)], "value string"))
    assert df.first()["_j"] is None


def test_non_numeric_speeds_become_null(spark):
    rows = [(i, f'{{"action_time":1,"monitor_id":"m","speed":"{s}"}}')
            for i, s in enumerate(["80d", "NaN", "Infinity", "80.5", "8e1"])]
    df = parse_reading_messages(spark.createDataFrame(rows, "msg_offset long, value string"))
    assert one_column(df.orderBy("msg_offset"), "speed") == [None, None, None, 80.5, 80.0]


def test_extreme_times_neither_stop_nor_flag(spark):
    rows = [(1, "p", 9223372036854775807), (2, "p", -5), (3, "p", 0), (4, "p", -9223372036854775808)]
    df = spark.createDataFrame(rows, "o long, k string, t long")
    got = repeat_within(df, ["k"], "t", "o", 5).orderBy("o")
    assert one_column(got, "_repeat") == [False, False, True, False]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)],
                                  "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_an_interrupted_write_adds_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out", "batch_id=0")
    df = spark.range(3)
    hidden = os.path.join(scratch_dir, "out", ".batch_id=0-interrupted")
    spark.range(2).write.parquet(hidden)  # what a failure leaves behind
    for _ in range(2):
        jobs.write_once(df, path)
    assert spark.read.parquet(path).count() == 3
    assert spark.read.parquet(os.path.dirname(path)).count() == 3


def test_replaying_a_part_never_lowers_a_maximum(spark):
    url = f"jdbc:derby:memory:sk{uuid.uuid4().hex[:8]};create=true"
    jdbc._execute(spark, url, ['CREATE TABLE top ("city" VARCHAR(9) PRIMARY KEY, "t" VARCHAR(9))'])
    for rows in ([("a", "30"), ("b", "9")], [("a", "12")], [("b", "91"), ("c", "1")]):
        jdbc.upsert_jdbc(spark.createDataFrame(rows, "city string, t string"), url, "top", ["city"],
                         column_types="city VARCHAR(9), t VARCHAR(9)", greatest="t")
    back = jdbc.read_jdbc(spark, url, "top").collect()
    assert sorted(map(tuple, back)) == [("a", "30"), ("b", "91"), ("c", "1")]


def test_window_join_state_stops_growing(spark, scratch_dir):
    schema = "k string, at timestamp"
    for side in ("left", "right"):
        for day in range(5):
            rows = [(f"k{i}", day * 86400 + i) for i in range(20)]
            part = spark.createDataFrame(rows, "k string, s long").select(
                "k", F.timestamp_seconds("s").alias("at"))
            part.coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, side))

    def stream(side, name):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                .parquet(os.path.join(scratch_dir, side)).withColumnRenamed("at", name)
                .withWatermark(name, "1 minute"))

    pairs = window_join(stream("left", "lt"), stream("right", "rt"), "k", "lt", "rt")
    q = (pairs.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch_dir, "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    sizes = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]]
    assert max(sizes) <= 80 and sizes[-1] <= 40
