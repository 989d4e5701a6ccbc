"""Stream forms of the stateful jobs equal their batch forms, across restarts."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamkit.plans import messages, readings, sensors
from streamkit.sources.tables import SCHEMAS
from streamkit.streaming import jobs
from tests.oracle import assert_frames_match
from tests.streams import sorted_table, write_chunks


def _replay(tables_dir, name, folder, chunks, order):
    table = sorted_table(tables_dir, name, order)
    write_chunks(table, folder, chunks)
    return table


def _stream(spark, name, folder, files_per_trigger=1):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def test_running_max_survives_a_restart(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "sensor_readings", "seq")
    cut = table.num_rows // 3
    first, second = table.slice(0, cut), table.slice(cut)
    write_chunks(first, src, 2)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    q = jobs.run_running_max(_stream(spark, "sensor_readings", src), sink, ckpt,
                             available_now=True)
    q.awaitTermination()
    half = spark.read.parquet(sink).count()
    assert half == first.num_rows
    write_chunks(second, src, 3, start_time=1_800_000_000.0, prefix="later")
    q = jobs.run_running_max(_stream(spark, "sensor_readings", src), sink, ckpt,
                             available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(sink)
    want = sensors.sensor_running_max(spark, sf0001)
    assert got.count() == table.num_rows
    assert_frames_match(got.toPandas(), want.toPandas())


def test_fever_history_stream_equals_batch(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _replay(sf0001, "sensor_readings", src, 4, "seq")
    q = (jobs.fever_history_stream(_stream(spark, "sensor_readings", src))
         .writeStream.format("memory").queryName("fever_out")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("fever_out").toPandas()
    want = sensors.sensor_fever_history(spark, sf0001).toPandas()
    assert len(want) > 0
    assert_frames_match(got, want)


def test_repeat_violations_stream_equals_batch(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _replay(sf001, "violation_messages", src, 3, "msg_offset")
    q = (jobs.repeat_violations_stream(_stream(spark, "violation_messages", src))
         .writeStream.format("memory").queryName("repeat_out")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("repeat_out").toPandas()
    want = messages.repeat_plate_violations(spark, sf001).toPandas()
    assert len(want) > 0
    assert_frames_match(got, want)


def test_dedupe_stream_equals_batch(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _replay(sf0001, "speed_readings", src, 3, "arrival_time")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    q = jobs.run_dedupe(_stream(spark, "speed_readings", src), sink, ckpt, available_now=True)
    q.awaitTermination()
    got = spark.read.schema(SCHEMAS["speed_readings"]).parquet(sink).toPandas()
    want = readings.dedupe_speed_readings(spark, sf0001).toPandas()
    assert_frames_match(got, want)


def test_sliding_average_stream_emits_closed_windows(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = _replay(sf0001, "speed_readings", src, 3, "action_time")
    # A made-up reading far in the future closes every real window.
    last = pc.max(table["action_time"]).as_py()
    sentinel = table.slice(0, 1)
    sentinel = sentinel.set_column(sentinel.schema.get_field_index("action_time"), "action_time",
                                   pa.array([last + 10 * 86400], pa.int64()))
    sentinel = sentinel.set_column(sentinel.schema.get_field_index("monitor_id"), "monitor_id",
                                   pa.array(["sentinel"]))
    write_chunks(sentinel, src, 1, start_time=1_900_000_000.0, prefix="sentinel")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    q = jobs.run_average_speed(_stream(spark, "speed_readings", src), sink, ckpt,
                               available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(sink).where(F.col("monitor_id") != "sentinel").toPandas()
    want = readings.monitor_sliding_average_speed(spark, sf0001).toPandas()
    assert_frames_match(got, want)


def test_running_max_with_state_expiry_runs(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _replay(sf0001, "sensor_readings", src, 2, "seq")
    # A day of idle time is far longer than this run, so no state expires here.
    # Processing-time state plans a batch at every trigger to expire entries,
    # so the query never reports "no new data": neither an available-now
    # trigger nor processAllAvailable() returns.  Wait until every input row
    # has its output row (one per input), then stop.
    want = sensors.sensor_running_max(spark, sf0001).toPandas()
    q = (jobs.running_max_stream(_stream(spark, "sensor_readings", src), ttl_ms=86_400_000)
         .writeStream.format("memory").queryName("rm_ttl")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(processingTime="1 second").start())
    deadline = time.monotonic() + 180
    try:
        while spark.table("rm_ttl").count() < len(want) and time.monotonic() < deadline:
            assert q.exception() is None, q.exception()
            time.sleep(1)
    finally:
        q.stop()
    assert_frames_match(spark.table("rm_ttl").toPandas(), want)


def test_running_max_forgets_a_key_after_its_state_expires(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    schema = pa.schema([("seq", pa.int64()), ("sensor_key", pa.string()),
                        ("value", pa.int32()), ("arrival_time", pa.timestamp("us"))])

    def put(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table([list(cols[0]), list(cols[1]), list(cols[2]),
                                 [None] * len(rows)], schema=schema),
                       os.path.join(src, name))

    put("part-0.parquet", [(1, "s1", 40), (2, "s2", 37)])
    q = (jobs.running_max_stream(_stream(spark, "sensor_readings", src), ttl_ms=1_000)
         .writeStream.format("memory").queryName("rm_expired")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(processingTime="1 second").start())

    def wait_for(n):
        deadline = time.monotonic() + 120
        while spark.table("rm_expired").count() < n and time.monotonic() < deadline:
            assert q.exception() is None, q.exception()
            time.sleep(0.5)

    try:
        wait_for(2)
        # Several triggers pass without input for s1, far beyond its 1 s lifetime.
        time.sleep(6)
        put("part-1.parquet", [(3, "s1", 36)])
        wait_for(3)
    finally:
        q.stop()
    got = {r["seq"]: r["running_max"] for r in spark.table("rm_expired").collect()}
    # The earlier max of 40 has expired, so s1 starts over from its new value.
    assert got == {1: 40, 2: 37, 3: 36}
