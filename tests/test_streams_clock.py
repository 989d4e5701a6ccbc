"""Alarms raised by the clock on a stream that falls silent."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from streamkit.plans.readings import camera_outage_alarms
from streamkit.streaming import jobs

SCHEMA = pa.schema([("monitor_id", pa.string()), ("arrival_time", pa.timestamp("us", "UTC"))])


def test_an_alarm_comes_without_a_further_message_and_is_cleared_by_one(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)

    def send(name, *monitors):
        # Made-up readings that arrive now.
        now = datetime.now(timezone.utc)
        pq.write_table(pa.table([list(monitors), [now] * len(monitors)], schema=SCHEMA), f"{scratch_dir}/{name}")
        os.rename(f"{scratch_dir}/{name}", f"{src}/{name}")
        return now

    stream = spark.readStream.schema("monitor_id string, arrival_time timestamp").parquet(src)
    alarms = []
    query = (jobs.outage_alarms_stream(stream, 12).writeStream.outputMode("update").trigger(processingTime="1 second")
             .foreachBatch(lambda rows, _: alarms.extend(rows.collect()))
             .option("checkpointLocation", f"{scratch_dir}/ckpt").start())

    def wait_for(count):
        end = time.monotonic() + 120
        while len(alarms) < count and time.monotonic() < end and query.isActive:
            time.sleep(0.3)
        assert len(alarms) == count, query.exception()

    first = send("a.parquet", "m1", "m1")
    wait_for(1)
    second = send("b.parquet", "m1")
    wait_for(2)
    query.stop()
    utc = [[getattr(a, c) and getattr(a, c).astimezone(timezone.utc) for c in ("last_arrival", "raised_at", "cleared_at")]
           for a in alarms]
    assert utc == [[first, first + timedelta(seconds=12), None], [first, first + timedelta(seconds=12), second]]


def test_alarms_of_a_table_end_with_its_clock(spark, scratch_dir):
    # Made-up arrivals in minutes: exactly 30 apart, 31 apart, and silent to the end.
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = [("a", 0), ("a", 30), ("a", 61), ("b", 61), ("c", 31), ("d", 32)]
    spark.createDataFrame([(m, start + timedelta(minutes=t)) for m, t in rows], "monitor_id string, arrival_time timestamp") \
        .write.parquet(f"{scratch_dir}/speed_readings.parquet")
    got = camera_outage_alarms(spark, scratch_dir).collect()
    minutes = {(r.monitor_id, *((t.astimezone(timezone.utc) - start).seconds // 60 if t else None for t in r[1:]))
               for r in got}
    assert minutes == {("a", 30, 60, 61), ("c", 31, 61, None)}
