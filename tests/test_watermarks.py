"""Which windows a stream emits, and which late rows it drops, under a watermark.

All rows here are made up for the tests; each file is one micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from streamkit.operators.windows import tumble, with_event_time
from tests.streams import write_chunks

UTC = dt.timezone.utc


def _stream_sums(spark, folder, rows, delay, names, key):
    schema = pa.schema([(names[0], pa.int64()), (names[1], pa.timestamp("us", tz="UTC")),
                        (names[2], pa.int64())])
    for i, r in enumerate(rows):
        write_chunks(pa.Table.from_pylist([dict(zip(names, r))], schema), folder, 1,
                     start_time=1_700_000_000.0 + i, prefix=f"row{i:03d}")
    stream = (spark.readStream.schema(f"{names[0]} BIGINT, {names[1]} TIMESTAMP, {names[2]} BIGINT")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    sums = tumble(with_event_time(stream, names[1], delay), "event_time", [key],
                  [F.sum(names[2]).alias("total")], "10 minutes")
    table = f"out_{os.path.basename(folder)}"
    q = (sums.writeStream.format("memory").queryName(table).outputMode("append")
         .option("checkpointLocation", folder + "_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    return {(r[key], r.window_start.strftime("%H:%M")): r.total for r in spark.table(table).collect()}


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_windows_emitted_with_one_minute_delay(spark, scratch_dir):
    rows = [(7, t("2025-05-04T08:14:50"), 5), (8, t("2025-05-04T08:11:05"), 9),
            (7, t("2025-05-04T08:16:30"), 12), (9, t("2025-05-04T08:21:10"), 3),
            (7, t("2025-05-04T08:26:40"), 6), (7, t("2025-05-04T08:30:15"), 8)]
    got = _stream_sums(spark, os.path.join(scratch_dir, "gates"), rows, "1 minute",
                       ["id", "date", "cars"], "id")
    # The watermark stops at 08:29:15, so only the 08:10 windows are final.
    assert got == {(7, "08:10"): 17, (8, "08:10"): 9}


def test_a_late_row_counts_only_while_its_window_is_open(spark, scratch_dir):
    on_time = [(3, t("2025-05-04T09:41:20"), 6), (3, t("2025-05-04T09:44:05"), 2),
               (3, t("2025-05-04T09:47:30"), 4), (3, t("2025-05-04T09:51:45"), 9)]
    late = (3, t("2025-05-04T09:46:10"), 7)
    closer = (3, t("2025-05-04T10:05:00"), 1)
    # Right after 09:51:45 the watermark is exactly 09:51:45: the 09:40 window is still open.
    got = _stream_sums(spark, os.path.join(scratch_dir, "a"), on_time + [late, closer],
                       "0 seconds", ["lane", "seen", "cars"], "lane")
    assert got[(3, "09:40")] == 19
    # One more batch before the late row moves the watermark past 09:50: it is dropped.
    got = _stream_sums(spark, os.path.join(scratch_dir, "b"),
                       on_time + [(3, t("2025-05-04T09:52:30"), 0), late, closer],
                       "0 seconds", ["lane", "seen", "cars"], "lane")
    assert got[(3, "09:40")] == 12


def test_replay_model_matches_a_real_stream(spark, sf0001, scratch_dir):
    import pyarrow.compute as pc

    from streamkit.plans.lateness import late_aware_window_emission
    from tests.streams import sorted_table

    day = 86400
    table = sorted_table(sf0001, "purchase_events", "arrival_time")
    table = table.filter(pc.is_valid(table["event_time"]))
    arrival_day = pc.divide(pc.cast(table["arrival_time"], pa.int64()), day * 1_000_000)
    folder = os.path.join(scratch_dir, "by_day")
    for i, d in enumerate(sorted(set(arrival_day.to_pylist()))):
        part = table.filter(pc.equal(arrival_day, d))
        write_chunks(part, folder, 1, start_time=1_700_000_000.0 + i, prefix=f"day{i:03d}")
    stream = (spark.readStream.schema("purchase_id BIGINT, username STRING, price INT, "
                                      "event_time TIMESTAMP, arrival_time TIMESTAMP")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    sums = tumble(with_event_time(stream, "event_time", "1 minute"), "event_time", ["username"],
                  [F.sum("price").cast("bigint").alias("total_price")], "10 minutes")
    q = (sums.writeStream.format("memory").queryName("emitted").outputMode("append")
         .option("checkpointLocation", folder + "_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    live = {(r.username, r.window_start): r.total_price for r in spark.table("emitted").collect()}
    replay = late_aware_window_emission(spark, sf0001, delay_seconds=60, trigger_seconds=day)
    emitted = {(r.username, r.window_start): r.total_price
               for r in replay.where(F.col("emitted_at").isNotNull()).collect()}
    assert len(live) > 0 and live == emitted
