"""Stream sinks: split ingest, upserts across restarts, text folders, refreshed dimensions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from streamkit.operators.ingest import ingest_json_readings
from streamkit.plans import messages, readings, search
from streamkit.sources import jdbc
from streamkit.sources.streams import read_text_folder, write_console
from streamkit.sources.tables import SCHEMAS
from streamkit.streaming import jobs
from tests.oracle import assert_frames_match
from tests.streams import sorted_table, write_chunks


def test_split_ingest_resumes_without_repeats(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "reading_messages", "msg_offset")
    half = table.num_rows // 2
    write_chunks(table.slice(0, half), src, 2)
    good, bad, ckpt = (os.path.join(scratch_dir, n) for n in ("good", "bad", "ckpt"))

    def run():
        stream = (spark.readStream.schema(SCHEMAS["reading_messages"])
                  .option("maxFilesPerTrigger", 1).parquet(src))
        jobs.run_split_ingest(stream, ingest_json_readings, good, bad, ckpt,
                              available_now=True).awaitTermination()

    run()
    write_chunks(table.slice(half), src, 2, start_time=1_800_000_000.0, prefix="later")
    run()
    got = spark.read.parquet(good).drop("batch_id")
    want = messages.ingest_reading_messages(spark, sf0001)
    assert_frames_match(got.toPandas(), want.toPandas())
    assert (spark.read.parquet(bad).count()
            == messages.reading_message_quarantine(spark, sf0001).count())


def test_word_count_over_a_text_folder(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "text")
    os.makedirs(src)
    values = [r.value for r in spark.read.parquet(f"{sf0001}/search_terms.parquet")
              .where("value IS NOT NULL AND value NOT LIKE '%\\n%' AND value NOT LIKE '%\\r%'")
              .collect()]
    for i in range(3):
        with open(os.path.join(src, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(values[i::3]) + "\n")
    lines = read_text_folder(spark, src, max_files_per_trigger=1)
    q = (search.word_count(lines).writeStream.format("memory").queryName("wc")
         .outputMode("complete").option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    want = search.word_count(spark.createDataFrame([(v,) for v in values], "value string"))
    assert_frames_match(spark.table("wc").toPandas(), want.toPandas())


def test_refreshing_dimension_reloads_when_stale(spark, sf0001):
    calls = []
    now = [0.0]

    def load():
        calls.append(now[0])
        return spark.read.parquet(f"{sf0001}/monitor_limits.parquet")

    dim = jobs.RefreshingDimension(load, refresh_seconds=10, clock=lambda: now[0])
    first = dim.current()
    now[0] = 5.0
    assert dim.current() is first
    now[0] = 10.5
    assert dim.current() is not first
    assert calls == [0.0, 10.5]


def test_refreshing_lookup_enriches_every_row(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_chunks(sorted_table(sf0001, "speed_readings", "arrival_time"), src, 2)
    out = []
    dim = jobs.RefreshingDimension(lambda: spark.read.parquet(f"{sf0001}/monitor_limits.parquet"))
    stream = spark.readStream.schema(SCHEMAS["speed_readings"]).parquet(src)
    jobs.refreshing_lookup(stream, dim, lambda b, _: out.append(b.count()),
                           os.path.join(scratch_dir, "ckpt"), available_now=True).awaitTermination()
    assert sum(out) == spark.read.parquet(f"{sf0001}/speed_readings.parquet").count()


def test_console_prints_a_table(spark, capsys):
    write_console(spark.createDataFrame([(1, "a")], "n int, s string"), 20)
    printed = capsys.readouterr().out.split()
    assert "|n" in printed and "|1" in printed


def test_late_split_matches_a_replay_and_resumes(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "speed_readings", "arrival_time")
    chunks, delay = 6, 600
    size = -(-table.num_rows // chunks)
    write_chunks(table.slice(0, 3 * size), src, 3)
    on_time, late, ckpt = (os.path.join(scratch_dir, n) for n in ("on", "late", "ckpt"))

    def run():
        stream = (spark.readStream.schema(SCHEMAS["speed_readings"])
                  .option("maxFilesPerTrigger", 1).parquet(src))
        jobs.run_late_split(stream, F.col("action_time") * 1_000_000, delay, on_time, late,
                            ckpt, available_now=True).awaitTermination()

    run()
    later = table.slice(3 * size)
    for i in range(3):
        write_chunks(later.slice(i * size, size), src, 1, start_time=1_800_000_000.0 + i,
                     prefix=f"later{i}")
    run()
    # Plain replay: one micro-batch per file, watermark from earlier batches only.
    ids, times = table["reading_id"].to_pylist(), table["action_time"].to_pylist()
    top, want_late = None, set()
    for b in range(chunks):
        part = range(b * size, min((b + 1) * size, table.num_rows))
        mark = None if top is None else top - delay
        want_late |= {ids[i] for i in part if mark is not None and times[i] <= mark}
        batch_top = max(times[i] for i in part)
        top = batch_top if top is None else max(top, batch_top)
    late_rows = spark.read.parquet(late)
    assert {r.reading_id for r in late_rows.collect()} == want_late and len(want_late) > 0
    assert spark.read.parquet(on_time).count() + late_rows.count() == table.num_rows


def test_write_once_skips_a_finished_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out", "batch_id=0")
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    jobs.write_once(rows, path)
    jobs.write_once(rows, path)
    assert spark.read.parquet(path).count() == 2


def test_live_minute_counts_upsert_in_update_mode(spark, sf0001, scratch_dir):
    url = f"jdbc:derby:memory:min{uuid.uuid4().hex[:8]};create=true"
    jdbc._execute(spark, url, ['CREATE TABLE live_counts ("monitor_id" VARCHAR(64), '
                               '"minute_start" TIMESTAMP, "readings" BIGINT, "max_speed" DOUBLE, '
                               '"monitor_id_hex" VARCHAR(256), '
                               'PRIMARY KEY ("monitor_id_hex", "minute_start"))'])
    src = os.path.join(scratch_dir, "src")
    write_chunks(sorted_table(sf0001, "speed_readings", "arrival_time"), src, 4)
    stream = (spark.readStream.schema(SCHEMAS["speed_readings"])
              .option("maxFilesPerTrigger", 1).parquet(src))
    live = readings.minute_counts(stream)

    def write(batch):
        jdbc.upsert_jdbc(batch, url, "live_counts", ["monitor_id", "minute_start"],
                         column_types="monitor_id VARCHAR(64)", exact_keys=True)

    jobs.run_upsert(live, os.path.join(scratch_dir, "ckpt"), write,
                    ["monitor_id", "minute_start"], available_now=True).awaitTermination()
    got = jdbc.read_jdbc(spark, url, "live_counts",
                         columns=["monitor_id", "minute_start", "readings", "max_speed"])
    want = readings.stream_monitor_minute_counts(spark, sf0001)
    assert_frames_match(got.toPandas(), want.toPandas())
