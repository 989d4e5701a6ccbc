"""More stream forms: SQL over a JSON topic, top-N, cumulative windows, window joins."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from streamkit.operators.ingest import ingest_delimited, ingest_json, json_table
from streamkit.operators.joins import window_join
from streamkit.operators.windows import count_by_window, cumulate, with_event_time
from streamkit.plans import messages, purchases
from streamkit.sources.streams import kafka_payload
from streamkit.sources.tables import SCHEMAS
from streamkit.streaming import jobs
from tests.oracle import assert_frames_match
from tests.streams import sorted_table, write_chunks

TOP_PAGES_SQL = """
SELECT page_id, cnt, CAST(rn AS INT) AS rn, window_start, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC NULLS LAST, page_id)
         AS rn
  FROM (SELECT window.start AS window_start, window.end AS window_end, page_id,
               CAST(sum(clicks) AS BIGINT) AS cnt
        FROM clicks WHERE page_id IS NOT NULL GROUP BY window(ts, '1 hour'), page_id))
WHERE rn <= 2
"""


def test_sql_over_a_json_topic(spark, sf0001):
    clicks = spark.read.parquet(f"{sf0001}/page_clicks.parquet")
    raw = kafka_payload(clicks.select("ts", "page_id", "clicks"))
    json_table(raw, "clicks", "ts TIMESTAMP, page_id INT, clicks INT", "ts", "10 seconds")
    got = spark.sql(TOP_PAGES_SQL).toPandas()
    assert_frames_match(got, purchases.hourly_top_pages(spark, sf0001).toPandas())


def test_ingest_error_modes(spark):
    # Made-up messages: one good, one with a bad number, one not JSON.
    raw = spark.createDataFrame([('{"a": "7", "b": "x"}',), ('{"a": "z"}',), ("oops",),
                                 ('{"A": 3}',)], "value string")
    kept = ingest_json(raw, "a INT, b STRING", aliases={"a": "A"}, on_error="drop").collect()
    assert sorted((r.a, r.b) for r in kept) == [(3, None), (7, "x")]
    assert ingest_json(raw, "a INT, b STRING", on_error="keep").count() == 4
    with pytest.raises(Exception):
        ingest_json(raw, "a INT, b STRING").collect()
    empty = spark.createDataFrame([(None,)], "value string")
    assert ingest_json(empty, "a INT", on_error="drop").count() == 0
    assert ingest_json(empty, "a INT", on_error="keep").count() == 1
    with pytest.raises(Exception):
        ingest_json(empty, "a INT").collect()
    lines = spark.createDataFrame([("1,a,2023-01-22 10:25:22,10",), ("2,b",), (" 3,c,x,4",)],
                                  "value string")
    typed = ingest_delimited(lines, "id INT, name STRING, date TIMESTAMP, age BIGINT",
                             on_error="drop").collect()
    assert [(r.id, r.name, r.age) for r in typed] == [(1, "a", 10)]


def test_arrival_counts(spark):
    ts = [dt.datetime(2024, 1, 1, 10, 0, 10, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 1, 1, 10, 0, 40, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([("t", t) for t in ts], "value string, at timestamp")
    slide = count_by_window(df, ["value"], "1 minute", "30 seconds", time="at")
    got = sorted((r.window_start.strftime("%H:%M:%S"), r["count"]) for r in slide.collect())
    assert got == [("09:59:30", 1), ("10:00:00", 2), ("10:00:30", 1)]
    assert count_by_window(df, ["value"], "30 seconds").count() >= 1


def _with_sentinel(table, time_col, src, value):
    # A made-up row far in the future closes every real window.
    one = table.slice(0, 1)
    one = one.set_column(one.schema.get_field_index(time_col), time_col,
                         pa.array([value], one.schema.field(time_col).type))
    write_chunks(one, src, 1, start_time=1_900_000_000.0, prefix="sentinel")


def test_streaming_top_pages(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "page_clicks", "ts")
    write_chunks(table, src, 3)
    last = pc.max(table["ts"]).as_py()
    _with_sentinel(table, "ts", src, last + dt.timedelta(days=30))
    out = []
    stream = spark.readStream.schema(SCHEMAS["page_clicks"]).option("maxFilesPerTrigger", 1).parquet(src)
    q = jobs.run_window_top_n(stream, "ts", "page_id", "clicks", "1 hour", 2, "10 seconds",
                              lambda b, _: out.append(b.toPandas()),
                              os.path.join(scratch_dir, "ckpt"), available_now=True)
    q.awaitTermination()
    import pandas as pd
    got = pd.concat(out)[["page_id", "cnt", "rn", "window_start", "window_end"]]
    got = got[got.page_id.notna()]
    want = purchases.hourly_top_pages(spark, sf0001).toPandas()
    assert_frames_match(got, want)


def test_streaming_day_to_date_windows(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "purchase_events", "arrival_time")
    table = table.filter(pc.is_valid(table["event_time"]))
    write_chunks(table, src, 3)
    last = pc.max(table["event_time"]).as_py()
    _with_sentinel(table, "event_time", src, last + dt.timedelta(days=30))
    stream = (spark.readStream.schema(SCHEMAS["purchase_events"]).option("maxFilesPerTrigger", 1)
              .parquet(src))
    # The sentinel moves the watermark; its own windows are left out below.
    timed = with_event_time(stream, "event_time", "3 seconds")
    win = cumulate(timed, "event_time", ["username"],
                   [F.count(F.lit(1)).alias("cnt"), F.sum("price").cast("bigint").alias("total_price")],
                   "1 hour", "1 day")
    q = (win.writeStream.format("memory").queryName("d2d").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("d2d").where(F.col("window_end") <= F.lit(last) + F.expr("INTERVAL 1 DAY"))
    want = purchases.purchase_day_to_date_totals(spark, sf0001)
    sentinel_user = table["username"][0].as_py()
    cols = ["username", "window_start", "window_end", "cnt", "total_price"]
    got = got.select(*cols).toPandas()
    want = want.toPandas()
    # Rows of the sentinel's own day are beyond the last real day.
    got = got[~((got.username == sentinel_user) & (got.window_start > want.window_start.max()))]
    assert_frames_match(got, want)


def test_streaming_window_join(spark, sf001, scratch_dir):
    left_src, right_src = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "r")
    write_chunks(sorted_table(sf001, "speed_readings", "arrival_time"), left_src, 2)
    write_chunks(sorted_table(sf001, "violation_messages", "msg_offset"), right_src, 2)
    left = (spark.readStream.schema(SCHEMAS["speed_readings"]).parquet(left_src)
            .withWatermark("arrival_time", "1 hour")
            .where(F.col("car").isNotNull() & (F.col("car") != ""))
            .select("reading_id", "car", "arrival_time"))
    lines = spark.readStream.schema(SCHEMAS["violation_messages"]).parquet(right_src)
    from streamkit.operators.ingest import parse_violation_lines
    right = (parse_violation_lines(lines.withWatermark("msg_time", "1 hour"), require_64_bit=False)
             .where(F.col("_reason").isNull() & (F.col("car") != ""))
             .select("msg_offset", "car", "violation", "msg_time"))
    pairs = window_join(left, right, "car", "arrival_time", "msg_time", 10, 5)
    q = (pairs.select("car", "window_start", "reading_id", "msg_offset", "violation")
         .writeStream.format("memory").queryName("wj").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("wj").toPandas()
    want = messages.reading_violation_window_join(spark, sf001).toPandas()
    assert len(want) > 0
    assert_frames_match(got, want)


def test_search_term_lines_from_a_stream(spark, sf0001, scratch_dir):
    from streamkit.operators.windows import hop, report_line, ts_text
    from streamkit.plans import search

    src = os.path.join(scratch_dir, "src")
    table = sorted_table(sf0001, "search_terms", "arrival_time")
    write_chunks(table, src, 3)
    last = pc.max(table["arrival_time"]).as_py()
    _with_sentinel(table, "arrival_time", src, last + dt.timedelta(days=1))
    stream = (spark.readStream.schema(SCHEMAS["search_terms"]).option("maxFilesPerTrigger", 1)
              .parquet(src).where(F.col("value").isNotNull()))
    timed = with_event_time(stream, "arrival_time", "0 seconds")
    counts = hop(timed, "event_time", [F.col("value").alias("term")],
                 [F.count(F.lit(1)).alias("term_count")], "1 minute", "30 seconds")
    lines = counts.select("window_start", "window_end", "term", "term_count",
                          report_line(ts_text("window_start"), ts_text("window_end"),
                                      F.col("term"), F.col("term_count")).alias("line"))
    q = (lines.writeStream.format("memory").queryName("term_lines").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("term_lines").where(F.col("window_end") <= F.lit(last) + F.expr("INTERVAL 1 MINUTE"))
    want = search.search_term_sliding_counts(spark, sf0001)
    assert_frames_match(got.toPandas(), want.toPandas())
