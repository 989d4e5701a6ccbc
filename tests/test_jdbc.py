"""Database round trips on embedded, in-memory Derby (no server is started)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from streamkit.plans import cities, limits
from streamkit.sources import jdbc
from streamkit.sources.tables import SCHEMAS
from streamkit.streaming import jobs
from tests.oracle import assert_frames_match
from tests.streams import sorted_table, write_chunks


# The city text may end in a space, so the key is its exact hex form.
CITY_TABLE = ('CREATE TABLE city_temperature ("city" VARCHAR(200), "max_temperature" VARCHAR(200), '
              '"city_hex" VARCHAR(800) PRIMARY KEY)')


def _url():
    return f"jdbc:derby:memory:sk{uuid.uuid4().hex[:8]};create=true"


def test_append_then_parallel_scan(spark, sf001):
    url = _url()
    dim = spark.read.parquet(os.path.join(sf001, "monitor_limits.parquet"))
    keyed = dim.withColumn("row_no", F.monotonically_increasing_id())
    jdbc.append_jdbc(keyed.select("row_no", "monitor_id"), url, "t_monitor_info",
                     column_types="monitor_id VARCHAR(32)")
    back = jdbc.read_jdbc(spark, url, "t_monitor_info", columns=["monitor_id"],
                          partition_column="row_no", lower=0, upper=1 << 33, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert_frames_match(back.toPandas(), limits.monitor_info_scan(spark, sf001).toPandas())


def test_upsert_is_idempotent(spark, sf001):
    url = _url()
    jdbc._execute(spark, url, [CITY_TABLE])
    want = cities.city_max_temperature_upsert(spark, sf001).where(
        F.col("max_temperature").isNotNull())
    for _ in range(2):
        jdbc.upsert_jdbc(want, url, "city_temperature", ["city"],
                         column_types="city VARCHAR(200), max_temperature VARCHAR(200)",
                         exact_keys=True)
    back = jdbc.read_jdbc(spark, url, "city_temperature", columns=["city", "max_temperature"])
    assert_frames_match(back.toPandas(), want.toPandas())


def test_stream_upsert_ends_equal_to_batch(spark, sf0001, scratch_dir):
    url = _url()
    jdbc._execute(spark, url, [CITY_TABLE])
    src = os.path.join(scratch_dir, "src")
    write_chunks(sorted_table(sf0001, "city_temperatures", "msg_offset"), src, 4)
    stream = (spark.readStream.schema(SCHEMAS["city_temperatures"])
              .option("maxFilesPerTrigger", 1).parquet(src))
    running = stream.groupBy("city").agg(F.max("temperature").alias("max_temperature"))

    def write(batch):
        jdbc.upsert_jdbc(batch.where(F.col("max_temperature").isNotNull()), url,
                         "city_temperature", ["city"],
                         column_types="city VARCHAR(200), max_temperature VARCHAR(200)",
                         exact_keys=True)

    q = jobs.run_upsert(running, os.path.join(scratch_dir, "ckpt"), write, ["city"],
                        available_now=True)
    q.awaitTermination()
    back = jdbc.read_jdbc(spark, url, "city_temperature", columns=["city", "max_temperature"])
    want = cities.city_max_temperature_upsert(spark, sf0001).where(
        F.col("max_temperature").isNotNull())
    assert_frames_match(back.toPandas(), want.toPandas())


def test_merge_statement_dialects():
    std = jdbc.merge_statement("t", "s", ["k"], ["k", "v"])
    assert std.startswith('MERGE INTO t t USING s s ON t."k" = s."k"')
    my = jdbc.merge_statement("t", "s", ["k"], ["k", "v"], dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE `v` = VALUES(`v`)" in my
