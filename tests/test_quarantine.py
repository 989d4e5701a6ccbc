"""Ingest splits every message into the typed table or the quarantine, never both."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamkit.plans import messages, readings


def test_reading_messages_split_exactly(spark, sf001):
    good = messages.ingest_reading_messages(spark, sf001)
    bad = messages.reading_message_quarantine(spark, sf001)
    total = spark.read.parquet(f"{sf001}/reading_messages.parquet").count()
    assert good.count() + bad.count() == total
    assert good.join(bad, "msg_offset").count() == 0
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "not_object", "no_time", "bad_time", "no_monitor"}
    assert {"null_value", "not_object"} <= reasons


def test_violation_lines_split_exactly(spark, sf001):
    good = messages.ingest_violation_messages(spark, sf001)
    bad = messages.violation_quarantine(spark, sf001)
    total = spark.read.parquet(f"{sf001}/violation_messages.parquet").count()
    assert good.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_fault_quarantine_agrees_with_report(spark, sf001):
    q = readings.reading_fault_quarantine(spark, sf001)
    report = readings.reading_quality_report(spark, sf001).agg(
        F.sum("null_speed").alias("n")).first().n
    assert q.where(F.col("reason") == "null_speed").count() == report


def test_jobs_run_on_odd_rows(spark, odd_dir):
    # Nulls, repeated rows and repeated keys must not break any job.
    for job in (readings.car_trip_sessions, readings.road_speed_percentiles,
                readings.reading_quality_report, messages.repeat_offender_counts,
                messages.ingest_reading_messages):
        job(spark, odd_dir).count()
