"""Jobs over body-temperature sensor readings: running max and fever history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.operators.sequence import balanced_buckets, running_max, threshold_history
from streamkit.session import fresh_subdir, stateful_session
from streamkit.sources.tables import read_table, stream_table, table_path
from streamkit.streaming.jobs import run_running_max, saved_maxima

# Rows per bucket of a sensor's arrival-order scan: a sensor with more
# readings than this is scanned in several sequence ranges, in parallel.
SCAN_BUCKET_ROWS = 1_000_000
# The same for the fever history, where every row carries the rows before it:
# a bucket's output grows with the square of its rows.
HISTORY_BUCKET_ROWS = 5_000
FEVER_THRESHOLD = 38
FEVER_MIN_COUNT = 3


def sensors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def _bucketed(df: DataFrame) -> DataFrame:
    return balanced_buckets(df, ["sensor_key"], "seq", SCAN_BUCKET_ROWS)


def sensor_running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading in arrival order, the sensor's largest value so far."""
    s = _bucketed(sensors_table(spark, tables_dir).select("seq", "sensor_key", "value"))
    return running_max(s, ["sensor_key"], ["seq"], "value", "_bucket").drop("_bucket")


def resumable_sensor_running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running maximum a stopped-and-resumed stream emits, over the whole table.

    The stream form (:func:`streamkit.streaming.jobs.run_running_max`) keeps
    one value per sensor in checkpointed state; the union of its runs'
    output equals this single pass.
    """
    return sensor_running_max(spark, tables_dir)


SENSOR_RUNNING_MAX_SQL = """
SELECT seq, sensor_key, value,
       max(value) OVER (PARTITION BY sensor_key ORDER BY seq ROWS UNBOUNDED PRECEDING)
         AS running_max
FROM sensor_readings
"""

RESUMABLE_SENSOR_RUNNING_MAX_SQL = SENSOR_RUNNING_MAX_SQL


def saved_sensor_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest value per sensor, out of the saved state of the running-maximum job.

    The job reads the whole table as a stream, saves its state and stops;
    the rows come from that state.
    """
    run = fresh_subdir(spark, "running-max")
    live = stream_table(stateful_session(spark), table_path(tables_dir, "sensor_readings"), "sensor_readings")
    run_running_max(live, f"{run}/output", f"{run}/state", available_now=True).awaitTermination()
    return saved_maxima(spark, f"{run}/state")


SAVED_SENSOR_MAXIMA_SQL = """
SELECT sensor_key, max(value) AS saved_max FROM sensor_readings WHERE value IS NOT NULL GROUP BY sensor_key
"""


def fever_history(readings: DataFrame, threshold: int = FEVER_THRESHOLD,
                  min_count: int = FEVER_MIN_COUNT) -> DataFrame:
    """From a sensor's ``min_count``-th reading above ``threshold`` on, the list so far.

    Only readings strictly above the threshold take part; others neither
    count nor reset anything.  Each qualifying reading from the
    ``min_count``-th on emits all the sensor's qualifying values so far, in
    arrival order.  Output grows quadratically per sensor, with no cap.
    """
    hist = threshold_history(readings.select("seq", "sensor_key", "value"), ["sensor_key"],
                             "value", "seq", threshold, min_count, HISTORY_BUCKET_ROWS)
    return hist.select("seq", "sensor_key", "history", "history_size")


def sensor_fever_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fever alerts: from a sensor's third reading above 38, its full list of such readings."""
    return fever_history(sensors_table(spark, tables_dir))


SENSOR_FEVER_HISTORY_SQL = """
WITH h AS (SELECT seq, sensor_key,
                  list(value) OVER (PARTITION BY sensor_key ORDER BY seq ROWS UNBOUNDED PRECEDING)
                    AS history
           FROM sensor_readings WHERE value > 38)
SELECT seq, sensor_key, history, CAST(len(history) AS INTEGER) AS history_size
FROM h WHERE len(history) >= 3
"""


def sensor_fever_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings above 38, the alerts and list entries the history job emits.

    The third qualifying ``seq`` is found from at most three candidates per
    sensor and scan bucket (a group limit before the shuffle), so no
    sensor's full list is ever gathered.
    """
    hot = sensors_table(spark, tables_dir).where(F.col("value") > FEVER_THRESHOLD)
    k = FEVER_MIN_COUNT
    first_k = (_bucketed(hot)
               .withColumn("_r", F.row_number().over(
                   Window.partitionBy("sensor_key", "_bucket").orderBy("seq")))
               .where(F.col("_r") <= k)
               .groupBy("sensor_key")
               .agg(F.sort_array(F.collect_list("seq")).alias("_first")))
    totals = hot.groupBy("sensor_key").agg(F.count(F.lit(1)).alias("fever_readings"),
                                           F.max("value").alias("max_value"))
    j = totals.join(first_k, "sensor_key")
    n = F.col("fever_readings")
    return j.select(
        "sensor_key", "fever_readings",
        F.greatest(n - (k - 1), F.lit(0)).alias("alerts"),
        F.when(n >= k, n * (n + 1) / 2 - k * (k - 1) / 2).otherwise(0).cast("bigint")
        .alias("emitted_values"),
        F.get(F.col("_first"), k - 1).alias("first_alert_seq"),
        "max_value")


SENSOR_FEVER_SUMMARY_SQL = """
WITH h AS (SELECT sensor_key, seq, value,
                  row_number() OVER (PARTITION BY sensor_key ORDER BY seq) AS k
           FROM sensor_readings WHERE value > 38)
SELECT sensor_key, count(*) AS fever_readings, greatest(count(*) - 2, 0) AS alerts,
       CASE WHEN count(*) >= 3 THEN count(*) * (count(*) + 1) // 2 - 3 ELSE 0 END
         AS emitted_values,
       max(seq) FILTER (WHERE k = 3) AS first_alert_seq, max(value) AS max_value
FROM h GROUP BY sensor_key
"""
