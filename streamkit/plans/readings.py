"""Jobs over the typed speed-readings table.

Copies of a reading (the same ``reading_id`` loaded twice) are exact
copies; jobs that count readings once drop them with a hash aggregate on
``reading_id`` over only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.functions.text import is_plate
from streamkit.functions.time import floor_seconds, utc_date, utc_date_of_seconds
from streamkit.operators.aggregates import nearest_rank_percentiles
from streamkit.operators.dedupe import dedupe
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import (
    balanced_buckets,
    materialize,
    running_max,
    silences,
    with_previous,
)
from streamkit.operators.sketches import approx_percentiles, frequent_items
from streamkit.operators.speed import sliding_average_speed
from streamkit.session import fresh_subdir
from streamkit.sources.ranges import export_ranges
from streamkit.sources.tables import read_table

PERCENTS = {"p50": 50, "p85": 85, "p95": 95}
# Rows per bucket of a per-key ordered scan: a plate or monitor with more
# readings than this is scanned in several time slices, in parallel.
SCAN_BUCKET_ROWS = 1_000_000
# Rows per task where nearly every row is a group of its own.
GROUPED_ROWS = 250_000
TRANSITION_MAX_SECONDS = 1800
TRIP_GAP_SECONDS = 1800
SILENCE_SECONDS = 1800


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_readings")


def distinct_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """One row per ``reading_id`` with the given columns (copies are identical)."""
    cols = ["reading_id", *[c for c in columns if c != "reading_id"]]
    return readings.select(*cols).distinct()


def known_plate(car: str = "car"):
    return F.col(car).isNotNull() & (F.col(car) != "")


# --- windows --------------------------------------------------------------

def monitor_sliding_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed and reading count per monitor, 10-minute windows every 5 minutes.

    This is the average-speed table: one row per monitor and window, window
    bounds in epoch milliseconds.
    """
    return sliding_average_speed(readings_table(spark, tables_dir))


# Average speed per monitor and sliding window, in DuckDB: each reading is
# crossed with its two 5-minute-aligned window starts.
MONITOR_SLIDING_AVERAGE_SPEED_SQL = """
SELECT monitor_id,
       w * 300000 AS start_time,
       w * 300000 + 600000 AS end_time,
       avg(speed) AS avg_speed,
       count(*) AS car_count
FROM (SELECT monitor_id, speed, CAST(floor(action_time / 300) AS BIGINT) - i AS w
      FROM speed_readings, range(2) AS t(i)
      WHERE speed IS NOT NULL)
GROUP BY monitor_id, w
"""


MONITOR_AVERAGE_SPEED_UPSERT_SQL = MONITOR_SLIDING_AVERAGE_SPEED_SQL


def monitor_average_speed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average-speed table as an idempotent upsert target holds it.

    The same rows as the sliding average; the stream job in
    :mod:`streamkit.streaming.jobs` upserts them by (monitor_id,
    start_time), so restarts and replays leave exactly this table.
    """
    return sliding_average_speed(readings_table(spark, tables_dir))


def stream_monitor_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and UTC minute: reading count (copies included) and top speed.

    The live form groups the stream the same way in ``update`` mode and
    upserts changed rows, so its final table equals this one.
    """
    return minute_counts(readings_table(spark, tables_dir))


def minute_counts(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("monitor_id", floor_seconds("action_time", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed")))


STREAM_MONITOR_MINUTE_COUNTS_SQL = """
SELECT monitor_id, to_timestamp(action_time - action_time % 60) AS minute_start,
       count(*) AS readings, max(speed) AS max_speed
FROM speed_readings GROUP BY ALL
"""

# --- percentiles and distinct counts ---------------------------------------


def road_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 85th and 95th percentile speed per road."""
    r = distinct_readings(readings_table(spark, tables_dir), "road_id", "speed")
    r = r.where(F.col("speed").isNotNull() & F.col("road_id").isNotNull())
    return nearest_rank_percentiles(r, "road_id", "speed", PERCENTS)


ROAD_SPEED_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT reading_id, road_id, speed FROM speed_readings
           WHERE speed IS NOT NULL AND road_id IS NOT NULL),
r AS (SELECT road_id, speed,
             row_number() OVER (PARTITION BY road_id ORDER BY speed) AS pos,
             count(*) OVER (PARTITION BY road_id) AS n FROM d)
SELECT road_id, max(n) AS readings,
       max(CASE WHEN pos = (50 * n + 99) // 100 THEN speed END) AS p50,
       max(CASE WHEN pos = (85 * n + 99) // 100 THEN speed END) AS p85,
       max(CASE WHEN pos = (95 * n + 99) // 100 THEN speed END) AS p95
FROM r GROUP BY road_id
"""


def road_speed_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 85th and 95th percentile speed per road within 0.01 % of n in rank."""
    r = distinct_readings(readings_table(spark, tables_dir), "road_id", "speed")
    r = r.where(F.col("speed").isNotNull() & F.col("road_id").isNotNull())
    return approx_percentiles(r, "road_id", "speed", PERCENTS)


def distinct_cars_per_monitor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different plates and readings per monitor and UTC day (null and empty plates left out).

    Almost every reading is a group of its own, so readings are dealt out
    before they are grouped, to as many tasks as keep each one's groups few.
    """
    r = readings_table(spark, tables_dir)
    tasks = 1 + r.count() // GROUPED_ROWS
    r = r.where(known_plate()).select(
        "monitor_id", utc_date_of_seconds("action_time").alias("day"), "car", "reading_id")
    per_car = (r.repartition(tasks, "monitor_id", "day", "car").groupBy("monitor_id", "day", "car")
               .agg(F.countDistinct("reading_id").alias("_n")))
    return per_car.groupBy("monitor_id", "day").agg(
        F.count(F.lit(1)).alias("distinct_cars"), F.sum("_n").cast("bigint").alias("readings"))


DISTINCT_CARS_PER_MONITOR_DAY_SQL = """
SELECT monitor_id, CAST(to_timestamp(action_time) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT car) AS distinct_cars, count(DISTINCT reading_id) AS readings
FROM speed_readings WHERE car IS NOT NULL AND car <> '' GROUP BY ALL
"""


def distinct_cars_per_monitor_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different plates per monitor and day (HyperLogLog++, 1 % relative error)."""
    r = readings_table(spark, tables_dir).where(known_plate())
    return (r.groupBy("monitor_id", utc_date_of_seconds("action_time").alias("day"))
            .agg(F.approx_count_distinct("car", 0.01).alias("approx_distinct_cars")))


def frequent_plates_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates with at least 0.1 % of all readings, from one bounded-memory pass.

    Counts may be short by at most 0.01 % of all rows.
    """
    r = readings_table(spark, tables_dir)
    out = frequent_items(r, "car", support=0.001, error=0.0001)
    return out.select(F.col("item").alias("car"), "est_count")


def car_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per plate across all monitors, copies included; null plates skipped."""
    r = readings_table(spark, tables_dir).where(F.col("car").isNotNull())
    return r.groupBy("car").agg(F.count(F.lit(1)).alias("reading_count"))


CAR_READING_COUNTS_SQL = """
SELECT car, count(*) AS reading_count FROM speed_readings WHERE car IS NOT NULL GROUP BY car
"""

# --- clean table and per-hour statistics --------------------------------


def dedupe_speed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading id, columns unchanged: the clean readings table."""
    return dedupe(readings_table(spark, tables_dir), ["reading_id"])


def stream_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings table as the live de-duplicating stream leaves it.

    The stream (:func:`streamkit.streaming.jobs.run_dedupe`) drops copies
    with state bounded by a watermark on arrival time; copies share their
    arrival time, so its output equals this batch de-duplication.
    """
    return dedupe(readings_table(spark, tables_dir), ["reading_id"])


DEDUPE_SPEED_READINGS_SQL = """
SELECT DISTINCT ON (reading_id) * FROM speed_readings
"""

STREAM_DEDUPE_READINGS_SQL = DEDUPE_SPEED_READINGS_SQL


def monitor_hourly_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, speed statistics and distinct plates per monitor."""
    r = distinct_readings(readings_table(spark, tables_dir),
                          "monitor_id", "action_time", "speed", "car")
    return (r.groupBy("monitor_id", floor_seconds("action_time", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("speed").alias("speed_count"),
                 F.avg("speed").alias("avg_speed"),
                 F.min("speed").alias("min_speed"),
                 F.max("speed").alias("max_speed"),
                 F.countDistinct(F.when(F.col("car") != "", F.col("car"))).alias("distinct_cars")))


MONITOR_HOURLY_SPEED_STATS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, monitor_id, action_time, speed, car FROM speed_readings)
SELECT monitor_id, to_timestamp(action_time - action_time % 3600) AS hour_start,
       count(*) AS readings, count(speed) AS speed_count, avg(speed) AS avg_speed,
       min(speed) AS min_speed, max(speed) AS max_speed,
       count(DISTINCT CASE WHEN car <> '' THEN car END) AS distinct_cars
FROM d GROUP BY ALL
"""


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor: readings, late (> 1 min), very late (> 1 h) and the worst delay."""
    r = distinct_readings(readings_table(spark, tables_dir),
                          "monitor_id", "action_time", "arrival_time")
    delay = F.unix_micros("arrival_time") / F.lit(1e6) - F.col("action_time")
    r = r.withColumn("_delay", delay)
    return r.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_delay") > 60, 1)).alias("late"),
        F.count(F.when(F.col("_delay") > 3600, 1)).alias("very_late"),
        F.max("_delay").alias("max_delay_seconds"))


LATE_READING_REPORT_SQL = """
WITH d AS (SELECT DISTINCT reading_id, monitor_id,
                  epoch_us(arrival_time) / 1e6 - action_time AS delay FROM speed_readings)
SELECT monitor_id, count(*) AS readings, count(*) FILTER (WHERE delay > 60) AS late,
       count(*) FILTER (WHERE delay > 3600) AS very_late, max(delay) AS max_delay_seconds
FROM d GROUP BY monitor_id
"""


def monitor_speed_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor hours whose mean speed lies over three standard deviations from the monitor's usual hour."""
    r = distinct_readings(readings_table(spark, tables_dir), "monitor_id", "action_time", "speed")
    hourly = (r.where(F.col("speed").isNotNull())
              .groupBy("monitor_id", floor_seconds("action_time", 3600).alias("hour_start"))
              .agg(F.avg("speed").alias("avg_speed")))
    per_monitor = Window.partitionBy("monitor_id")
    scored = hourly.select("*", F.avg("avg_speed").over(per_monitor).alias("_mu"),
                           F.stddev_pop("avg_speed").over(per_monitor).alias("_sigma"))
    out = scored.where((F.col("_sigma") > 0)
                       & (F.abs(F.col("avg_speed") - F.col("_mu")) > 3 * F.col("_sigma")))
    return out.select("monitor_id", "hour_start", "avg_speed",
                      ((F.col("avg_speed") - F.col("_mu")) / F.col("_sigma")).alias("z"))


MONITOR_SPEED_ZSCORE_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, monitor_id, action_time, speed FROM speed_readings
           WHERE speed IS NOT NULL),
h AS (SELECT monitor_id, to_timestamp(action_time - action_time % 3600) AS hour_start,
             avg(speed) AS avg_speed FROM d GROUP BY ALL),
s AS (SELECT *, avg(avg_speed) OVER (PARTITION BY monitor_id) AS mu,
             stddev_pop(avg_speed) OVER (PARTITION BY monitor_id) AS sigma FROM h)
SELECT monitor_id, hour_start, avg_speed, (avg_speed - mu) / sigma AS z
FROM s WHERE sigma > 0 AND abs(avg_speed - mu) > 3 * sigma
"""


def area_road_speed_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading counts and mean speed by area and road, with area subtotals and a grand total.

    Readings are first reduced to one partial row per (area, road); the
    roll-up then expands only those partials.
    """
    r = distinct_readings(readings_table(spark, tables_dir), "area_id", "road_id", "speed")
    parts = (r.where(F.col("speed").isNotNull()).groupBy("area_id", "road_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("speed").alias("_s")))
    rolled = parts.rollup("area_id", "road_id").agg(
        F.sum("_n").alias("readings"), F.sum("_s").alias("_s"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "area_road").when(F.col("_g") == 1, "area")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "area_id", "road_id",
                         F.col("readings").cast("bigint").alias("readings"),
                         (F.col("_s") / F.col("readings")).alias("avg_speed"))


AREA_ROAD_SPEED_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT reading_id, area_id, road_id, speed FROM speed_readings
           WHERE speed IS NOT NULL)
SELECT CASE grouping(area_id, road_id) WHEN 0 THEN 'area_road' WHEN 1 THEN 'area' ELSE 'all' END
         AS level,
       area_id, road_id, count(*) AS readings, avg(speed) AS avg_speed
FROM d GROUP BY ROLLUP (area_id, road_id)
"""


def cross_area_cars_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars seen in three or more areas on the same UTC day."""
    r = distinct_readings(readings_table(spark, tables_dir), "car", "area_id", "action_time")
    per_day = (r.where(known_plate())
               .groupBy("car", utc_date_of_seconds("action_time").alias("day"))
               .agg(F.countDistinct("area_id").alias("areas"),
                    F.count(F.lit(1)).alias("readings")))
    return per_day.where(F.col("areas") >= 3)


CROSS_AREA_CARS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT reading_id, car, area_id, action_time FROM speed_readings
           WHERE car IS NOT NULL AND car <> '')
SELECT car, CAST(to_timestamp(action_time) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT area_id) AS areas, count(*) AS readings
FROM d GROUP BY ALL HAVING count(DISTINCT area_id) >= 3
"""


def publish_readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as one JSON object message, null columns left out.

    ``value`` is what :func:`streamkit.sources.streams.write_kafka` publishes.
    """
    r = readings_table(spark, tables_dir)
    payload = F.to_json(F.struct("action_time", "monitor_id", "camera_id", "car", "speed",
                                 "road_id", "area_id"))
    return r.select("reading_id", payload.alias("value"))


# --- data quality -----------------------------------------------------------


def readings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the readings in at most 16 id ranges of similar size, and list the ranges.

    For a database table, :func:`streamkit.sources.ranges.read_jdbc_ranges` reads the
    same ranges in parallel.
    """
    return export_ranges(readings_table(spark, tables_dir), "reading_id", fresh_subdir(spark, "readings-export"))


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the readings feed, by UTC arrival date."""
    r = readings_table(spark, tables_dir)
    flagged = flag_reading_faults(r, read_table(spark, tables_dir, "monitor_limits"))
    return flagged.groupBy(utc_date("arrival_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("reading_id")).alias("copies"),
        F.count(F.when(F.col("speed").isNull(), 1)).alias("null_speed"),
        F.count(F.when(F.col("_fault_speed"), 1)).alias("fault_speed"),
        F.count(F.when(F.col("car").isNull(), 1)).alias("null_car"),
        F.count(F.when(F.col("_bad_plate"), 1)).alias("bad_plate"),
        F.count(F.when(F.col("_unknown_monitor"), 1)).alias("unknown_monitor"),
        F.count(F.when(F.col("_late"), 1)).alias("late"))


def flag_reading_faults(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add boolean fault flags to each reading row.

    ``_fault_speed``: speed below 0 or at least 300; ``_bad_plate``: a
    non-null plate that is not one non-ASCII letter, a capital and five
    capitals or digits; ``_unknown_monitor``: no limit row with exactly this
    monitor id; ``_late``: arrived over 60 s after it was taken.
    """
    known = sized_broadcast(limits.select("monitor_id").distinct()
                            .withColumn("_known", F.lit(True)))
    r = readings.join(known, "monitor_id", "left")
    return r.select(
        *readings.columns,
        ((F.col("speed") < 0) | (F.col("speed") >= 300)).alias("_fault_speed"),
        (F.col("car").isNotNull() & ~is_plate("car")).alias("_bad_plate"),
        F.col("_known").isNull().alias("_unknown_monitor"),
        (F.unix_micros("arrival_time") - F.col("action_time") * 1_000_000 > 60_000_000)
        .alias("_late"))


def reading_fault_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading rows with a data-quality fault, each with its first fault as ``reason``.

    The side table of the quality report: the rows behind its counts, so a
    team can inspect and repair them.
    """
    return quarantine_faulty_readings(readings_table(spark, tables_dir),
                                      read_table(spark, tables_dir, "monitor_limits"))


def quarantine_faulty_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings with at least one fault, with the first fault as ``reason``.

    Reasons, first match wins: ``null_speed``, ``fault_speed``,
    ``null_car``, ``bad_plate``, ``unknown_monitor``, ``late``.  Copies of a
    reading are exact, so they are counted by the report, not quarantined.
    """
    f = flag_reading_faults(readings, limits)
    reason = (F.when(F.col("speed").isNull(), "null_speed")
              .when(F.col("_fault_speed"), "fault_speed")
              .when(F.col("car").isNull(), "null_car")
              .when(F.col("_bad_plate"), "bad_plate")
              .when(F.col("_unknown_monitor"), "unknown_monitor")
              .when(F.col("_late"), "late"))
    return f.select(*readings.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


READING_QUALITY_REPORT_SQL = r"""
WITH k AS (SELECT DISTINCT monitor_id, true AS known FROM monitor_limits)
SELECT CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS rows,
       count(*) - count(DISTINCT reading_id) AS copies,
       count(*) FILTER (WHERE speed IS NULL) AS null_speed,
       count(*) FILTER (WHERE speed < 0 OR speed >= 300) AS fault_speed,
       count(*) FILTER (WHERE car IS NULL) AS null_car,
       count(*) FILTER (WHERE car IS NOT NULL AND NOT (
           regexp_matches(car, '^\p{L}[A-Z][A-Z0-9]{5}$')
           AND NOT regexp_matches(car, '^[\x00-\x7F]'))) AS bad_plate,
       count(*) FILTER (WHERE k.known IS NULL) AS unknown_monitor,
       count(*) FILTER (WHERE epoch_us(arrival_time) - action_time * 1000000 > 60000000) AS late
FROM speed_readings r LEFT JOIN k USING (monitor_id)
GROUP BY ALL
"""

# --- per-key scans -------------------------------------------------------------


def camera_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over 30 minutes between consecutive distinct reading times of a monitor."""
    quiet = silences(readings_table(spark, tables_dir), "monitor_id", "action_time", SILENCE_SECONDS)
    return quiet.where(F.col("next").isNotNull()).select(
        "monitor_id", F.col("last").alias("gap_start"), F.col("next").alias("gap_end"),
        (F.col("next") - F.col("last")).alias("gap_seconds"))


CAMERA_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT monitor_id, action_time FROM speed_readings),
p AS (SELECT monitor_id, lag(action_time) OVER (PARTITION BY monitor_id ORDER BY action_time)
             AS gap_start, action_time AS gap_end FROM t)
SELECT monitor_id, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM p WHERE gap_end - gap_start > 1800
"""


def camera_outage_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alarm for each time a monitor sent nothing for 30 minutes, with the arrival that cleared it.

    The clock is the arrival time and stops at the latest arrival of all.
    :func:`streamkit.streaming.jobs.outage_alarms_stream` is the live job,
    which raises alarms by the clock on the wall.
    """
    arrivals = readings_table(spark, tables_dir).select("monitor_id", F.unix_micros("arrival_time").alias("at"))
    gap = SILENCE_SECONDS * 1_000_000
    now = arrivals.agg(F.max("at")).first()[0]
    due = silences(arrivals, "monitor_id", "at", gap).where(
        F.col("next").isNotNull() | (F.col("last") + gap <= F.lit(now)))
    return due.select("monitor_id", F.timestamp_micros("last").alias("last_arrival"),
                      F.timestamp_micros(F.col("last") + gap).alias("raised_at"),
                      F.timestamp_micros("next").alias("cleared_at"))


CAMERA_OUTAGE_ALARMS_SQL = """
WITH a AS (SELECT monitor_id, arrival_time,
                  lead(arrival_time) OVER (PARTITION BY monitor_id ORDER BY arrival_time) AS next
           FROM speed_readings)
SELECT monitor_id, arrival_time AS last_arrival, arrival_time + INTERVAL 30 MINUTE AS raised_at,
       next AS cleared_at
FROM a WHERE next > arrival_time + INTERVAL 30 MINUTE
   OR next IS NULL AND arrival_time + INTERVAL 30 MINUTE <= (SELECT max(arrival_time) FROM speed_readings)
"""


def car_transitions(readings: DataFrame) -> DataFrame:
    """Each move of one plate between two different monitors within 30 minutes.

    Readings are counted once per id, ordered per plate by time then id;
    a consecutive pair at different monitors at most 1800 s apart is a
    transition.  Output: ``car``, ``from_monitor``, ``to_monitor``,
    ``travel_seconds``.
    """
    r = materialize(distinct_readings(readings.where(known_plate()),
                                      "car", "monitor_id", "action_time"))
    r = balanced_buckets(r, ["car"], "action_time", SCAN_BUCKET_ROWS)
    scanned = with_previous(r, ["car"], ["action_time", "reading_id"],
                            ["monitor_id", "action_time"], "_bucket")
    travel = F.col("action_time") - F.col("prev_action_time")
    moves = scanned.where((F.col("prev_monitor_id") != F.col("monitor_id"))
                          & (travel <= TRANSITION_MAX_SECONDS))
    return moves.select("car", F.col("prev_monitor_id").alias("from_monitor"),
                        F.col("monitor_id").alias("to_monitor"), travel.alias("travel_seconds"))


def car_monitor_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination table of car moves between monitors within 30 minutes."""
    moves = car_transitions(readings_table(spark, tables_dir))
    return moves.groupBy("from_monitor", "to_monitor").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("travel_seconds").alias("avg_travel_seconds"))


TRANSITIONS_CTE = """
WITH d AS (SELECT DISTINCT reading_id, car, monitor_id, action_time FROM speed_readings
           WHERE car IS NOT NULL AND car <> ''),
p AS (SELECT monitor_id AS to_monitor, action_time,
             lag(monitor_id) OVER w AS from_monitor, lag(action_time) OVER w AS prev_time
      FROM d WINDOW w AS (PARTITION BY car ORDER BY action_time, reading_id)),
moves AS (SELECT from_monitor, to_monitor, action_time - prev_time AS travel FROM p
          WHERE from_monitor <> to_monitor AND action_time - prev_time <= 1800)
"""

CAR_MONITOR_TRANSITIONS_SQL = TRANSITIONS_CTE + """
SELECT from_monitor, to_monitor, count(*) AS transitions, avg(travel) AS avg_travel_seconds
FROM moves GROUP BY ALL
"""


def car_trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's readings cut into trips wherever 30 minutes pass without a reading."""
    r = distinct_readings(readings_table(spark, tables_dir).where(known_plate()),
                          "car", "monitor_id", "action_time", "speed")
    r = balanced_buckets(materialize(r), ["car"], "action_time", SCAN_BUCKET_ROWS)
    order = ["action_time", "reading_id"]
    scanned = with_previous(r, ["car"], order, ["action_time"], "_bucket")
    # Written once: the running max reads the flagged rows twice (rows and
    # per-bucket summary), which would otherwise repeat the previous scan.
    starts = materialize(scanned.withColumn(
        "_start", F.when(F.col("prev_action_time").isNull()
                         | (F.col("action_time") - F.col("prev_action_time") > TRIP_GAP_SECONDS),
                         F.col("action_time"))))
    tripped = running_max(starts, ["car"], order, "_start", "_bucket", out="trip_start")
    return tripped.groupBy("car", "trip_start").agg(
        F.max("action_time").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("monitor_id").alias("monitors"),
        F.max("speed").alias("max_speed"))


CAR_TRIP_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, car, monitor_id, action_time, speed FROM speed_readings
           WHERE car IS NOT NULL AND car <> ''),
p AS (SELECT *, CASE WHEN lag(action_time) OVER w IS NULL
                       OR action_time - lag(action_time) OVER w > 1800 THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY car ORDER BY action_time, reading_id)),
q AS (SELECT *, sum(s) OVER (PARTITION BY car ORDER BY action_time, reading_id
                             ROWS UNBOUNDED PRECEDING) AS trip FROM p)
SELECT car, min(action_time) AS trip_start, max(action_time) AS trip_end, count(*) AS readings,
       count(DISTINCT monitor_id) AS monitors, max(speed) AS max_speed
FROM q GROUP BY car, trip
"""
