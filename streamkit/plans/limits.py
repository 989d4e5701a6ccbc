"""Jobs that combine readings with the versioned monitor-limit dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.functions.time import floor_seconds, utc_date_of_seconds
from streamkit.operators.aggregates import top_n, top_n_per_group
from streamkit.operators.limits import (
    as_of_join,
    current_limits,
    over_limit,
    sized_broadcast,
    validity_intervals,
    with_current_limit,
)
from streamkit.operators.sequence import balanced_buckets, with_run
from streamkit.operators.windows import hop, with_event_time
from streamkit.plans.readings import distinct_readings, known_plate, readings_table
from streamkit.session import stored
from streamkit.sources.tables import read_table


def limits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monitor_limits")


# Current row per monitor in DuckDB: highest version, then latest
# updated_at, then greatest limit.
CURRENT_CTE = """
WITH cur AS (
  SELECT monitor_id, road_id, speed_limit, area_id, version, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY version DESC,
             updated_at DESC, speed_limit DESC NULLS LAST, road_id DESC NULLS LAST,
             area_id DESC NULLS LAST) AS rn
    FROM monitor_limits) WHERE rn = 1)
"""


def current_monitor_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned limit table reduced to one current row per monitor."""
    cur = current_limits(limits_table(spark, tables_dir))
    return cur.select("monitor_id", "road_id", "speed_limit", "area_id", "version", "updated_at")


CURRENT_MONITOR_LIMITS_SQL = CURRENT_CTE + "SELECT * FROM cur"


def monitor_info_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitor id of the dimension table, one per row, as stored.

    Against a database use :func:`streamkit.sources.jdbc.read_jdbc`, which
    splits the scan into parallel partitions.
    """
    return limits_table(spark, tables_dir).select("monitor_id")


MONITOR_INFO_SCAN_SQL = "SELECT monitor_id FROM monitor_limits"


def enrich_readings_with_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its monitor's current limit row (nulls for unknown monitors)."""
    r = readings_table(spark, tables_dir).select(
        "reading_id", "action_time", "monitor_id", "car", "speed", "road_id")
    cur = current_limits(limits_table(spark, tables_dir)).select(
        "monitor_id", "speed_limit", F.col("road_id").alias("limit_road_id"),
        F.col("area_id").alias("limit_area_id"), "version")
    out = r.join(sized_broadcast(cur), "monitor_id", "left")
    return out.select("reading_id", "action_time", "monitor_id", "car", "speed", "road_id",
                      "speed_limit", "limit_road_id", "limit_area_id", "version")


ENRICH_READINGS_WITH_LIMITS_SQL = CURRENT_CTE + """
SELECT r.reading_id, r.action_time, r.monitor_id, r.car, r.speed, r.road_id, c.speed_limit,
       c.road_id AS limit_road_id, c.area_id AS limit_area_id, c.version
FROM speed_readings r LEFT JOIN cur c USING (monitor_id)
"""


def speeding_alerts(readings: DataFrame, limits: DataFrame, factor: float = 1.1) -> DataFrame:
    """Readings faster than ``factor`` times their monitor's current limit.

    Unknown monitors, null limits and null speeds raise nothing.  Adds
    ``speed_limit``.  Works on a stream too: the reduced dimension is a
    static table joined to each micro-batch.
    """
    j = with_current_limit(readings, limits)
    return j.where(over_limit(F.col("speed"), F.col("speed_limit"), factor))


def over_limit_speeding_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding-table rows: readings over 110 % of their monitor's current limit."""
    r = readings_table(spark, tables_dir).select(
        "reading_id", "car", "monitor_id", "road_id", "speed", "action_time")
    alerts = speeding_alerts(r, limits_table(spark, tables_dir))
    return alerts.select("reading_id", "car", "monitor_id", "road_id",
                         F.col("speed").alias("real_speed"),
                         F.col("speed_limit").alias("limit_speed"), "action_time")


OVER_LIMIT_SPEEDING_INFO_SQL = CURRENT_CTE + """
SELECT r.reading_id, r.car, r.monitor_id, r.road_id, r.speed AS real_speed,
       c.speed_limit AS limit_speed, r.action_time
FROM speed_readings r JOIN cur c USING (monitor_id)
WHERE CAST(c.speed_limit AS DOUBLE) * 1.1::DOUBLE < r.speed
"""


def limits_as_of_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the limit version in effect at the reading's own time."""
    r = readings_table(spark, tables_dir).select("reading_id", "monitor_id", "action_time", "speed")
    return as_of_join(r, limits_table(spark, tables_dir), F.timestamp_seconds("action_time"))


LIMITS_AS_OF_READING_SQL = """
WITH v AS (
  SELECT monitor_id, updated_at, speed_limit, version FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id, updated_at
                                 ORDER BY version DESC, speed_limit DESC NULLS LAST) AS rn
    FROM monitor_limits) WHERE rn = 1),
m AS (
  SELECT r.reading_id, r.monitor_id, r.action_time, r.speed, v.speed_limit, v.version,
         row_number() OVER (PARTITION BY r.rowid ORDER BY v.updated_at DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM speed_readings) r
  LEFT JOIN v ON v.monitor_id = r.monitor_id AND v.updated_at <= to_timestamp(r.action_time))
SELECT reading_id, monitor_id, action_time, speed, speed_limit, version FROM m WHERE rn = 1
"""


def dimension_refresh_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings enriched with the limit version live when each reading arrived.

    This is what a stream sees when it reloads the dimension as soon as it
    changes: the version with the greatest ``updated_at`` at or before the
    reading's arrival.  The streaming form reloads the dimension at most
    10 seconds apart (:func:`streamkit.streaming.jobs.refreshing_lookup`),
    so it can lag this by at most that much.
    """
    r = readings_table(spark, tables_dir).select(
        "reading_id", "monitor_id", "action_time", "arrival_time", "speed")
    return as_of_join(r, limits_table(spark, tables_dir), F.col("arrival_time"))


DIMENSION_REFRESH_LOOKUP_SQL = """
WITH v AS (
  SELECT monitor_id, updated_at, speed_limit, version FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id, updated_at
                                 ORDER BY version DESC, speed_limit DESC NULLS LAST) AS rn
    FROM monitor_limits) WHERE rn = 1),
m AS (
  SELECT r.reading_id, r.monitor_id, r.action_time, r.arrival_time, r.speed, v.speed_limit,
         v.version,
         row_number() OVER (PARTITION BY r.rowid ORDER BY v.updated_at DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM speed_readings) r
  LEFT JOIN v ON v.monitor_id = r.monitor_id AND v.updated_at <= r.arrival_time)
SELECT reading_id, monitor_id, action_time, arrival_time, speed, speed_limit, version
FROM m WHERE rn = 1
"""


def unknown_monitor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitors sending readings without any row in the limit table."""
    known = limits_table(spark, tables_dir).select("monitor_id").distinct()
    r = readings_table(spark, tables_dir).select("reading_id", "monitor_id", "action_time")
    unknown = r.join(sized_broadcast(known), "monitor_id", "left_anti")
    return unknown.groupBy("monitor_id").agg(
        F.countDistinct("reading_id").alias("readings"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"))


UNKNOWN_MONITOR_READINGS_SQL = """
SELECT monitor_id, count(DISTINCT reading_id) AS readings, min(action_time) AS first_action_time,
       max(action_time) AS last_action_time
FROM speed_readings WHERE monitor_id NOT IN (SELECT monitor_id FROM monitor_limits)
GROUP BY monitor_id
"""


def _checked_alerts(spark: SparkSession, tables_dir: str, *columns: str,
                    alerts_only: bool = False) -> DataFrame:
    """Distinct readings with a speed and a current limit, flagged ``_alert``.

    The limit lookup is a broadcast join (no shuffle), so readings are
    filtered first and only the rows kept are shuffled to drop copies.
    """
    r = readings_table(spark, tables_dir).select(
        "reading_id", "monitor_id", "speed", *columns).where(F.col("speed").isNotNull())
    j = with_current_limit(r, limits_table(spark, tables_dir))
    j = j.where(F.col("speed_limit").isNotNull()).withColumn(
        "_alert", over_limit(F.col("speed"), F.col("speed_limit")))
    if alerts_only:
        j = j.where(F.col("_alert"))
    return j.distinct()


def area_daily_speeding_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and UTC day: readings checked against a limit, how many sped, and the share."""
    j = _checked_alerts(spark, tables_dir, "area_id", "action_time")
    out = j.groupBy("area_id", utc_date_of_seconds("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(F.col("_alert"), 1)).alias("speeding"))
    return out.withColumn("share", F.col("speeding") / F.col("checked"))


AREA_DAILY_SPEEDING_SUMMARY_SQL = CURRENT_CTE + """
, d AS (SELECT DISTINCT reading_id, monitor_id, speed, area_id, action_time FROM speed_readings)
SELECT d.area_id, CAST(to_timestamp(d.action_time) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS checked,
       count(*) FILTER (WHERE CAST(c.speed_limit AS DOUBLE) * 1.1::DOUBLE < d.speed) AS speeding,
       count(*) FILTER (WHERE CAST(c.speed_limit AS DOUBLE) * 1.1::DOUBLE < d.speed)
         / count(*) AS share
FROM d JOIN cur c USING (monitor_id)
WHERE d.speed IS NOT NULL AND c.speed_limit IS NOT NULL
GROUP BY ALL
"""


def top_speeding_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten plates with the most readings over 110 % of the current limit."""
    j = _checked_alerts(spark, tables_dir, "car", alerts_only=True).where(known_plate())
    per_car = j.groupBy("car").agg(F.count(F.lit(1)).alias("alerts"))
    ranked = top_n(per_car, [F.desc("alerts"), F.asc("car")], 10)
    return ranked.select("car", "alerts", F.col("rank").cast("int").alias("rank"))


TOP_SPEEDING_CARS_SQL = CURRENT_CTE + """
, d AS (SELECT DISTINCT reading_id, monitor_id, speed, car FROM speed_readings
        WHERE car IS NOT NULL AND car <> ''),
a AS (SELECT car, count(*) AS alerts FROM d JOIN cur c USING (monitor_id)
      WHERE CAST(c.speed_limit AS DOUBLE) * 1.1::DOUBLE < d.speed GROUP BY car)
SELECT car, alerts, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY alerts DESC, car) AS rank FROM a) WHERE rank <= 10
"""


def monitor_alerts_hourly_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, the three monitors with the most over-limit readings."""
    j = _checked_alerts(spark, tables_dir, "action_time", alerts_only=True)
    per = (j.groupBy(floor_seconds("action_time", 3600).alias("hour_start"), "monitor_id")
           .agg(F.count(F.lit(1)).alias("alerts")))
    ranked = top_n_per_group(per, ["hour_start"], [F.desc("alerts"), F.asc("monitor_id")], 3)
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"),
                         "monitor_id", "alerts")


MONITOR_ALERTS_HOURLY_TOP_SQL = CURRENT_CTE + """
, d AS (SELECT DISTINCT reading_id, monitor_id, speed, action_time FROM speed_readings),
a AS (SELECT to_timestamp(action_time - action_time % 3600) AS hour_start, monitor_id,
             count(*) AS alerts
      FROM d JOIN cur c USING (monitor_id)
      WHERE CAST(c.speed_limit AS DOUBLE) * 1.1::DOUBLE < d.speed GROUP BY ALL)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, monitor_id, alerts FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY alerts DESC, monitor_id) AS rank
  FROM a) WHERE rank <= 3
"""


def congested_monitor_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 10-minute windows where a monitor's mean speed fell below half its limit.

    Only windows with at least five readings count.
    """
    r = readings_table(spark, tables_dir).where(F.col("speed").isNotNull())
    timed = with_event_time(r, "action_time", unit="s")
    win = hop(timed, "event_time", ["monitor_id"],
              [F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("car_count")],
              "10 minutes", "5 minutes")
    cur = current_limits(limits_table(spark, tables_dir)).where(
        F.col("speed_limit").isNotNull()).select("monitor_id", "speed_limit")
    j = win.join(sized_broadcast(cur), "monitor_id")
    out = j.where((F.col("car_count") >= 5) & (F.col("avg_speed") < 0.5 * F.col("speed_limit")))
    return out.select("monitor_id", "window_start", "window_end", "avg_speed", "car_count",
                      "speed_limit")


CONGESTED_MONITOR_WINDOWS_SQL = CURRENT_CTE + """
, w AS (SELECT monitor_id, w, avg(speed) AS avg_speed, count(*) AS car_count
        FROM (SELECT monitor_id, speed, CAST(floor(action_time / 300) AS BIGINT) - i AS w
              FROM speed_readings, range(2) AS t(i) WHERE speed IS NOT NULL)
        GROUP BY ALL)
SELECT w.monitor_id, to_timestamp(w.w * 300) AS window_start,
       to_timestamp(w.w * 300 + 600) AS window_end, avg_speed, car_count, c.speed_limit
FROM w JOIN cur c USING (monitor_id)
WHERE c.speed_limit IS NOT NULL AND car_count >= 5 AND avg_speed < 0.5 * c.speed_limit
"""


CHANGE_WINDOW_SECONDS = 86400


def limit_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each limit change, traffic in the 24 hours before and after it.

    A change is a version of a monitor's limit that replaces an earlier one
    (same-time rows collapse to the highest version, then the greatest
    limit).  Readings, counted once, are compared in the day before the
    change and the day after it: volume, mean speed, and the share over 110
    % of the limit in force (the old limit before, the new one after), so a
    team can see whether a change moved speeds.  Only changes with at least
    one reading on either side appear; a side without readings has null
    mean and share.  The changes table is small (one row
    per limit version) and is broadcast after a size check; each reading is
    matched to it by monitor and a time range.
    """
    iv = validity_intervals(limits_table(spark, tables_dir))
    w = Window.partitionBy("monitor_id").orderBy("valid_from")
    changes = (iv.select("monitor_id", "version", F.col("valid_from").alias("changed_at"),
                         F.lag("speed_limit").over(w).alias("old_limit"),
                         F.col("speed_limit").alias("new_limit"),
                         F.lag("valid_from").over(w).alias("_prev"))
               .where(F.col("_prev").isNotNull()).drop("_prev")
               .withColumn("_at", F.unix_seconds("changed_at")))
    r = (readings_table(spark, tables_dir).select("reading_id", "monitor_id", "action_time",
                                                  "speed")
         .where(F.col("speed").isNotNull()))
    c = sized_broadcast(changes).alias("c")
    cond = ((r["monitor_id"] == F.col("c.monitor_id"))
            & (r["action_time"] >= F.col("c._at") - CHANGE_WINDOW_SECONDS)
            & (r["action_time"] < F.col("c._at") + CHANGE_WINDOW_SECONDS))
    # The join is a broadcast, so copies are dropped only among readings near a change.
    j = r.join(c, cond).select(
        "reading_id", F.col("c.monitor_id").alias("monitor_id"), "version", "changed_at",
        "old_limit", "new_limit", "speed",
        (F.col("action_time") >= F.col("_at")).alias("_after")).distinct()
    before, after = ~F.col("_after"), F.col("_after")

    def share(side, limit):
        return F.try_divide(F.count(F.when(side & over_limit(F.col("speed"), F.col(limit)), 1)),
                            F.count(F.when(side, 1)))

    return j.groupBy("monitor_id", "version", "changed_at", "old_limit", "new_limit").agg(
        F.count(F.when(before, 1)).alias("readings_before"),
        F.count(F.when(after, 1)).alias("readings_after"),
        F.avg(F.when(before, F.col("speed"))).alias("avg_speed_before"),
        F.avg(F.when(after, F.col("speed"))).alias("avg_speed_after"),
        share(before, "old_limit").alias("over_share_before"),
        share(after, "new_limit").alias("over_share_after"))


LIMIT_CHANGE_IMPACT_SQL = """
WITH v AS (
  SELECT monitor_id, updated_at, speed_limit, version FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id, updated_at
                                 ORDER BY version DESC, speed_limit DESC NULLS LAST) AS rn
    FROM monitor_limits) WHERE rn = 1),
c AS (
  SELECT monitor_id, version, updated_at AS changed_at, new_limit, old_limit,
         epoch(updated_at) AS at FROM (
    SELECT monitor_id, version, updated_at, speed_limit AS new_limit,
           lag(speed_limit) OVER w AS old_limit, lag(updated_at) OVER w AS prev
    FROM v WINDOW w AS (PARTITION BY monitor_id ORDER BY updated_at))
  WHERE prev IS NOT NULL),
r AS (SELECT DISTINCT reading_id, monitor_id, action_time, speed FROM speed_readings
      WHERE speed IS NOT NULL),
j AS (SELECT c.*, r.speed, r.action_time >= c.at AS after FROM r JOIN c
      ON r.monitor_id = c.monitor_id AND r.action_time >= c.at - 86400
         AND r.action_time < c.at + 86400)
SELECT monitor_id, version, changed_at, old_limit, new_limit,
       count(*) FILTER (WHERE NOT after) AS readings_before,
       count(*) FILTER (WHERE after) AS readings_after,
       avg(speed) FILTER (WHERE NOT after) AS avg_speed_before,
       avg(speed) FILTER (WHERE after) AS avg_speed_after,
       count(*) FILTER (WHERE NOT after AND CAST(old_limit AS DOUBLE) * 1.1::DOUBLE < speed)
         / count(*) FILTER (WHERE NOT after) AS over_share_before,
       count(*) FILTER (WHERE after AND CAST(new_limit AS DOUBLE) * 1.1::DOUBLE < speed)
         / count(*) FILTER (WHERE after) AS over_share_after
FROM j GROUP BY ALL
"""


# Readings of one car scanned in one task: cars with more are cut into slices of their time.
STREAK_BUCKET_ROWS = 1_000_000
STREAK_MIN_READINGS = 3


def speeding_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of three or more readings of a car above 110 % of the limit then in force.

    Readings without a speed or a limit neither extend nor end a run.
    """
    return streaks(readings_table(spark, tables_dir), limits_table(spark, tables_dir))


def streaks(readings: DataFrame, limits: DataFrame, min_readings: int = STREAK_MIN_READINGS,
            rows_per_bucket: int = STREAK_BUCKET_ROWS) -> DataFrame:
    r = distinct_readings(readings.where(known_plate() & F.col("speed").isNotNull()),
                          "car", "monitor_id", "action_time", "speed")
    limited = as_of_join(r, limits, F.timestamp_seconds("action_time")).where("speed_limit IS NOT NULL")
    flagged = stored(limited.select("reading_id", "car", "monitor_id", "action_time", "speed",
                                    over_limit(F.col("speed"), F.col("speed_limit")).alias("speeding")), "speeding")
    bucketed = balanced_buckets(flagged, ["car"], "action_time", rows_per_bucket)
    runs = with_run(bucketed, ["car"], ["action_time", "reading_id"], "speeding", "_bucket")
    return (runs.groupBy("car", "run")
            .agg(F.min(F.struct("action_time", "reading_id")).alias("first"), F.max("action_time").alias("end_time"),
                 F.count(F.lit(1)).alias("readings"), F.size(F.collect_set("monitor_id")).alias("monitors"),
                 F.max("speed").alias("max_speed"))
            .where(F.col("readings") >= min_readings)
            .select(F.col("first.reading_id").alias("first_reading_id"), "car",
                    F.col("first.action_time").alias("start_time"), "end_time", "readings",
                    F.col("monitors").cast("bigint").alias("monitors"), "max_speed"))


SPEEDING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, car, monitor_id, action_time, speed FROM speed_readings
           WHERE car <> '' AND speed IS NOT NULL),
l AS (SELECT d.*, (SELECT coalesce(v.speed_limit, -1) FROM monitor_limits v
                   WHERE v.monitor_id = d.monitor_id AND v.updated_at <= to_timestamp(d.action_time)
                   ORDER BY v.updated_at DESC, v.version DESC, v.speed_limit DESC NULLS LAST LIMIT 1)
               AS speed_limit FROM d),
f AS (SELECT *, CAST(speed_limit AS DOUBLE) * 1.1::DOUBLE < speed AS speeding FROM l WHERE speed_limit >= 0),
r AS (SELECT *, sum(CASE WHEN speeding THEN 0 ELSE 1 END) OVER (
                PARTITION BY car ORDER BY action_time, reading_id ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT arg_min(reading_id, (action_time, reading_id)) AS first_reading_id, car,
       min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS readings,
       count(DISTINCT monitor_id) AS monitors, max(speed) AS max_speed
FROM r WHERE speeding GROUP BY car, run HAVING count(*) >= 3
"""


def speeding_alert_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding alerts settled by the limit valid when the car passed: confirmed, withdrawn or added.

    The alert was raised by the limit known when the reading arrived.
    """
    r = distinct_readings(readings_table(spark, tables_dir), "car", "monitor_id", "speed", "action_time",
                          "arrival_time").where("speed IS NOT NULL")
    limits = limits_table(spark, tables_dir)
    alerted = as_of_join(r, limits, F.col("arrival_time")).withColumnRenamed("speed_limit", "alert_limit")
    both = as_of_join(alerted.drop("version"), limits, F.timestamp_seconds("action_time"))
    return reviewed(both.withColumnRenamed("speed_limit", "true_limit"))


def reviewed(readings: DataFrame) -> DataFrame:
    """Readings over ``alert_limit`` or ``true_limit``, with the alert's ``status``."""
    raised, due = (F.coalesce(over_limit(F.col("speed"), F.col(limit)), F.lit(False))
                   for limit in ("alert_limit", "true_limit"))
    status = F.when(raised & due, "confirmed").when(raised, "withdrawn").when(due, "added")
    return readings.withColumn("status", status).where("status IS NOT NULL").select(
        "reading_id", "car", "monitor_id", "speed", "alert_limit", "true_limit", "status")


SPEEDING_ALERT_REVIEW_SQL = """
WITH d AS (SELECT DISTINCT reading_id, car, monitor_id, speed, action_time, arrival_time FROM speed_readings),
l AS (SELECT reading_id, car, monitor_id, speed,
             (SELECT speed_limit FROM monitor_limits v
              WHERE v.monitor_id = d.monitor_id AND v.updated_at <= d.arrival_time
              ORDER BY v.updated_at DESC, v.version DESC, v.speed_limit DESC NULLS LAST LIMIT 1) AS alert_limit,
             (SELECT speed_limit FROM monitor_limits v
              WHERE v.monitor_id = d.monitor_id AND v.updated_at <= to_timestamp(d.action_time)
              ORDER BY v.updated_at DESC, v.version DESC, v.speed_limit DESC NULLS LAST LIMIT 1) AS true_limit
      FROM d),
s AS (SELECT *, coalesce(alert_limit * 1.1::DOUBLE < speed, false) AS raised,
             coalesce(true_limit * 1.1::DOUBLE < speed, false) AS due FROM l)
SELECT reading_id, car, monitor_id, speed, alert_limit, true_limit,
       CASE WHEN raised AND due THEN 'confirmed' WHEN raised THEN 'withdrawn' ELSE 'added' END AS status
FROM s WHERE raised OR due
"""
