"""Jobs over the raw topics: traffic JSON messages and violation CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import DECIMAL_TEXT
from streamkit.functions.time import utc_date, utc_date_of_seconds
from streamkit.operators.ingest import (
    field,
    ingest_json_readings,
    ingest_violation_lines,
    message_format,
    number,
    parse_violation_lines,
    violation_line_outcome,
    with_json_object,
)
from streamkit.operators.joins import tumbling_start, window_join
from streamkit.operators.sequence import repeat_within
from streamkit.operators.speed import above_threshold, above_threshold_text, truncate_to_int
from streamkit.sources.tables import read_table

# Rows per bucket of a plate's arrival-order scan: a plate with more lines
# than this is scanned in several offset ranges, in parallel.
SCAN_BUCKET_ROWS = 1_000_000
REPEAT_WINDOW_SECONDS = 5


def reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_messages")


def violation_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "violation_messages")


# --- traffic JSON --------------------------------------------------------------


def ingest_reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from raw traffic JSON in either field style.

    The quarantine of unreadable messages is the second result of
    :func:`streamkit.operators.ingest.ingest_json_readings`.
    """
    good, _ = ingest_json_readings(reading_messages(spark, tables_dir))
    return good


def reading_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic messages that are not readable readings, with offset and reason."""
    _, bad = ingest_json_readings(reading_messages(spark, tables_dir))
    return bad


# Field choice in DuckDB: the snake_case key when present, else the camelCase one.
INGEST_READING_MESSAGES_SQL = r"""
WITH m AS (
  SELECT msg_offset, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
              THEN json_keys(value) END AS k
  FROM reading_messages),
f AS (
  SELECT msg_offset, k,
    list_contains(k, 'action_time') AS snake,
    CASE WHEN list_contains(k, 'action_time') THEN json_extract_string(value, '$.action_time')
         ELSE json_extract_string(value, '$.actionTime') END AS t,
    CASE WHEN list_contains(k, 'monitor_id') THEN json_extract_string(value, '$.monitor_id')
         ELSE json_extract_string(value, '$.monitorId') END AS monitor_id,
    CASE WHEN list_contains(k, 'camera_id') THEN json_extract_string(value, '$.camera_id')
         ELSE json_extract_string(value, '$.cameraId') END AS camera_id,
    json_extract_string(value, '$.car') AS car,
    TRY_CAST(json_extract_string(value, '$.speed') AS DOUBLE) AS speed,
    CASE WHEN list_contains(k, 'road_id') THEN json_extract_string(value, '$.road_id')
         ELSE json_extract_string(value, '$.roadId') END AS road_id,
    CASE WHEN list_contains(k, 'area_id') THEN json_extract_string(value, '$.area_id')
         ELSE json_extract_string(value, '$.areaId') END AS area_id
  FROM m WHERE k IS NOT NULL)
SELECT msg_offset,
       CASE WHEN snake THEN TRY_CAST(t AS BIGINT) ELSE TRY_CAST(t AS BIGINT) // 1000 END
         AS action_time,
       monitor_id, camera_id, car, speed, road_id, area_id
FROM f
WHERE regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
  AND monitor_id IS NOT NULL
"""


def speeding_readings_to_monitor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor-table rows from traffic messages faster than 60.

    Only snake_case names are read, so camelCase messages keep their speed
    but give null ids.  ``speed_limit`` holds the observed speed truncated
    toward zero, as the monitor table defines it.
    """
    m = with_json_object(reading_messages(spark, tables_dir))
    obj = F.col("_j")
    typed = m.select("msg_offset", *[field(obj, k).alias(k)
                                     for k in ("monitor_id", "road_id", "area_id")],
                     number(field(obj, "speed")).alias("speed"))
    fast = above_threshold(typed, "speed", 60)
    return fast.select("msg_offset", "monitor_id", "road_id",
                       truncate_to_int("speed").alias("speed_limit"), "area_id")


SPEEDING_READINGS_TO_MONITOR_TABLE_SQL = """
WITH m AS (SELECT msg_offset, value FROM reading_messages
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
f AS (SELECT msg_offset, json_extract_string(value, '$.monitor_id') AS monitor_id,
             json_extract_string(value, '$.road_id') AS road_id,
             json_extract_string(value, '$.area_id') AS area_id,
             TRY_CAST(json_extract_string(value, '$.speed') AS DOUBLE) AS speed FROM m)
SELECT msg_offset, monitor_id, road_id, CAST(trunc(speed) AS INTEGER) AS speed_limit, area_id
FROM f WHERE speed > 60
"""


def text_speed_violation_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation-table rows: messages whose speed, held as text, exceeds 60.

    The speed text must be a plain decimal number; car and speed keep their
    text unchanged.
    """
    m = with_json_object(reading_messages(spark, tables_dir))
    typed = (m.where(F.col("_j").isNotNull())
             .select("msg_offset", field(F.col("_j"), "car").alias("car"),
                     field(F.col("_j"), "speed").alias("speed")))
    return above_threshold_text(typed, "speed", 60).select("msg_offset", "car", "speed")


TEXT_SPEED_VIOLATION_FILTER_SQL = f"""
WITH m AS (SELECT msg_offset, json_extract_string(value, '$.car') AS car,
                  json_extract_string(value, '$.speed') AS speed
           FROM reading_messages
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
SELECT msg_offset, car, speed FROM m
WHERE regexp_matches(speed, '{DECIMAL_TEXT}') AND CAST(speed AS DOUBLE) > 60
"""


def reading_message_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of raw traffic messages by format (snake, camel, no time, broken, null)."""
    m = reading_messages(spark, tables_dir)
    return (m.groupBy(utc_date("msg_time").alias("day"),
                      message_format(F.col("value")).alias("format"))
            .agg(F.count(F.lit(1)).alias("messages")))


READING_MESSAGE_FORMAT_REPORT_SQL = """
WITH m AS (SELECT msg_time, value,
                  CASE WHEN value IS NOT NULL AND json_valid(value)
                            AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS k
           FROM reading_messages)
SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN value IS NULL THEN 'null'
            WHEN k IS NULL THEN 'not_object'
            WHEN list_contains(k, 'action_time') THEN 'snake'
            WHEN list_contains(k, 'actionTime') THEN 'camel'
            ELSE 'no_time' END AS format,
       count(*) AS messages
FROM m GROUP BY ALL
"""


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-least-once redelivery on both raw topics: repeats of an earlier message's text."""
    def audit(name: str) -> DataFrame:
        m = read_table(spark, tables_dir, name)
        per_value = m.groupBy("value").agg(F.count(F.lit(1)).alias("_n"))
        return per_value.agg(
            F.lit(name).alias("topic"),
            F.sum("_n").cast("bigint").alias("messages"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("null_values"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n") - 1)), F.lit(0))
            .cast("bigint").alias("redelivered"),
            F.count("value").alias("distinct_values"))
    return audit("reading_messages").unionByName(audit("violation_messages"))


REDELIVERY_AUDIT_SQL = """
SELECT 'reading_messages' AS topic, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(value) - count(DISTINCT value) AS redelivered,
       count(DISTINCT value) AS distinct_values
FROM reading_messages
UNION ALL
SELECT 'violation_messages', count(*), count(*) FILTER (WHERE value IS NULL),
       count(value) - count(DISTINCT value), count(DISTINCT value)
FROM violation_messages
"""

# --- violation CSV ---------------------------------------------------------------


def ingest_violation_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed violations from raw CSV lines; unreadable lines go to the quarantine."""
    good, _ = ingest_violation_lines(violation_messages(spark, tables_dir))
    return good


def violation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation lines that do not parse, with offset and reason."""
    _, bad = ingest_violation_lines(violation_messages(spark, tables_dir))
    return bad


# Valid violation lines in DuckDB.
VALID_LINES_CTE = """
WITH p AS (SELECT msg_offset, msg_time, string_split(value, ',') AS f FROM violation_messages
           WHERE value IS NOT NULL),
v AS (SELECT msg_offset, msg_time, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS car,
             f[3] AS violation, TRY_CAST(f[4] AS BIGINT) AS create_time
      FROM p WHERE len(f) >= 4 AND regexp_matches(f[1], '^-?[0-9]+$')
                   AND regexp_matches(f[4], '^-?[0-9]+$'))
"""

INGEST_VIOLATION_MESSAGES_SQL = VALID_LINES_CTE + """
SELECT msg_offset, id, car, violation, create_time FROM v
WHERE id IS NOT NULL AND create_time IS NOT NULL
"""


def flag_repeat_violations(violations: DataFrame,
                           within_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Add ``_repeat``: the plate's previous line, in offset order, is within the window.

    Compares ``create_time`` with that of the same plate's previous valid
    line (absolute difference, inclusive); the first line of a plate is
    never a repeat.  Every line moves the plate's previous time on, and
    the violation text is not compared.
    """
    return repeat_within(violations, ["car"], "create_time", "msg_offset", within_seconds,
                         SCAN_BUCKET_ROWS)


def _valid_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_violation_lines(violation_messages(spark, tables_dir), require_64_bit=False)
    return parsed.where(F.col("_reason").isNull()).select(
        "msg_offset", "msg_time", "id", "car", "violation", "create_time")


def repeat_plate_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation lines whose plate was last seen within 5 seconds of this line's time."""
    flagged = flag_repeat_violations(_valid_violations(spark, tables_dir))
    return flagged.where("_repeat").select("msg_offset", "id", "car", "violation", "create_time")


REPEAT_FLAGS_CTE = VALID_LINES_CTE + """
, r AS (SELECT *, abs(create_time - lag(create_time) OVER (PARTITION BY car ORDER BY msg_offset))
                  <= 5 AS rep FROM v)
"""

REPEAT_PLATE_VIOLATIONS_SQL = REPEAT_FLAGS_CTE + """
SELECT msg_offset, id, car, violation, create_time FROM r WHERE rep
"""


def repeat_offender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate: lines flagged as 5-second repeats, all valid lines, first flagged offset."""
    flagged = flag_repeat_violations(_valid_violations(spark, tables_dir))
    per_car = flagged.groupBy("car").agg(
        F.count(F.when(F.col("_repeat"), 1)).alias("repeats"),
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("_repeat"), F.col("msg_offset"))).alias("first_flag_offset"))
    return per_car.where(F.col("repeats") > 0)


REPEAT_OFFENDER_COUNTS_SQL = REPEAT_FLAGS_CTE + """
SELECT car, count(*) FILTER (WHERE rep) AS repeats, count(*) AS lines,
       min(msg_offset) FILTER (WHERE rep) AS first_flag_offset
FROM r GROUP BY car HAVING count(*) FILTER (WHERE rep) > 0
"""


def violation_line_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw violation lines counted by parse outcome, redeliveries included."""
    m = violation_messages(spark, tables_dir)
    return (m.groupBy(violation_line_outcome(F.col("value")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines")))


VIOLATION_LINE_ERROR_REPORT_SQL = """
WITH p AS (SELECT value, string_split(value, ',') AS f FROM violation_messages)
SELECT CASE WHEN value IS NULL THEN 'null'
            WHEN value = '' THEN 'empty'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN NOT regexp_matches(f[1], '^-?[0-9]+$') THEN 'bad_id'
            WHEN NOT regexp_matches(f[4], '^-?[0-9]+$') THEN 'bad_time'
            WHEN CAST(f[4] AS DOUBLE) >= 100000000000 THEN 'ms_time'
            WHEN len(f) > 4 THEN 'extra_fields'
            ELSE 'ok' END AS outcome,
       count(*) AS lines
FROM p GROUP BY ALL
"""


def violation_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct violations and plates per violation type and UTC day.

    Redelivered lines count once (a violation is a distinct id); lines
    with a create_time outside 0..4102444799 seconds are skipped.
    """
    v = _valid_violations(spark, tables_dir).where(
        F.col("create_time").between(0, 4102444799))
    return (v.groupBy("violation", utc_date_of_seconds("create_time").alias("day"))
            .agg(F.countDistinct("id").alias("violations"),
                 F.countDistinct("car").alias("cars")))


VIOLATION_TYPE_DAILY_COUNTS_SQL = VALID_LINES_CTE + """
SELECT violation, CAST(to_timestamp(create_time) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT id) AS violations, count(DISTINCT car) AS cars
FROM v WHERE create_time BETWEEN 0 AND 4102444799 GROUP BY ALL
"""


def reading_violation_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and violation lines of the same plate arriving in the same 10 s window.

    Windows are ``[10k+5, 10k+15)`` seconds since the epoch (10 s tumbling
    windows offset by 5 s): readings by ``arrival_time``, violation lines by
    ``msg_time``.
    """
    readings = read_table(spark, tables_dir, "speed_readings").select(
        "reading_id", "car", "arrival_time")
    lines = _valid_violations(spark, tables_dir).select("msg_offset", "car", "violation",
                                                        "msg_time")
    plate = (F.col("car").isNotNull()) & (F.col("car") != "")
    pairs = window_join(readings.where(plate), lines.where(plate), "car",
                        "arrival_time", "msg_time", size_seconds=10, offset_seconds=5)
    return pairs.select("car", "window_start", "reading_id", "msg_offset", "violation")


READING_VIOLATION_WINDOW_JOIN_SQL = VALID_LINES_CTE + """
, l AS (SELECT reading_id, car,
               (epoch_us(arrival_time) - ((epoch_us(arrival_time) - 5000000) % 10000000 + 10000000)
                 % 10000000) AS ws FROM speed_readings WHERE car IS NOT NULL AND car <> ''),
r AS (SELECT msg_offset, car, violation,
             (epoch_us(msg_time) - ((epoch_us(msg_time) - 5000000) % 10000000 + 10000000)
               % 10000000) AS ws FROM v WHERE car <> '')
SELECT l.car, make_timestamptz(l.ws) AS window_start, l.reading_id, r.msg_offset, r.violation
FROM l JOIN r ON l.car = r.car AND l.ws = r.ws
"""


def violation_reading_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival, how many violation lines a camera reading confirms.

    A valid line with a plate is confirmed when a reading of the same plate
    arrives in the same 10-second window (offset by 5 s) as the window join
    pairs them.  A semi-join on (plate, window) keeps each line once, however
    many readings match.  Output: ``day``, ``lines``, ``confirmed``,
    ``share``.
    """
    plate = F.col("car").isNotNull() & (F.col("car") != "")
    lines = (_valid_violations(spark, tables_dir).where(plate)
             .withColumn("window_start", tumbling_start("msg_time", 10, 5)))
    readings = (read_table(spark, tables_dir, "speed_readings").where(plate)
                .select("car", tumbling_start("arrival_time", 10, 5).alias("window_start"))
                .distinct())
    confirmed = lines.join(readings, ["car", "window_start"], "left_semi").select(
        "msg_offset", F.lit(True).alias("_hit"))
    marked = lines.join(confirmed, "msg_offset", "left")
    out = marked.groupBy(utc_date("msg_time").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("_hit").alias("confirmed"))
    return out.withColumn("share", F.col("confirmed") / F.col("lines"))


VIOLATION_READING_MATCH_RATE_SQL = VALID_LINES_CTE + """
, l AS (SELECT msg_offset, msg_time, car,
               epoch_us(msg_time) - ((epoch_us(msg_time) - 5000000) % 10000000 + 10000000)
                 % 10000000 AS ws FROM v WHERE car <> ''),
r AS (SELECT DISTINCT car, epoch_us(arrival_time) - ((epoch_us(arrival_time) - 5000000)
                 % 10000000 + 10000000) % 10000000 AS ws
      FROM speed_readings WHERE car IS NOT NULL AND car <> ''),
m AS (SELECT l.*, EXISTS (SELECT 1 FROM r WHERE r.car = l.car AND r.ws = l.ws) AS hit FROM l)
SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE hit) AS confirmed,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM m GROUP BY ALL
"""
