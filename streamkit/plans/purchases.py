"""Jobs over purchase events and page clicks: windowed totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.time import utc_date
from streamkit.operators.aggregates import top_n_per_group, window_top_n
from streamkit.operators.closing import published_top_n, published_totals
from streamkit.operators.totals import with_rows_below
from streamkit.operators.windows import (
    cumulate_totals,
    hop,
    report_line,
    ts_text,
    tumble,
    with_event_time,
)
from streamkit.session import stored
from streamkit.sources.tables import read_table


def purchases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_events")


def _timed_purchases(spark: SparkSession, tables_dir: str, delay: str | None = None) -> DataFrame:
    p = purchases_table(spark, tables_dir).where(F.col("event_time").isNotNull())
    return with_event_time(p, "event_time", delay)


def _count_and_total():
    return [F.count(F.lit(1)).alias("cnt"), F.sum("price").cast("bigint").alias("total_price")]


def purchase_tumbling_sum_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price totals per user and 10-minute window, with a comma-joined report line."""
    w = tumble(_timed_purchases(spark, tables_dir), "event_time", ["username"],
               [F.sum("price").cast("bigint").alias("total_price")], "10 minutes")
    line = report_line(F.col("username"), F.col("total_price"), ts_text("window_start"),
                       ts_text("window_end"))
    return w.select("username", "window_start", "window_end", "total_price", line.alias("line"))


PURCHASE_TUMBLING_SUM_LINES_SQL = """
WITH w AS (SELECT username, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
                  CAST(sum(price) AS BIGINT) AS total_price
           FROM purchase_events WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT username, window_start, window_start + INTERVAL 10 MINUTE AS window_end, total_price,
       username || ',' || coalesce(CAST(total_price AS VARCHAR), '') || ',' ||
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' ||
       strftime((window_start + INTERVAL 10 MINUTE) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         AS line
FROM w
"""


def purchase_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and price total per user in 60-second windows."""
    return tumble(_timed_purchases(spark, tables_dir), "event_time", ["username"],
                  _count_and_total(), "60 seconds")


PURCHASE_MINUTE_TOTALS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       username, count(*) AS cnt, CAST(sum(price) AS BIGINT) AS total_price
FROM purchase_events WHERE event_time IS NOT NULL GROUP BY ALL
"""


def purchase_hop_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and price total per user, 10-minute windows every 5 minutes."""
    return hop(_timed_purchases(spark, tables_dir), "event_time", ["username"],
               _count_and_total(), "10 minutes", "5 minutes")


PURCHASE_HOP_TOTALS_SQL = """
WITH s AS (SELECT username, price,
                  time_bucket(INTERVAL 5 MINUTE, event_time) - i * INTERVAL 5 MINUTE AS ws
           FROM purchase_events, range(2) AS t(i) WHERE event_time IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, username, count(*) AS cnt,
       CAST(sum(price) AS BIGINT) AS total_price
FROM s GROUP BY ALL
"""


def purchase_day_to_date_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: count and price total from midnight to each hour end."""
    p = _timed_purchases(spark, tables_dir)
    out = cumulate_totals(p, "event_time", ["username"], counts={"cnt": F.lit(1)},
                          sums={"total_price": F.col("price")}, step="1 hour", size="1 day")
    return out.select("username", "window_start", "window_end", "cnt",
                      F.col("total_price").cast("bigint").alias("total_price"))


PURCHASE_DAY_TO_DATE_TOTALS_SQL = """
WITH h AS (SELECT username, time_bucket(INTERVAL 1 DAY, event_time) AS d,
                  CAST(date_part('hour', event_time AT TIME ZONE 'UTC') AS INTEGER) AS hr, price
           FROM purchase_events WHERE event_time IS NOT NULL),
e AS (SELECT username, d, hr, k FROM (SELECT DISTINCT username, d, hr FROM h),
             range(1, 25) AS t(k) WHERE k > hr),
ends AS (SELECT DISTINCT username, d, k FROM e)
SELECT ends.username, ends.d AS window_start, ends.d + ends.k * INTERVAL 1 HOUR AS window_end,
       count(*) AS cnt, CAST(sum(h.price) AS BIGINT) AS total_price
FROM ends JOIN h ON h.username = ends.username AND h.d = ends.d AND h.hr < ends.k
GROUP BY ends.username, ends.d, ends.k
"""


def _distinct_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = purchases_table(spark, tables_dir).select("purchase_id", "username", "price", "event_time")
    return p.where(F.col("event_time").isNotNull()).distinct()


def purchase_user_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: distinct purchases, revenue, refunds and null prices."""
    p = _distinct_purchases(spark, tables_dir)
    return p.groupBy("username", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("price") > 0, F.col("price"))), F.lit(0))
        .cast("bigint").alias("revenue"),
        F.count(F.when(F.col("price") < 0, 1)).alias("refunds"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_price"))


PURCHASE_USER_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT purchase_id, username, price, event_time FROM purchase_events
           WHERE event_time IS NOT NULL)
SELECT username, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE price > 0), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE price < 0) AS refunds,
       count(*) FILTER (WHERE price IS NULL) AS null_price
FROM d GROUP BY ALL
"""


def purchase_daily_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the five users with the highest purchase totals (refunds included)."""
    p = _distinct_purchases(spark, tables_dir)
    totals = (p.groupBy(utc_date("event_time").alias("day"), "username")
              .agg(F.sum("price").cast("bigint").alias("total_price"))
              .where(F.col("total_price").isNotNull()))
    ranked = top_n_per_group(totals, ["day"], [F.desc("total_price"), F.asc("username")], 5)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "username",
                         "total_price")


PURCHASE_DAILY_TOP_USERS_SQL = """
WITH d AS (SELECT DISTINCT purchase_id, username, price, event_time FROM purchase_events
           WHERE event_time IS NOT NULL),
t AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, username,
             CAST(sum(price) AS BIGINT) AS total_price
      FROM d GROUP BY ALL HAVING sum(price) IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, username, total_price FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_price DESC, username) AS rank
  FROM t) WHERE rank <= 5
"""


def hourly_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour, the two pages with the most clicks, numbered by rank.

    Ties go to the lower page id and null sums rank last.
    """
    c = read_table(spark, tables_dir, "page_clicks").where(F.col("page_id").isNotNull())
    ranked = window_top_n(with_event_time(c, "ts"), "event_time", "page_id", "clicks",
                          "1 hour", 2)
    return ranked.select("page_id", "cnt", "rn", "window_start", "window_end")


HOURLY_TOP_PAGES_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, page_id,
                  CAST(sum(clicks) AS BIGINT) AS cnt
           FROM page_clicks WHERE page_id IS NOT NULL GROUP BY ALL)
SELECT page_id, cnt, CAST(rn AS INTEGER) AS rn, window_start,
       window_start + INTERVAL 1 HOUR AS window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC NULLS LAST, page_id)
         AS rn FROM w) WHERE rn <= 2
"""


def hourly_top_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most clicked pages of each hour as published when the hour closes, 10 seconds late.

    :func:`streamkit.streaming.jobs.window_top_n_stream` is the live job.
    """
    clicks = read_table(spark, tables_dir, "page_clicks")
    return published_top_n(clicks, "ts", "arrival_time", "page_id", "clicks", "1 hour", "10 seconds", 2)


HOURLY_TOP_PAGES_STREAM_SQL = """
WITH c AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end FROM page_clicks),
closed AS (SELECT e.window_end, min(r.arrival_time) AS emitted_at
           FROM (SELECT DISTINCT window_end FROM c) e
           JOIN page_clicks r ON r.ts >= e.window_end + INTERVAL 10 SECOND GROUP BY ALL),
w AS (SELECT page_id, window_end, emitted_at, CAST(sum(clicks) AS BIGINT) AS cnt
      FROM c JOIN closed USING (window_end)
      WHERE page_id IS NOT NULL AND arrival_time <= emitted_at GROUP BY ALL)
SELECT page_id, cnt, CAST(rn AS INTEGER) AS rn, window_end - INTERVAL 1 HOUR AS window_start, window_end,
       emitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC NULLS LAST, page_id) AS rn
  FROM w) WHERE rn <= 2
"""


def purchase_day_to_date_emission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-to-date count and total per user as published when each hour closes, 3 seconds late.

    A late purchase is missing from the hours closed before it arrives and
    counts in the later ones of its day.
    """
    out = published_totals(purchases_table(spark, tables_dir), "event_time", "arrival_time", ["username"],
                           {"cnt": F.lit(1)}, {"total_price": F.col("price")}, "1 hour", "1 day", "3 seconds")
    return out.select("username", "window_start", "window_end", "cnt",
                      F.col("total_price").cast("bigint").alias("total_price"), "emitted_at")


PURCHASE_DAY_TO_DATE_EMISSION_SQL = """
WITH p AS (SELECT *, time_bucket(INTERVAL 1 DAY, event_time) AS window_start FROM purchase_events
           WHERE event_time IS NOT NULL),
e AS (SELECT window_start, window_start + k * INTERVAL 1 HOUR AS window_end
      FROM (SELECT DISTINCT window_start FROM p), range(1, 25) AS t(k)),
closed AS (SELECT e.window_start, e.window_end, min(p.arrival_time) AS emitted_at
           FROM e JOIN p ON p.event_time >= e.window_end + INTERVAL 3 SECOND GROUP BY ALL)
SELECT username, window_start, window_end, count(*) AS cnt, CAST(sum(price) AS BIGINT) AS total_price,
       emitted_at
FROM p JOIN closed USING (window_start) WHERE event_time < window_end AND arrival_time <= emitted_at
GROUP BY ALL
"""


def purchase_user_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer's recency, frequency and revenue, each scored from 1 to 5 among all buyers.

    A score is the fifth of the buyers in which a value lies, counted by the
    buyers strictly below it, so equal values score the same.
    """
    name = F.translate(F.trim("username"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    users = stored(_distinct_purchases(spark, tables_dir).groupBy(name.alias("username")).agg(
        F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue")), "buyers")
    count = users.count()
    scored = users
    for value, score in [("last_purchase", "recency_score"), ("purchases", "frequency_score"),
                         ("revenue", "revenue_score")]:
        fifth = F.expr(f"5 * {score} div {max(count, 1)}")
        scored = with_rows_below(scored, value, score).withColumn(score, (fifth + 1).cast("int"))
    return scored


PURCHASE_USER_SCORES_SQL = """
WITH d AS (SELECT DISTINCT purchase_id, username, price, event_time FROM purchase_events
           WHERE event_time IS NOT NULL),
u AS (SELECT translate(trim(username, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS username, max(event_time) AS last_purchase, count(*) AS purchases,
             CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue FROM d GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER)
            AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER)
            AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM u
"""
