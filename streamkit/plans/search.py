"""Jobs over search messages: word counts, tokens, term windows, top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import normalise_term
from streamkit.functions.time import utc_date
from streamkit.operators.aggregates import top_n_per_group
from streamkit.operators.corrections import frequent_neighbours
from streamkit.operators.joins import tagged_union
from streamkit.operators.text import tokenize, word_count
from streamkit.operators.windows import hop, report_line, ts_text, tumble, with_event_time
from streamkit.sources.tables import read_table


def search_terms_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_terms")


def word_count_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each space-separated word of all search messages with its total count."""
    return word_count(search_terms_table(spark, tables_dir))


# Split in DuckDB keeping trailing empties, then drop the trailing run:
# trailing spaces are trimmed first, and text of only spaces gives nothing.
SPLIT_CTE = """
WITH s AS (SELECT value, rtrim(value, ' ') AS t FROM search_terms WHERE value IS NOT NULL),
pieces AS (SELECT value, unnest(string_split(t, ' ')) AS token,
                  generate_subscripts(string_split(t, ' '), 1) - 1 AS position
           FROM s WHERE NOT (t = '' AND value <> ''))
"""

WORD_COUNT_SEARCH_TERMS_SQL = SPLIT_CTE + """
SELECT token AS word, count(*) AS word_count FROM pieces GROUP BY token
"""


def tokenize_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search message split into space-separated tokens with their positions."""
    t = tokenize(search_terms_table(spark, tables_dir).select("value"))
    return t.select("value", F.col("position").cast("int").alias("position"), "token")


TOKENIZE_SEARCH_TERMS_SQL = SPLIT_CTE + """
SELECT value, CAST(position AS INTEGER) AS position, token FROM pieces
"""


def top_search_terms_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent normalised search terms per UTC day.

    Terms are compared after NFKC normalisation, case folding and white-space
    collapsing.  Rows are first counted per (day, raw text), so the Python
    normalisation runs once per distinct text per day instead of once per
    row.
    """
    s = search_terms_table(spark, tables_dir).where(F.col("value").isNotNull())
    raw = s.groupBy(utc_date("arrival_time").alias("day"), "value").agg(
        F.count(F.lit(1)).alias("_n"))
    terms = (raw.withColumn("term", normalise_term("value"))
             .where(F.col("term").isNotNull() & (F.col("term") != ""))
             .groupBy("day", "term").agg(F.sum("_n").cast("bigint").alias("cnt")))
    ranked = top_n_per_group(terms, ["day"], [F.desc("cnt"), F.asc("term")], 10)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "term", "cnt")


def search_word_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare search words with the far more frequent word they probably stand for.

    Words are compared after NFKC normalisation and case folding.  Each
    different message is normalised once, however often it was sent.
    """
    sent = (search_terms_table(spark, tables_dir).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("sent")))
    words = (sent.select("sent", F.explode(F.split(normalise_term("value"), " ")).alias("word"))
             .where(F.col("word") != "")
             .groupBy("word").agg(F.sum("sent").alias("occurrences")))
    return frequent_neighbours(words)


def search_term_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each whole search message over 1-minute windows every 30 s of arrival."""
    s = with_event_time(search_terms_table(spark, tables_dir).where(F.col("value").isNotNull()),
                        "arrival_time")
    w = hop(s, "event_time", [F.col("value").alias("term")],
            [F.count(F.lit(1)).alias("term_count")], "1 minute", "30 seconds")
    line = report_line(ts_text("window_start"), ts_text("window_end"), F.col("term"),
                       F.col("term_count"))
    return w.select("window_start", "window_end", "term", "term_count", line.alias("line"))


SEARCH_TERM_SLIDING_COUNTS_SQL = """
WITH s AS (SELECT value AS term,
                  make_timestamptz(epoch_us(arrival_time) - epoch_us(arrival_time) % 30000000
                                   - i * 30000000) AS ws
           FROM search_terms, range(2) AS t(i) WHERE value IS NOT NULL),
w AS (SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, term,
             count(*) AS term_count FROM s GROUP BY ALL)
SELECT window_start, window_end, term, term_count,
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' ||
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || term || ',' ||
       CAST(term_count AS VARCHAR) AS line
FROM w
"""


def search_term_tumbling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each whole search message per 30-second window of arrival."""
    s = with_event_time(search_terms_table(spark, tables_dir).where(F.col("value").isNotNull()),
                        "arrival_time")
    w = tumble(s, "event_time", [F.col("value").alias("term")],
               [F.count(F.lit(1)).alias("term_count")], "30 seconds")
    return w.select("window_start", "window_end", "term", "term_count")


SEARCH_TERM_TUMBLING_COUNTS_SQL = """
WITH s AS (SELECT value AS term,
                  make_timestamptz(epoch_us(arrival_time) - epoch_us(arrival_time) % 30000000) AS ws
           FROM search_terms WHERE value IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, term, count(*) AS term_count
FROM s GROUP BY ALL
"""


def merge_and_route_mixed_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and numbers merged with their origin tag, as the text each side publishes.

    :func:`streamkit.operators.joins.route` splits the result back into the
    ``word`` and ``number`` outputs; both publish ``payload`` to one topic.
    """
    words = search_terms_table(spark, tables_dir).select(F.col("value").alias("payload"))
    numbers = read_table(spark, tables_dir, "page_clicks").select(
        F.col("clicks").cast("string").alias("payload"))
    merged = tagged_union({"word": words, "number": numbers})
    return merged.select("tag", "payload")


MERGE_AND_ROUTE_MIXED_INPUTS_SQL = """
SELECT 'word' AS tag, value AS payload FROM search_terms
UNION ALL
SELECT 'number', CAST(clicks AS VARCHAR) FROM page_clicks
"""
