"""Parquet tables of the traffic feeds, as batch tables or replayable streams.

Schemas are fixed here and applied on read; nothing is inferred from data.
Zero-padded ids (monitor, road, area, camera) stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas of the feed tables (Spark DDL).
SCHEMAS: dict[str, str] = {
    "speed_readings": (
        "reading_id BIGINT, action_time BIGINT, monitor_id STRING, camera_id STRING, "
        "car STRING, speed DOUBLE, road_id STRING, area_id STRING, arrival_time TIMESTAMP"),
    "monitor_limits": (
        "monitor_id STRING, road_id STRING, speed_limit INT, area_id STRING, "
        "version INT, updated_at TIMESTAMP"),
    "reading_messages": (
        "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING"),
    "violation_messages": (
        "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING"),
    "purchase_events": (
        "purchase_id BIGINT, username STRING, price INT, event_time TIMESTAMP, "
        "arrival_time TIMESTAMP"),
    "page_clicks": "ts TIMESTAMP, page_id INT, clicks INT, arrival_time TIMESTAMP",
    "search_terms": "arrival_time TIMESTAMP, value STRING",
    "sensor_readings": "seq BIGINT, sensor_key STRING, value INT, arrival_time TIMESTAMP",
    "city_temperatures": "msg_offset BIGINT, city STRING, temperature STRING, msg_time TIMESTAMP",
}


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A bounded table of literal rows with an explicit schema (for small inputs and tests)."""
    return spark.createDataFrame(rows, schema)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame with its fixed schema.

    Parquet keeps filters and column pruning at the scan, so callers select
    and filter freely without reading columns they do not use.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one table, or a table's own path, as a stream.

    New files dropped into ``path`` become new micro-batches.  Unlike a
    socket this source is replayable, so a checkpointed query resumes
    without loss after a restart.
    """
    if path.endswith(".parquet"):
        # A table may be a single file, which only a pattern can name here.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
