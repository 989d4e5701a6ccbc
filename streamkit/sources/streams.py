"""Stream sources and sinks: Kafka, sockets, text folders, console.

Kafka needs the ``spark-sql-kafka`` package on the classpath of the
cluster; everything else is built into Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Message values of a topic as text, with their position.

    Columns: ``value`` (string), ``msg_partition``, ``msg_offset``,
    ``msg_time``; keys are ignored.  ``starting`` applies to a first run
    only (``latest``, ``earliest`` or per-partition JSON); afterwards the
    checkpoint decides where to resume.  Partition and offset give the
    arrival order that per-key state needs.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_time"))


def kafka_payload(df: DataFrame, value: str | None = None,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """The one ``value`` text column a Kafka sink publishes (unkeyed).

    Without ``value`` every row becomes one JSON object of its columns,
    null columns left out; ``rename`` gives other field names, such as the
    camelCase names some consumers expect.
    """
    if value is None:
        rename = rename or {}
        fields = [F.col(c).alias(rename.get(c, c)) for c in df.columns]
        return df.select(F.to_json(F.struct(*fields)).alias("value"))
    return df.select(F.col(value).cast("string").alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str,
                value: str | None = None, trigger: str | None = None,
                rename: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a stream to a topic as unkeyed text messages (at-least-once)."""
    writer = (kafka_payload(df, value, rename).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def write_kafka_json(df: DataFrame, servers: str, topic: str, checkpoint: str,
                     rename: dict[str, str] | None = None,
                     trigger: str | None = None) -> StreamingQuery:
    """Publish each row as one JSON object message (null columns left out)."""
    return write_kafka(df, servers, topic, checkpoint, value=None, trigger=trigger,
                       rename=rename)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, one ``value`` row per line.

    A socket cannot be replayed, so a restarted query loses what it had not
    finished; use :func:`read_text_folder` or Kafka where restarts matter.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())


def read_text_folder(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files dropped into a folder: the same ``value`` column as a socket,
    but replayable and read in parallel."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def write_console(df: DataFrame, rows: int, mode: str = "append") -> StreamingQuery | None:
    """Print the first ``rows`` result rows of each of a stream's micro-batches, or of a table.

    Write to files or a topic to keep every row.
    """
    if df.isStreaming:
        return (df.writeStream.format("console").outputMode(mode)
                .option("numRows", str(rows)).option("truncate", "false").start())
    df.show(rows, truncate=False)
    return None
