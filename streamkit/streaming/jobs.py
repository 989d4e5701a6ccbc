"""Stream runners: checkpointed queries that feed tables, topics and databases.

Every runner takes a streaming DataFrame from a replayable source (Kafka,
or a folder of files) and a checkpoint folder on shared storage.  The
checkpoint holds source offsets and operator state, so a stopped query
resumes where it left off, without loss or repeats for file sinks and
upserts (at-least-once for plain inserts).
"""

from __future__ import annotations

import uuid
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.operators.dedupe import dedupe
from streamkit.operators.ingest import parse_violation_lines
from streamkit.operators.limits import current_limits, sized_broadcast
from streamkit.operators.speed import sliding_average_speed
from streamkit.operators.windows import tumble, with_event_time
from streamkit.session import stateful_session
from streamkit.streaming.stateful import (
    FEVER_OUTPUT,
    OUTAGE_OUTPUT,
    REPEAT_OUTPUT,
    RUNNING_MAX_OUTPUT,
    FeverHistoryProcessor,
    OutageProcessor,
    RepeatWithinProcessor,
    RunningMaxProcessor,
)

# How often a resumable job saves its state.
STATE_SAVE_INTERVAL = "5 seconds"


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet to ``path`` unless a finished write is already there.

    The rows go to a hidden folder beside ``path`` first, which is renamed
    once it is complete.  An interrupted write therefore leaves nothing that
    readers see, a replayed micro-batch skips outputs it completed before,
    and nothing is ever deleted or replaced.  A folder at ``path`` without a
    ``_SUCCESS`` marker is not such an output and is an error.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    final, marker, new = map(jvm.org.apache.hadoop.fs.Path, (path, f"{path}/_SUCCESS", hidden))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        return
    if fs.exists(final):
        raise FileExistsError(f"{path} holds files of an unfinished or foreign write")
    df.write.parquet(hidden)
    fs.mkdirs(final.getParent())
    if not fs.rename(new, final):
        raise OSError(f"could not rename {hidden} to {path}")


def _start(writer, trigger: str | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def to_files(df: DataFrame, sink: str, checkpoint: str, mode: str = "append",
             trigger: str | None = None, available_now: bool = False,
             fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file table; each micro-batch commits exactly once."""
    writer = (df.writeStream.format(fmt).outputMode(mode).option("path", sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, available_now)


def _time_mode(ttl_ms: int | None) -> str:
    # Expiring state needs processing time.  Such a query plans a batch at
    # every trigger to expire entries, so run it on a timed trigger: an
    # available-now trigger never finishes.
    return "None" if ttl_ms is None else "ProcessingTime"


def running_max_stream(sensors: DataFrame, ttl_ms: int | None = None) -> DataFrame:
    """Per-sensor running max on a stream, one output row per input row."""
    return (sensors.select("seq", "sensor_key", "value").groupBy("sensor_key")
            .transformWithStateInPandas(RunningMaxProcessor(ttl_ms=ttl_ms), RUNNING_MAX_OUTPUT,
                                        "Append", _time_mode(ttl_ms)))


def run_running_max(sensors: DataFrame, sink: str, checkpoint: str,
                    trigger: str = STATE_SAVE_INTERVAL, available_now: bool = False
                    ) -> StreamingQuery:
    """The resumable running-max job: state saved at every trigger (5 s) and kept after a stop.

    Restarting with the same checkpoint continues from the saved max per
    sensor and the saved source position, so the union of all runs'
    output equals one uninterrupted run.
    """
    return to_files(running_max_stream(sensors), sink, checkpoint, trigger=trigger,
                    available_now=available_now)


def saved_maxima(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The largest value per sensor in the state that :func:`run_running_max` saved, as a table.

    The job must be stopped; the table shows its last finished micro-batch.  Reading
    changes nothing, so the job can resume from the same ``checkpoint``.
    Sensors that sent only nulls have no state.
    """
    state = (stateful_session(spark).read.format("statestore").option("path", checkpoint)
             .option("stateVarName", "best").load())
    return state.select(F.col("key.sensor_key").alias("sensor_key"), F.col("value.v").alias("saved_max"))


def fever_history_stream(sensors: DataFrame, threshold: int = 38, min_count: int = 3,
                         ttl_ms: int | None = None) -> DataFrame:
    """Per-sensor fever history on a stream (list state per sensor)."""
    return (sensors.select("seq", "sensor_key", "value").groupBy("sensor_key")
            .transformWithStateInPandas(FeverHistoryProcessor(threshold, min_count, ttl_ms=ttl_ms),
                                        FEVER_OUTPUT, "Append", _time_mode(ttl_ms)))


def repeat_violations_stream(lines: DataFrame, gap: int = 5, ttl_ms: int | None = None,
                             require_64_bit: bool = False) -> DataFrame:
    """Violation lines whose plate was seen within ``gap`` of its previous line."""
    parsed = parse_violation_lines(lines, require_64_bit=require_64_bit)
    valid = parsed.where(F.col("_reason").isNull()).select(
        "msg_offset", "id", "car", "violation", "create_time")
    return (valid.groupBy("car")
            .transformWithStateInPandas(RepeatWithinProcessor(gap, ttl_ms=ttl_ms), REPEAT_OUTPUT,
                                        "Append", _time_mode(ttl_ms)))


def run_dedupe(readings: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour",
               trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append each reading id once to the clean table; dedupe state expires
    behind a watermark on arrival time."""
    clean = dedupe(readings, ["reading_id"], time="arrival_time", delay=delay)
    return to_files(clean, sink, checkpoint, trigger=trigger, available_now=available_now)


def run_average_speed(readings: DataFrame, sink: str, checkpoint: str,
                      delay: str = "0 seconds", trigger: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Append closed sliding-window averages per monitor to the average-speed table."""
    return to_files(sliding_average_speed(readings, delay=delay), sink, checkpoint,
                    trigger=trigger, available_now=available_now)


def run_upsert(df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame], None],
               keys: Sequence[str], mode: str = "update", trigger: str | None = None,
               available_now: bool = False) -> StreamingQuery:
    """Hand each micro-batch's changed rows to ``write_batch`` (an upsert by ``keys``).

    In ``update`` mode a batch holds one row per changed key; the upsert
    makes replays harmless, so the target ends equal to a single run.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(list(keys)))

    writer = (df.writeStream.outputMode(mode).foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, available_now)


class RefreshingDimension:
    """A dimension table reloaded when older than ``refresh_seconds``.

    ``load`` builds the dimension (say, a JDBC scan of the limit table) and
    ``reduce`` what is kept of it, by default the current row per monitor;
    :meth:`current` returns the cached copy, reloading it first when it is
    stale, so lookups are at most ``refresh_seconds`` behind the source.
    """

    def __init__(self, load: Callable[[], DataFrame], refresh_seconds: float = 10.0,
                 clock: Callable[[], float] = time.monotonic,
                 reduce: Callable[[DataFrame], DataFrame] = current_limits):
        self.load, self.refresh, self.clock, self.reduce = load, refresh_seconds, clock, reduce
        self._df: DataFrame | None = None
        self._at = float("-inf")

    def current(self) -> DataFrame:
        now = self.clock()
        if self._df is None or now - self._at >= self.refresh:
            fresh = self.reduce(self.load()).cache()
            fresh.count()
            if self._df is not None:
                self._df.unpersist()
            self._df, self._at = fresh, now
        return self._df


def refreshing_lookup(readings: DataFrame, dimension: RefreshingDimension,
                      write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      trigger: str | None = None, available_now: bool = False
                      ) -> StreamingQuery:
    """Enrich each micro-batch with the monitor's current limit row, reloaded every 10 s.

    ``write_batch`` also gets the batch number, by which it can store a replay only once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        dim = dimension.current().select("monitor_id", "speed_limit", "version")
        write_batch(batch.join(sized_broadcast(dim), "monitor_id", "left"), batch_id)

    writer = readings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now)


def window_top_n_stream(df: DataFrame, time: str, item: str, value: str, size: str, n: int, delay: str,
                        rank: str = "rn", parts: int = 64) -> DataFrame:
    """Top ``n`` items per tumbling window of a stream, as a stream of closed windows for any sink.

    Three aggregates follow each other, all closed by the same watermark:
    sums per item and window, the best of each of ``parts`` groups of items,
    and the best of those, so no group has to list all items of a window.
    Items rank by sum descending, nulls last, ties by item.
    """
    def best(rows: str) -> Column:
        return F.slice(F.array_sort(rows), 1, n)

    sums = (with_event_time(df, time, delay).where(F.col(item).isNotNull())
            .groupBy(F.window("event_time", size).alias("w"), item).agg(F.sum(value).cast("bigint").alias("cnt")))
    ordered = F.struct(F.col("cnt").isNull().alias("none"), (-F.col("cnt")).alias("less"), F.col(item).alias("item"))
    some = (sums.groupBy(F.window(F.window_time("w"), size).alias("w2"), F.pmod(F.xxhash64(item), F.lit(parts)).alias("p"))
            .agg(best(F.collect_list(ordered)).alias("best")))
    top = (some.groupBy(F.window(F.window_time("w2"), size).alias("w3"))
           .agg(best(F.flatten(F.collect_list("best"))).alias("best")))
    return top.select("w3", F.posexplode("best").alias("at", "b")).select(
        F.col("b.item").alias(item), (-F.col("b.less")).alias("cnt"), (F.col("at") + 1).alias(rank),
        F.col("w3.start").alias("window_start"), F.col("w3.end").alias("window_end"))


def run_window_top_n(df: DataFrame, time: str, item: str, value: str, size: str, n: int,
                     delay: str, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                     rank: str = "rn", trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Hand the top ``n`` items of each closed window to ``write_batch`` with the batch number.

    A replayed micro-batch has the same number and rows, so the step can store it once
    (:func:`streamkit.streaming.topics.batch_folders`).
    """
    top = window_top_n_stream(df, time, item, value, size, n, delay, rank)
    writer = (top.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger, available_now)


def outage_alarms_stream(readings: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Alarms of monitors that are silent for ``silence_seconds``, raised by the clock.

    Write it in ``update`` mode on a timed trigger (an available-now trigger never ends),
    into a table keyed by monitor and ``last_arrival``: the row of a raised
    alarm is replaced by the one that clears it.  While a job reads what came
    in during a stop, the clock is ahead of the rows and may raise an alarm
    that a row not yet read prevents; its row then ends with ``cleared_at`` before ``raised_at``.
    """
    return (readings.select("monitor_id", F.unix_micros("arrival_time").alias("arrival_time")).groupBy("monitor_id")
            .transformWithStateInPandas(OutageProcessor(silence_seconds * 1000), OUTAGE_OUTPUT, "Update",
                                        "ProcessingTime"))


def run_split_ingest(raw: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                     table: str, quarantine: str, checkpoint: str, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Ingest a topic into a typed table and a quarantine, exactly once per micro-batch.

    ``split`` turns raw messages into (typed rows, quarantined rows), such as
    :func:`streamkit.operators.ingest.ingest_json_readings`.  Each
    micro-batch writes both outputs into its own ``batch_id=N`` folder with
    :func:`write_once`, so a batch replayed after a failure skips what it
    finished before instead of adding it again; the checkpoint makes a
    restarted query resume after the last finished batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split(batch)
        write_once(good, f"{table}/batch_id={batch_id}")
        write_once(bad, f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    writer = raw.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now)


def run_late_split(rows: DataFrame, event_us: Column, delay_seconds: int, on_time: str,
                   late: str, checkpoint: str, trigger: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Divert rows that arrive behind the watermark to a side table, live.

    The watermark follows Spark's rule: after each micro-batch it becomes
    the largest event time seen so far minus ``delay_seconds``, and it
    applies to the next micro-batch.  A row at or behind it, which a
    windowed aggregation would drop, is written to ``late`` instead of
    ``on_time``.  The largest event time per finished batch is kept in a
    small table beside the checkpoint, and each batch's outputs go to their
    own ``batch_id=N`` folders written once (:func:`write_once`), so a
    restart resumes with the same watermark and a replayed batch never adds
    rows twice.
    """
    marks = f"{checkpoint.rstrip('/')}/watermarks"
    schema = "max_event_us long, batch_id long"
    # An empty table to start from; appending nothing keeps an existing one.
    rows.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(
        "batch_id").parquet(marks)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = spark.read.schema(schema).parquet(marks)
        # Each batch's row holds the running maximum, so the previous batch's
        # row is enough; the whole table is read only if that row is missing.
        prev = table.where(F.col("batch_id") == batch_id - 1).agg(
            F.max("max_event_us"), F.count(F.lit(1))).first()
        top = prev[0] if prev[1] else (table.where(F.col("batch_id") < batch_id)
                                       .agg(F.max("max_event_us")).first()[0])
        mark = None if top is None else top - delay_seconds * 1_000_000
        batch = batch.withColumn("_ev", event_us).persist()
        behind = F.lit(False) if mark is None else F.coalesce(F.col("_ev") <= mark, F.lit(False))
        write_once(batch.where(~behind).drop("_ev"), f"{on_time}/batch_id={batch_id}")
        write_once(batch.where(behind).drop("_ev")
                   .withColumn("watermark", F.timestamp_micros(F.lit(mark))),
                   f"{late}/batch_id={batch_id}")
        seen = batch.agg(F.max("_ev")).first()[0]
        newest = seen if top is None else (top if seen is None else max(top, seen))
        # Written last: a batch counts as done for the next one only once both outputs are.
        write_once(spark.createDataFrame([(newest,)], "max_event_us long"),
                   f"{marks}/batch_id={batch_id}")
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, available_now)
