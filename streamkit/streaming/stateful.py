"""Per-key state on streams: running max, fever history, repeat detection.

Each processor is used with ``groupBy(key).transformWithStateInPandas``.
Spark hands a processor, per micro-batch, the rows of one key in Arrow
batches; arrival order is restored by sorting on the order column, and
the state carried between micro-batches is one value (a max, a last time)
or one list per key, kept in the checkpointed state store (RocksDB).
Memory per call is one key's share of one micro-batch, bounded by the
source's per-trigger limit (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``).

State never expires by default, as the results require.  For feeds whose
keys come and go, each processor takes ``ttl_ms``: a key's state is then
dropped after that long without an update (the query must run with the
``ProcessingTime`` time mode, which the stream builders choose for you).
Such a query plans a batch at every trigger to expire state, so it must
run on a timed trigger: an available-now trigger would never finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

RUNNING_MAX_OUTPUT = "seq long, sensor_key string, value int, running_max int"
FEVER_OUTPUT = "seq long, sensor_key string, history array<int>, history_size int"
OUTAGE_OUTPUT = "monitor_id string, last_arrival timestamp, raised_at timestamp, cleared_at timestamp"
REPEAT_OUTPUT = "msg_offset long, id long, car string, violation string, create_time long"


def _one_frame(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frames = list(rows)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class RunningMaxProcessor(StatefulProcessor):
    """Emit, for every row, the key's largest non-null value so far.

    State: the max so far (absent while the key has seen only nulls).
    """

    def __init__(self, key: str = "sensor_key", order: str = "seq", value: str = "value",
                 ttl_ms: int | None = None):
        self.key, self.order, self.value, self.ttl_ms = key, order, value, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState(
            "best", StructType([StructField("v", IntegerType(), True)]), self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _one_frame(rows, self.order)
        start = self.best.get()[0] if self.best.exists() else None
        vals = pdf[self.value].astype("float64").to_numpy()
        seed = -np.inf if start is None else float(start)
        running = np.fmax.accumulate(np.concatenate([[seed], vals]))[1:]
        out = pd.Series(running).where(np.isfinite(running))
        result = pd.DataFrame({
            "seq": pdf[self.order].astype("int64"),
            "sensor_key": pdf[self.key],
            "value": pdf[self.value].astype("Int32"),
            "running_max": out.astype("Int32")})
        last = running[-1] if len(running) else seed
        if np.isfinite(last):
            self.best.update((int(last),))
        yield result

    def close(self) -> None:
        pass


class FeverHistoryProcessor(StatefulProcessor):
    """From a key's ``min_count``-th value above ``threshold``, emit the list so far.

    State: the list of the key's values above the threshold, never reset.
    """

    def __init__(self, threshold: int = 38, min_count: int = 3, key: str = "sensor_key",
                 order: str = "seq", value: str = "value", ttl_ms: int | None = None):
        self.threshold, self.min_count = threshold, min_count
        self.key, self.order, self.value, self.ttl_ms = key, order, value, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getListState(
            "history", StructType([StructField("v", IntegerType(), True)]), self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _one_frame(rows, self.order)
        hot = pdf[pdf[self.value].notna() & (pdf[self.value] > self.threshold)]
        if hot.empty:
            return
        known = [t[0] for t in self.history.get()] if self.history.exists() else []
        seqs, hists = [], []
        new_values = [int(v) for v in hot[self.value]]
        for s, v in zip(hot[self.order], new_values):
            known.append(v)
            if len(known) >= self.min_count:
                seqs.append(int(s))
                hists.append(list(known))
        self.history.appendList([(v,) for v in new_values])
        if seqs:
            yield pd.DataFrame({"seq": seqs, "sensor_key": [key[0]] * len(seqs),
                                "history": hists,
                                "history_size": [len(h) for h in hists]})

    def close(self) -> None:
        pass


class RepeatWithinProcessor(StatefulProcessor):
    """Emit a row whose time is within ``gap`` of the key's previous row, in arrival order.

    State: the key's last time; every row updates it, the first never emits.
    """

    def __init__(self, gap: int = 5, order: str = "msg_offset", time: str = "create_time",
                 ttl_ms: int | None = None):
        self.gap, self.order, self.time, self.ttl_ms = gap, order, time, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState(
            "last", StructType([StructField("t", LongType(), True)]), self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _one_frame(rows, self.order)
        prev = self.last.get()[0] if self.last.exists() else None
        # Python integers: a difference of extreme times does not fit 64 bits.
        times = [None if pd.isna(t) else int(t) for t in pdf[self.time].astype("Int64")]
        hit = [t is not None and p is not None and abs(t - p) <= self.gap
               for t, p in zip(times, [prev, *times], strict=False)]
        if times and times[-1] is not None:
            self.last.update((times[-1],))
        elif times:
            self.last.clear()
        out = pdf[hit]
        if not out.empty:
            yield out[["msg_offset", "id", "car", "violation", "create_time"]]

    def close(self) -> None:
        pass


class OutageProcessor(StatefulProcessor):
    """Raise an alarm once a key has been silent for ``gap_ms``, even if no row arrives any more.

    State: the key's last arrival, and whether its alarm is raised.  A timer on
    the clock is moved on by every arrival.  A raised alarm appears without
    ``cleared_at`` and again with it when the key reports; a silence that is
    already over when it is read, as after a stop of the job, appears once.
    """

    def __init__(self, gap_ms: int, key: str = "monitor_id", arrival: str = "arrival_time"):
        self.gap_ms, self.key, self.arrival = gap_ms, key, arrival

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", StructType([
            StructField("at", LongType(), False), StructField("raised", LongType(), False)]))

    def _alarms(self, key, gaps: list[tuple[int, int | None]]) -> pd.DataFrame:
        last = pd.Series([a for a, _ in gaps], dtype="int64")
        cleared = pd.Series([b for _, b in gaps], dtype="Int64")
        return pd.DataFrame({"monitor_id": [key[0]] * len(gaps), "last_arrival": pd.to_datetime(last, unit="us", utc=True),
                             "raised_at": pd.to_datetime(last + self.gap_ms * 1000, unit="us", utc=True),
                             "cleared_at": pd.to_datetime(cleared, unit="us", utc=True)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, raised = self.last.get() if self.last.exists() else (None, 0)
        seen = pd.concat([pdf[self.arrival] for pdf in rows]).astype("int64").sort_values()
        gaps = []
        for at in seen:
            if last is not None and at > last and (raised or at - last > self.gap_ms * 1000):
                gaps.append((last, int(at)))
                raised = 0
            last = int(at) if last is None else max(last, int(at))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if not raised:
            self.handle.registerTimer(last // 1000 + self.gap_ms + 1)
        self.last.update((last, raised))
        if gaps:
            yield self._alarms(key, gaps)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, _ = self.last.get()
        self.last.update((last, 1))
        yield self._alarms(key, [(last, None)])

    def close(self) -> None:
        pass
