"""The saved state of a stopped running-maximum job is a table, and reading it does no harm."""

from __future__ import annotations

import os

from streamkit.plans.sensors import sensor_running_max
from streamkit.sources.tables import stream_table
from streamkit.streaming import jobs
from tests.streams import sorted_table, write_chunks


def test_state_can_be_read_between_two_runs(spark, sf0001, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    table = sorted_table(sf0001, "sensor_readings", "seq")
    half = table.num_rows // 2

    def run_and_read(part, name):
        write_chunks(part, src, 2, prefix=name)
        stream = stream_table(spark, src, "sensor_readings", max_files_per_trigger=1)
        jobs.run_running_max(stream, out, ckpt, available_now=True).awaitTermination()
        return {r.sensor_key: r.saved_max for r in jobs.saved_maxima(spark, ckpt).collect()}

    def largest(part):
        best = {}
        for key, value in zip(part["sensor_key"].to_pylist(), part["value"].to_pylist()):
            if value is not None:
                best[key] = max(value, best.get(key, value))
        return best

    assert run_and_read(table.slice(0, half), "a") == largest(table.slice(0, half))
    assert run_and_read(table.slice(half), "b") == largest(table)
    given = {(r.seq, r.running_max) for r in spark.read.parquet(out).collect()}
    assert given == {(r.seq, r.running_max) for r in sensor_running_max(spark, sf0001).collect()}
