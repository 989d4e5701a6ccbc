"""Lines of growing files arrive whole and once, wherever the pieces and ranges end."""

from __future__ import annotations

import os
import random

import pytest

from streamkit.sources import growing_files


@pytest.mark.parametrize("block,span", [(1, 7), (5, 3), (64, 1000)])
def test_ranges_share_the_lines_among_them(scratch_dir, monkeypatch, block, span):
    rng = random.Random(block)
    monkeypatch.setattr(growing_files, "BLOCK_BYTES", block)
    monkeypatch.setattr(growing_files, "RANGE_BYTES", span)
    # Made-up lines: empty ones, characters of several bytes, one without an end.
    text = "".join(rng.choice(["", "a", "汉字", "é" * 20, "long " * 9]) + "\n" for _ in range(60)) + "open"
    data = text.encode()
    with open(f"{scratch_dir}/log", "wb") as f:
        f.write(data)
    reader, got, seen = growing_files._Reader(scratch_dir), [], {}
    assert reader.latestOffset() == {"log": len(data)}
    for end in [*sorted(rng.sample(range(len(data)), 9)), len(data)]:
        for part in reader.partitions(seen, {"log": end}):
            got += [tuple(r.values())[1:] for batch in reader.read(part) for r in batch.to_pylist()]
        seen = {"log": end}
    at, want = 0, []
    for line in text.split("\n")[:-1]:
        want.append((at, line))
        at += len(line.encode()) + 1
    assert got == want


def test_a_restarted_query_goes_on_in_the_middle_of_a_line(spark, scratch_dir):
    live, out, ckpt = (os.path.join(scratch_dir, n) for n in ("live", "out", "ckpt"))
    os.makedirs(live)

    def append_and_read(data: bytes) -> None:
        with open(f"{live}/a.log", "ab") as f:
            f.write(data)
        query = (growing_files.read_growing_files(spark, live).writeStream.format("parquet")
                 .option("checkpointLocation", ckpt).start(out))
        query.processAllAvailable()
        query.stop()

    whole = "first\nsecond é\n\nthird\n".encode()
    for begin, end in [(0, 3), (3, 14), (14, 15), (15, len(whole))]:
        append_and_read(whole[begin:end])
    rows = spark.read.parquet(out).orderBy("line_start").collect()
    assert [tuple(r) for r in rows] == [("a.log", 0, "first"), ("a.log", 6, "second é"), ("a.log", 16, ""), ("a.log", 17, "third")]
