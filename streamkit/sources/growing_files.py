"""Text lines of files that grow while a stream reads them.

Spark's own text source reads a file once, when it appears.  This one follows files
that other programs append to, such as logs, and keeps its place as a byte position
per file.  Unlike a socket it can be read again: a restarted query goes on
in the middle of a file without loss or repeats.

A line belongs to the byte range that holds its line feed.  Ranges can
therefore end anywhere, inside a line or a character, and a large one is read
by several tasks.  The files lie in a folder that all executors mount.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RANGE_BYTES = 64 << 20  # read by one task
BLOCK_BYTES = 4 << 20  # held in memory at once, besides the line it ends in
SCHEMA = "file string, line_start long, value string"


@dataclass
class ByteRange(InputPartition):
    file: str
    start: int
    end: int


class _Reader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {e.name: e.stat().st_size for e in os.scandir(self.folder) if e.is_file() and not e.name.startswith(".")}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return [ByteRange(name, at, min(at + RANGE_BYTES, size)) for name, size in sorted(end.items())
                for at in range(start.get(name, 0), size, RANGE_BYTES)]

    def read(self, part: ByteRange) -> Iterator[pa.RecordBatch]:
        with open(os.path.join(self.folder, part.file), "rb") as file:
            at, rest = None, b""
            for begin in range(part.start, part.end, BLOCK_BYTES):
                file.seek(begin)
                block = file.read(min(BLOCK_BYTES, part.end - begin))
                if at is None:
                    if b"\n" not in block:
                        continue
                    # The first line to end here may have begun long before.
                    at = line_start(file, begin)
                    file.seek(at)
                    rest = file.read(begin - at)
                *lines, rest = (rest + block).split(b"\n")
                starts = []
                for line in lines:
                    starts.append(at)
                    at += len(line) + 1
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([part.file] * len(lines), pa.string()), "line_start": pa.array(starts, pa.int64()),
                    "value": pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())})


def line_start(file, at: int) -> int:
    """The position after the last line feed before ``at``."""
    while at > 0:
        begin = max(0, at - BLOCK_BYTES)
        file.seek(begin)
        found = file.read(at - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        at = begin
    return 0


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files")`` with the option ``path``, a folder."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> _Reader:
        return _Reader(self.options["path"].removeprefix("file:"))


def read_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in ``folder`` as a stream: ``file``, ``line_start`` (in bytes), ``value``.

    Only a line feed ends a line; a file's last piece is a line once its line
    feed is written.  Bytes that are no UTF-8 become replacement characters.
    Files may grow and be added, but not be rewritten.  Names that begin with a dot are left out.
    """
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").option("path", folder).load()
