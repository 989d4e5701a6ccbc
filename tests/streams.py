"""Helpers to replay a table as a stream of files in a fixed order."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def sorted_table(tables_dir: str, name: str, order: str) -> pa.Table:
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    return table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))


def write_chunks(table: pa.Table, folder: str, chunks: int, start_time: float = 1_700_000_000.0,
                 prefix: str = "part") -> list[str]:
    """Write ``table`` in order as ``chunks`` parquet files with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = -(-table.num_rows // chunks)
    for i in range(chunks):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"{prefix}-{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (start_time + i, start_time + i))
        paths.append(path)
    return paths
