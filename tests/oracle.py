"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for name in frame.columns:
        s = frame[name]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype(object)
        elif s.dtype == object:
            s = s.map(_plain)
        elif pd.api.types.is_float_dtype(s.dtype):
            s = s.astype(object).where(s.notna(), None)
        elif pd.api.types.is_integer_dtype(s.dtype) or pd.api.types.is_bool_dtype(s.dtype):
            s = s.astype(object).where(s.notna(), None)
        out[name] = s
    return pd.DataFrame(out)


def _plain(v):
    import datetime as dt
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    got, want = _normalise(got), _normalise(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(map(tuple, got.itertuples(index=False)), key=_sort_key)
    w = sorted(map(tuple, want.itertuples(index=False)), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w)
           if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(result, tables_dir: str, sql: str, rel: float = 1e-9,
                       allow_empty: bool = False) -> None:
    """Run ``sql`` in DuckDB and compare it with the Spark DataFrame ``result``."""
    want = duck(tables_dir).sql(sql).df()
    got = result.toPandas()
    if not allow_empty:
        assert len(want) > 0, "the oracle returned no rows"
    assert_frames_match(got, want, rel)
