"""Key ranges that hold about equally many rows, to copy a table in parallel.

Ranges of equal width, as a plain partitioned database scan uses, put most rows into one
task when ids are unevenly spread.  Here quantiles of the keys decide where to cut.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNITS = 64  # quantiles per range
EXACTNESS = 10  # the quantiles' rank error is below one part in this many units


def even_cuts(keys: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending cuts of a whole-number ``key``: each range reaches up to one, included.

    ``keys`` is the key column of the table, or a sample of it.  No range holds more than
    twice the mean unless all its rows share one key.
    """
    total = UNITS * ranges
    found = keys.agg(F.percentile_approx(key, [i / total for i in range(1, total)], EXACTNESS * total)).first()[0]
    weights = sorted(Counter(found or []).items())
    cuts, held = [], 0
    for value, weight in weights:
        if held + weight > 2 * UNITS - 2:
            cuts.append(value - 1)  # a frequent key starts a range of its own
            held = 0
        held += weight
        if held >= UNITS:
            cuts.append(value)
            held = 0
    return sorted(set(cuts))[:ranges - 1]


def range_of(key: str, cuts: Sequence[int]) -> Column:
    """The number of the range in which a key lies, from 0; null keys are in the first."""
    return F.coalesce(F.size(F.filter(F.lit(list(cuts)), lambda c: c < F.col(key))), F.lit(0)) if cuts else F.lit(0)


def range_predicates(column: str, cuts: Sequence[int]) -> list[str]:
    """One SQL condition per range; every row of a table meets exactly one."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *inner, f"{column} > {cuts[-1]}"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, cuts: Sequence[int],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table with one parallel query per range of ``column``."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, cuts), properties=properties or {})


def export_ranges(df: DataFrame, key: str, path: str, ranges: int = 16) -> DataFrame:
    """Write the rows of ``df`` to ``path``, a folder per key range, and list the ranges.

    Output: ``range_no`` (from 1), ``first_id``, ``last_id`` and ``rows``.  Tasks write
    the rows they read, so nothing is shuffled.  The written rows have the range in a column ``part``.
    """
    cuts = even_cuts(df.select(key), key, ranges)
    df.withColumn("part", range_of(key, cuts)).write.partitionBy("part").parquet(path)
    written = df.sparkSession.read.schema(df.select(key, F.lit(0).alias("part")).schema).parquet(path)
    per = written.groupBy("part").agg(
        F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(F.lit(1)).alias("rows")).collect()
    rows = [(i, r.first_id, r.last_id, r.rows) for i, r in enumerate(sorted(per), 1)]
    kind = df.schema[key].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"range_no int, first_id {kind}, last_id {kind}, rows bigint")
