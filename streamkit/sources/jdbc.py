"""Database input and output over JDBC: parallel scans, appends, idempotent upserts."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table, in ``partitions`` parallel range queries when possible.

    With ``partition_column`` (numeric, date or timestamp) and its bounds,
    each task reads one slice of the range; every row is read once whatever
    the bounds (they only shape the slices).  Column pruning and simple
    filters are pushed into the generated SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    return df.select(*columns) if columns else df


def append_jdbc(df: DataFrame, url: str, table: str, columns: Sequence[str] | None = None,
                batch_size: int = 1000, column_types: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Insert every row of a batch DataFrame into ``table`` (created if missing).

    Each task opens one connection and inserts in batches of ``batch_size``.
    Leave out a generated id column from ``columns`` and the database fills
    it.  For a stream, call this from ``foreachBatch`` (at-least-once: a
    replayed batch inserts again).
    """
    out = df.select(*columns) if columns else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode("append"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def _execute(spark: SparkSession, url: str, statements: Sequence[str],
             properties: dict[str, str] | None = None) -> None:
    """Run statements on one connection opened from the Spark driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        stmt.close()
    finally:
        conn.close()


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    dialect: str = "standard", greatest: str | None = None) -> str:
    """SQL that upserts the staging rows into the target by ``keys``.

    With ``greatest``, a row is updated only if that column's new value is
    greater than the stored one, by bytes where the database can tell.

    ``standard`` is SQL:2003 MERGE (Derby, PostgreSQL 15+, SQL Server,
    Oracle); ``mysql`` is INSERT ... ON DUPLICATE KEY UPDATE, which needs a
    primary or unique key on ``keys``.
    """
    q = [f'"{c}"' if dialect == "standard" else f"`{c}`" for c in columns]
    qk = {c: n for c, n in zip(columns, q)}
    if dialect == "mysql":
        def new(c: str) -> str:
            if greatest is None:
                return f"VALUES({qk[c]})"
            g = qk[greatest]
            return f"IF({g} IS NULL OR BINARY VALUES({g}) > BINARY {g}, VALUES({qk[c]}), {qk[c]})"

        # Assignments run in order, so the compared column comes last.
        changed = sorted((c for c in columns if c not in keys), key=lambda c: c == greatest)
        updates = ", ".join(f"{qk[c]} = {new(c)}" for c in changed)
        return (f"INSERT INTO {target} ({', '.join(q)}) SELECT {', '.join(q)} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{qk[k]} = s.{qk[k]}" for k in keys)
    sets = ", ".join(f"{qk[c]} = s.{qk[c]}" for c in columns if c not in keys)
    vals = ", ".join(f"s.{n}" for n in q)
    only = f" AND (t.{qk[greatest]} IS NULL OR s.{qk[greatest]} > t.{qk[greatest]})" if greatest else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED{only} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(q)}) VALUES ({vals})")


def exact_key_column(key: str) -> str:
    """Name of the column holding the exact (hex of UTF-8) form of text key ``key``."""
    return f"{key}_hex"


def _load_staged(df: DataFrame, url: str, table: str, column_types: str | None,
                 properties: dict[str, str] | None, statement: Callable[[str], str]) -> None:
    """Write ``df`` in parallel to a fresh staging table, run ``statement`` on it, drop it."""
    spark = df.sparkSession
    staging = f"{table}_stage_{uuid.uuid4().hex[:10]}"
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", staging)
              .mode("errorifexists"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    try:
        writer.save()
        _execute(spark, url, [statement(staging)], properties)
    except Exception:
        with contextlib.suppress(Exception):  # the write may have failed before the table was made
            _execute(spark, url, [f"DROP TABLE {staging}"], properties)
        raise
    _execute(spark, url, [f"DROP TABLE {staging}"], properties)


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                dialect: str = "standard", column_types: str | None = None,
                exact_keys: bool = False, greatest: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Keep one current row per key in ``table``: insert new keys, update existing ones.

    Rows are written in parallel to a fresh staging table, then one MERGE
    moves them into the target inside the database, so replaying the same
    batch leaves the table unchanged.  The batch must hold one row per key
    (a stream in ``update`` mode does).  The target must exist.

    Many databases compare text with trailing spaces ignored (PAD SPACE
    collations), so ``"a"`` and ``"a "`` would land on one row.  With
    ``exact_keys`` each text key ``k`` is matched on an added column
    ``k_hex``, the hex of its UTF-8 bytes, which the target must hold in
    its primary key in place of ``k``; other keys are matched as they are.

    ``greatest`` names a running maximum: a stored row changes only for a
    greater value, so replaying a part of the input never lowers it.
    """
    if exact_keys:
        text = [k for k in keys if isinstance(df.schema[k].dataType, StringType)]
        for k in text:
            df = df.withColumn(exact_key_column(k), F.hex(F.encode(F.col(k), "UTF-8")))
        if text:
            hex_types = ", ".join(f"{exact_key_column(k)} VARCHAR(4000)" for k in text)
            column_types = f"{column_types}, {hex_types}" if column_types else hex_types
        keys = [exact_key_column(k) if k in text else k for k in keys]
    _load_staged(df, url, table, column_types, properties, lambda staging: merge_statement(
        table, staging, keys, df.columns, dialect, greatest))


def insert_new_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                         dialect: str = "standard") -> str:
    """SQL that inserts the staging rows whose ``keys`` the target does not hold yet."""
    quote = "`" if dialect == "mysql" else '"'
    names = ", ".join(f"{quote}{c}{quote}" for c in columns)
    same = " AND ".join(f"t.{quote}{k}{quote} = s.{quote}{k}{quote}" for k in keys)
    return (f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {same})")


def insert_new_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                    dialect: str = "standard", column_types: str | None = None,
                    properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table`` once, however often the same batch is replayed.

    ``keys`` identify a row at its source (such as topic partition and
    offset) and must be stored in the table, best with an index.  The rows
    reach the table in one statement, so an interrupted batch leaves all of
    them or none.  Columns that ``df`` lacks, such as a generated id, are
    filled by the database.
    """
    _load_staged(df, url, table, column_types, properties, lambda staging: insert_new_statement(
        table, staging, keys, df.columns, dialect))
