"""Jobs over city temperatures held as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import NUMBER_TEXT, is_number_text
from streamkit.operators.aggregates import keyed_max
from streamkit.sources.tables import read_table


def temperatures_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_temperatures")


def city_max_temperature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city temperature table: greatest temperature text per city, in text order.

    Text order is binary, so "9" beats "35"; this is the table the upsert
    stream (:func:`streamkit.streaming.jobs.run_upsert`) keeps current.
    """
    t = temperatures_table(spark, tables_dir)
    return keyed_max(t, ["city"], "temperature", name="max_temperature")


CITY_MAX_TEMPERATURE_UPSERT_SQL = """
SELECT city, max(temperature COLLATE "C") AS max_temperature FROM city_temperatures GROUP BY city
"""


def city_max_temperature_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest temperature per city compared as numbers; non-numbers are ignored."""
    t = temperatures_table(spark, tables_dir)
    trimmed = F.trim(F.col("temperature"))
    value = F.when(is_number_text(trimmed), trimmed.try_cast("double"))
    return t.groupBy("city").agg(F.max(value).alias("max_temperature"))


CITY_MAX_TEMPERATURE_NUMERIC_SQL = f"""
SELECT city, max(CASE WHEN regexp_matches(trim(temperature, ' '), '{NUMBER_TEXT}')
                      THEN TRY_CAST(trim(temperature, ' ') AS DOUBLE) END) AS max_temperature
FROM city_temperatures GROUP BY city
"""
