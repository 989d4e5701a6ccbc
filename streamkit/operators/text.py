"""Text operators: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.functions.text import split_dropping_trailing
from streamkit.operators.aggregates import keyed_sum


def tokenize(df: DataFrame, text: str = "value", sep: str = " ") -> DataFrame:
    """One row per token of ``text``: ``position`` (from 0) and ``token``.

    Splits on every single ``sep``; trailing empty tokens are dropped,
    leading and inner ones kept, case and punctuation untouched.  Null text
    gives no rows.
    """
    return df.select("*", F.posexplode(split_dropping_trailing(text, sep))
                     .alias("position", "token"))


def word_count(df: DataFrame, text: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of each word over all rows (repeated rows count every time)."""
    words = df.select(F.explode(split_dropping_trailing(text, sep)).alias("word"))
    return keyed_sum(words, ["word"], name="word_count")
