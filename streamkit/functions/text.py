"""Text expressions: splitting, number checks and term normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Patterns end in \z: a dollar sign would also match before a final line break.
# Whole-number text: an optional minus and ASCII digits, nothing else.
INT_TEXT = r"^-?[0-9]+\z"
# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal text that may also carry an exponent, such as "3e1".
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A well-formed plate: one non-ASCII letter, one of A-Z, five of A-Z or 0-9.
PLATE_TEXT = r"^[\p{L}&&[^\x00-\x7F]][A-Z][A-Z0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, sep: str = " ") -> Column:
    """Split on every occurrence of ``sep``, dropping trailing empty pieces.

    Leading and inner empty pieces are kept: ``"a  b "`` gives
    ``["a", "", "b"]`` and ``" a"`` gives ``["", "a"]``.  The empty text
    gives one empty piece and text made only of separators gives none.
    Null stays null.
    """
    text = _col(text)
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when((trimmed == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))


def is_int_text(text: Column | str) -> Column:
    """True when the text is an optional minus followed by ASCII digits."""
    return F.coalesce(_col(text).rlike(INT_TEXT), F.lit(False))


def parse_long(text: Column | str) -> Column:
    """Whole-number text as BIGINT; null unless it is :data:`INT_TEXT` and fits 64 bits."""
    text = _col(text)
    return F.when(is_int_text(text), text.try_cast("bigint"))


def is_decimal_text(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def is_number_text(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(NUMBER_TEXT), F.lit(False))


def is_plate(text: Column | str) -> Column:
    """True for a well-formed plate (see :data:`PLATE_TEXT`); null for null."""
    return _col(text).rlike(PLATE_TEXT)


def _normalise_one(value):
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(folded.split())


@pandas_udf(StringType())
def normalise_term(values: pd.Series) -> pd.Series:
    """NFKC form, full case folding, white-space runs collapsed and trimmed.

    Spark has no built-in Unicode normalisation, so this one step runs in
    Python, Arrow-batched; everything around it stays in the JVM.
    """
    return values.map(_normalise_one)
