"""Column functions for text values as the warehouse stores and compares them.

Text is compared byte for byte (Spark's default binary collation, which for
UTF-8 equals code point order). A ``varchar(n)`` column, as in the dimension
layer, accepts a value whose length without trailing spaces is at most ``n``
and cuts excess that is made only of trailing spaces.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def significant_length(c: str | Column) -> Column:
    """Length in code points after dropping trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def too_long(c: str | Column, limit: int) -> Column:
    """True where a value does not fit ``varchar(limit)``; null stays null.

    A text has at most as many characters as bytes, whose number is known, so
    the spaces and characters of short texts need not be counted.
    """
    return (F.octet_length(_col(c)) > F.lit(limit)) & (significant_length(c) > F.lit(limit))


def fit_varchar(c: str | Column, limit: int) -> Column:
    """The value as ``varchar(limit)`` stores it: trailing spaces beyond the limit cut.

    A value that is too long even without its trailing spaces is left whole,
    so that the length check still sees it.
    """
    value = _col(c)
    cut = (F.octet_length(value) > limit) & (F.length(value) > limit) & ~too_long(value, limit)
    return F.when(cut, F.substring(value, 1, limit)).otherwise(value)


def join_array(c: str | Column, sep: str) -> Column:
    """Join array elements with ``sep``, skipping nulls."""
    return F.array_join(_col(c), sep)


def _normal_form_udf():
    """Build the pandas UDF inside a function so that it ships to Python
    workers by value and needs nothing but the standard library there."""

    def normalize(values: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        spaces = re_.compile(r"\s+")

        def one(value: str) -> str:
            return spaces.sub(" ", ud.normalize("NFC", value).lower()).strip()

        return values.map(one, na_action="ignore")

    return F.pandas_udf(normalize, StringType())


def normal_form(c: str | Column) -> Column:
    """Unicode NFC, lower case, trimmed, inner white space runs as one space.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched pandas UDF. Apply it to distinct values, not to every line.
    """
    return _normal_form_udf()(_col(c))
