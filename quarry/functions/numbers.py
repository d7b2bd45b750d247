"""Column functions for decimals and for parsing exported text.

Rounding follows the warehouse: numbers are rounded half away from zero
(Spark's ``round`` on decimals does this). A ``numeric(p, s)`` column
overflows when the rounded magnitude needs more than ``p - s`` integer digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,4})?\z"
_ISO_DATE = r"^((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero."""
    return F.round(_col(c), scale)


def overflows_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """True where the value, rounded to ``scale``, does not fit ``decimal(precision, scale)``."""
    limit = F.lit(10 ** (precision - scale))
    return F.abs(round_half_away(c, scale)) >= limit


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero and store as ``decimal(precision, scale)``; null on overflow.

    Loads check :func:`overflows_decimal` first and fail instead of storing a null.
    """
    return round_half_away(c, scale).try_cast(f"decimal({precision},{scale})")


def parse_integer(text: str | Column, spark_type: str = "bigint") -> Column:
    """Optional minus and digits, surrounding spaces ignored; anything else is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER), t.try_cast(spark_type))


def parse_decimal(text: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Optional minus, digits, optionally a point and one to four digits."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(text: str | Column) -> Column:
    """``M/D/YYYY`` or ``YYYY-MM-DD`` naming a real calendar day, else null."""
    t = F.trim(_col(text))
    iso = F.try_to_date(
        F.when(t.rlike(_ISO_DATE), t), "yyyy-MM-dd"
    )
    us_text = F.when(
        t.rlike(_US_DATE),
        F.format_string(
            "%s-%s-%s",
            F.regexp_extract(t, _US_DATE, 3),
            F.lpad(F.regexp_extract(t, _US_DATE, 1), 2, "0"),
            F.lpad(F.regexp_extract(t, _US_DATE, 2), 2, "0"),
        ),
    )
    us = F.try_to_date(us_text, "yyyy-MM-dd")
    return F.coalesce(iso, us)
