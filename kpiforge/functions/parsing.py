"""Strict, never-failing parsers for text columns.

Raw exports are all text.  Each parser returns NULL for anything that is not
exactly in the expected layout instead of raising (sessions run in ANSI mode,
where a plain cast of bad text fails the job).  A regular-expression guard in
front of Spark's ``try_`` functions makes the accepted layout explicit: Spark's
own casts also accept padding, exponents and other forms the export format
rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real time, else NULL (read in the session zone, UTC)."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, DATE_FORMAT))


def date_prefix(c: Column | str) -> Column:
    """The first ten characters read as a ``yyyy-MM-dd`` day, else NULL."""
    return strict_date(F.substring(_col(c), 1, 10))


def strict_int(c: Column | str) -> Column:
    """Optional sign and digits, surrounding white space ignored, within int range; else NULL.

    Leading zeros are allowed, so ``1`` and ``01`` are the same value.
    """
    digits = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def plain_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Plain signed decimal text with a point, rounded half up to ``scale`` places.

    Comma decimals, exponents, padding, words and values with more integer
    digits than ``precision - scale`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def finite_double(c: Column | str) -> Column:
    """Text that reads as a finite number, else NULL (NaN, infinities, type suffixes and hexadecimal forms are dropped)."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(_NUMBER_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def stripped(c: Column | str) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def clean_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code such as a currency or state."""
    return F.upper(F.trim(_col(c)))
