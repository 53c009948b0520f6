"""Text normalisation and strict numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Surrounding whitespace is trimmed first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; any other value is kept exactly."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def decimal_or_null(c: Column | str) -> Column:
    """Decimal value of the text as a double, NULL when it is not a number.

    Stricter than a plain cast: 'NaN', 'Infinity' and Java-style suffixes such
    as '1d' are rejected, so NaN never enters a distance computation.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncated_int_or_null(c: Column | str) -> Column:
    """Integer code from text such as '11.0', ' 011 ' or '1e1'.

    The text is read as a decimal number and truncated toward zero; NULL when
    it is not a number or does not fit an int.
    """
    return decimal_or_null(c).try_cast("int")


def integer_or_null(c: Column | str) -> Column:
    """The whole number written in the text, NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def key_before_dot(c: Column | str) -> Column:
    """Integer from the text before its first dot, so '11.0' gives 11.

    Spaces around the number are allowed; anything else gives NULL.
    """
    return integer_or_null(F.substring_index(_col(c), ".", 1))
