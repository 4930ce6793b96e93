"""Column cleaners for descriptive text, money, integers and yes/no flags.

Every function maps a raw text ``Column`` to a typed ``Column`` using only
built-in Spark expressions, so the work stays inside whole-stage codegen.
Functions that can meet malformed input return a pair: the value and a
boolean "malformed" column, so callers may null, count or quarantine the
bad cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MONEY_TYPE

NOT_AVAILABLE = "N/A"

# Flag words, compared case-insensitively and without trimming.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# A plain decimal: optional sign, digits, optional point and digits, at least one digit.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def blank_to_null(c: Column) -> Column:
    """NULL or empty text becomes NULL; anything else, spaces included, is kept."""
    return F.nullif(c, F.lit(""))


def fill_blank(c: Column, fill: str = NOT_AVAILABLE) -> Column:
    """NULL or empty text becomes ``fill``; other text is kept exactly."""
    return F.coalesce(blank_to_null(c), F.lit(fill))


def normalize_category(c: Column, fill: str = NOT_AVAILABLE) -> Column:
    """``fill_blank`` followed by Unicode upper-casing (used for the sales source)."""
    return F.upper(fill_blank(c, fill))


def _parse_decimal(cleaned: Column, dtype) -> tuple[Column, Column]:
    value = F.when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast(dtype))
    # A well-shaped number that does not fit the type is malformed as well.
    return value, F.coalesce(cleaned != "", F.lit(False)) & value.isNull()


def money(c: Column, dtype=MONEY_TYPE) -> tuple[Column, Column]:
    """Dollar text to an exact decimal.

    '$', ',' and ASCII spaces are removed first, so commas never act as
    decimal points ('12,50' is 1250). What remains must be a plain decimal.
    Returns ``(value, malformed)``; an empty remainder is NULL, not malformed.
    """
    for mark in "$, ":
        c = F.replace(c, F.lit(mark))
    return _parse_decimal(c, dtype)


def money_any_space(c: Column, dtype=MONEY_TYPE) -> tuple[Column, Column]:
    """Like :func:`money`, but every white-space character is removed, no-break spaces included."""
    return _parse_decimal(F.regexp_replace(c, r"[$,\p{IsWhite_Space}]", ""), dtype)


def integer(c: Column) -> tuple[Column, Column]:
    """Text to a 32-bit integer after dropping surrounding spaces.

    NULL or empty is NULL. Anything but an optional sign and digits within
    the 32-bit range ('3.0', 'twelve') is malformed. Returns ``(value, malformed)``.
    """
    text = blank_to_null(c)
    trimmed = F.trim(text)
    shaped = trimmed.rlike(_INTEGER_PATTERN)
    value = F.when(shaped, trimmed.try_cast("int"))
    malformed = text.isNotNull() & (~shaped | value.isNull())
    return value, F.coalesce(malformed, F.lit(False))


def flag(c: Column) -> Column:
    """Yes/no text to a boolean; unknown words, NULL and empty give NULL. No trimming."""
    lowered = F.lower(c)
    return F.when(lowered.isin(TRUE_WORDS), F.lit(True)).when(
        lowered.isin(FALSE_WORDS), F.lit(False)
    )
