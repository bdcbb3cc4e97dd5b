"""Postal-code normalisation.

A CEP is eight ASCII digits.  Source columns hold it in many spellings
(``01001-000``, ``CEP 01.001-000``, ``1001000`` without its leading zero, ...),
so every code is reduced to its ASCII digits and left-padded to eight.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

CODE_LENGTH = 8
# A code whose first five digits are zeros is a placeholder, never a real CEP.
PLACEHOLDER_PREFIX = "00000"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def normalize_code(raw: Column) -> Column:
    """Keep the ASCII digits 0-9 of ``raw`` and left-pad them with zeros to eight.

    ``lpad`` also cuts a longer value to its first eight characters, so a ninth
    digit is dropped.  Null stays null; a value without digits becomes ``00000000``.
    The result is idempotent: normalising a normalised code changes nothing.
    """
    return F.lpad(F.regexp_replace(raw, "[^0-9]", ""), CODE_LENGTH, "0")


def ascii_digit_count(raw: Column) -> Column:
    """Number of ASCII digits in ``raw`` (null for null)."""
    return F.length(F.regexp_replace(raw, "[^0-9]", ""))


def is_kept_code(code: Column) -> Column:
    """True for a normalised code that is real: not null and not starting with five zeros."""
    return code.isNotNull() & (F.substring(code, 1, len(PLACEHOLDER_PREFIX)) != PLACEHOLDER_PREFIX)


def code_text(column: str, dtype: DataType) -> Column:
    """The text of a code column, bound by name at run time.

    Strings are returned unchanged and integers as plain decimal text.  Floating
    point columns are refused: ``20040020.0`` prints as ``2.004002E7`` and would
    normalise to a different code without any error.
    """
    if isinstance(dtype, StringType):
        return F.col(column)
    if isinstance(dtype, _INTEGRAL) or (isinstance(dtype, DecimalType) and dtype.scale == 0):
        return F.col(column).cast("string")
    raise TypeError(
        f"code column {column!r} has type {dtype.simpleString()}; "
        "only string and integer columns can hold postal codes"
    )
