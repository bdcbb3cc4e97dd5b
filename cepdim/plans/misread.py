"""Source values that normalising misreads."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.functions.codes import ascii_digit_count, is_kept_code, normalize_code
from cepdim.operators.filters import kept_or_null
from cepdim.plans.enrich import read_all_codes

# Codes start at 01000-000, so one that lost its leading zero still has so many digits.
FEWEST_DIGITS = 7


def ascii_digits(text: Column) -> Column:
    """``text`` with every decimal digit of another script, such as a full-width one, as the ASCII digit."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal()]
    return F.translate(text, "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits))


def careful_code(raw: Column) -> Column:
    """The code that a value means, or null.

    Unlike ``normalize_code`` it reads the digits of all scripts, drops the ``.0`` of a number that was
    stored as a float, and takes nothing with fewer than seven digits for a code.
    """
    text = F.regexp_replace(ascii_digits(raw), r"^([0-9]+)\.0\z", "$1")
    code = normalize_code(text)
    return F.when((ascii_digit_count(text) >= FEWEST_DIGITS) & is_kept_code(code), code)


def misread_codes(source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Source rows whose code is not the one that their value means, with both: ``zipcode`` and ``meant_code``."""
    rows = kept_or_null(read_all_codes(source, catalog)).withColumn("meant_code", careful_code(F.col("raw_code")))
    return rows.where(~F.col("zipcode").eqNullSafe(F.col("meant_code"))).select(
        "row_id", "table_origin", "raw_code", "zipcode", "meant_code"
    )
