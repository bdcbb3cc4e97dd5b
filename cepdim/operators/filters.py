"""Row filters on raw and normalised codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.codes import is_kept_code, normalize_code

# Raw values skipped before normalising by default: the SQL NULL marker
# written as text (a backslash followed by a capital N) and the all-zero code.
DEFAULT_SENTINELS = ("\\N", "00000000")


def normalize_codes(rows: DataFrame, raw: str = "raw_code", out: str = "zipcode") -> DataFrame:
    """Add ``out``: the eight-digit normalised form of column ``raw``."""
    return rows.withColumn(out, normalize_code(F.col(raw)))


def drop_placeholder_codes(rows: DataFrame, code: str = "zipcode") -> DataFrame:
    """Keep rows whose normalised code is not null and does not start with ``00000``.

    This silently drops nulls, empty and digit-free values, placeholders such as
    ``00000-000`` and every code below 1000; none of them is ever rejected.
    """
    return rows.where(is_kept_code(F.col(code)))


def drop_sentinel_codes(
    rows: DataFrame, column: str = "raw_code", sentinels: Sequence[str] = DEFAULT_SENTINELS
) -> DataFrame:
    """Drop rows whose raw value is null or exactly one of ``sentinels`` (case and spaces count)."""
    values = [s for s in sentinels if s is not None]
    keep = F.col(column).isNotNull()
    if values:
        keep = keep & ~F.col(column).isin(values)
    return rows.where(keep)


def kept_codes(rows: DataFrame, raw: str = "raw_code") -> DataFrame:
    """Normalise column ``raw`` into ``zipcode`` and keep only real codes."""
    return drop_placeholder_codes(normalize_codes(rows, raw))


def kept_or_null(rows: DataFrame, raw: str = "raw_code") -> DataFrame:
    """Add ``zipcode``: the normalised code of column ``raw`` when it is kept, else null.

    For aggregations: grouping by this column puts every dropped value into
    one null group, removed afterwards with ``drop_null_code``.  That
    evaluates the normalisation once per row, whereas a filter on the
    normalised code is pushed below the projection by the optimizer and
    repeats the normalisation for each reference.
    """
    code = normalize_code(F.col(raw))
    return rows.withColumn("zipcode", F.when(is_kept_code(code), code))


def drop_null_code(grouped: DataFrame, code: str = "zipcode") -> DataFrame:
    """Remove the null group that ``kept_or_null`` leaves in an aggregate.

    The removal is a null-safe anti join against a one-row frame holding null,
    which the optimizer does not push below the aggregate (a filter would be).
    """
    null_row = grouped.sparkSession.createDataFrame([(None,)], f"_{code} string")
    return grouped.join(F.broadcast(null_row), grouped[code].eqNullSafe(null_row[f"_{code}"]), "left_anti")
