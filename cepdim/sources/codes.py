"""Reading code columns of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.functions.codes import code_text
from cepdim.session import broadcast_if_small


def read_codes(source: DataFrame, column: str, origin_column: str = "table_origin") -> DataFrame:
    """``row_id, table_origin, raw_code`` of one code column, bound by name at run time.

    Strings are returned unchanged and integers as decimal text; a floating-point
    column raises ``TypeError`` before any data is read.
    """
    if column not in source.columns:
        raise ValueError(f"source has no column {column!r}; columns are {source.columns}")
    raw = code_text(column, source.schema[column].dataType)
    return source.select(F.col("row_id"), F.col(origin_column).alias("table_origin"), raw.alias("raw_code"))


def code_choice(source: DataFrame, selector: str, columns: list[str]) -> Column:
    """The text of that one of ``columns`` which column ``selector`` names; null for other names."""
    choice = None
    for name in columns:
        if name not in source.columns:
            raise ValueError(f"catalog names column {name!r}, which the source rows do not have")
        text = code_text(name, source.schema[name].dataType)
        test = F.col(selector) == name
        choice = F.when(test, text) if choice is None else choice.when(test, text)
    return choice if choice is not None else F.lit(None).cast("string")


def read_source_codes(source: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``row_id, table_origin, source_rank, raw_code`` for every active catalog source in one scan.

    Each catalog row names the column to read for its origin.  The catalog is joined,
    as a broadcast once its size is checked, and only the columns that it names are read.
    Rows of absent or inactive origins are dropped.  ``keep`` names further columns to return.
    """
    active = catalog.where(F.col("active")).select("table_origin", "source_rank", "code_column")
    columns = sorted(r["code_column"] for r in active.select("code_column").distinct().collect())
    return (
        source.select("row_id", "table_origin", *keep, *columns)
        .join(broadcast_if_small(active), "table_origin")
        .select("row_id", "table_origin", "source_rank", *keep, code_choice(source, "code_column", columns).alias("raw_code"))
    )


def tag_origin(codes: DataFrame, project: str, dataset: str, table: str) -> DataFrame:
    """Attach the qualified source name ``project.dataset.table`` as ``table_origin``."""
    return codes.withColumn("table_origin", F.lit(f"{project}.{dataset}.{table}"))
