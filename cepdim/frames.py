"""DataFrame helpers shared by the operators and sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (each ascending, nulls last).

    Written as ``min`` over a struct of the sort keys followed by the whole row,
    so the reduction is an aggregate with a map-side partial step: a key held by
    a third of all rows is combined inside each task before the shuffle, unlike
    a ``row_number`` window that would send all its rows to one task.  Rows
    that tie on every sort key are broken by their remaining columns, so the
    result never depends on partitioning.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_fields: list[Column] = []
    for i, column in enumerate(order):
        sort_fields.append(column.isNull().alias(f"n{i}"))
        sort_fields.append(column.alias(f"v{i}"))
    packed = F.struct(*sort_fields, F.struct(*payload).alias("row"))
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col(f"_first.row.{c}").alias(c) for c in payload])
    )
