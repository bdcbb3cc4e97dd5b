"""Places of rows in the order of a column, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.session import materialize

# ``monotonically_increasing_id`` holds the task above these bits and the row in the task below.
_ROW_BITS = 33


def number_in_order(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with ``name``: their place from 1 in the order of ``column``, which has no repeated value.

    Every task numbers its own range of values, and the sizes of the ranges before it are added.
    """
    ranges = rows.repartitionByRange(column).sortWithinPartitions(column)
    placed = materialize(ranges.withColumn("_id", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("_id", _ROW_BITS)
    # One row for each task.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task.alias("_task")).count().select(
        "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    at = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + F.col("_start") + 1
    return placed.withColumn("_task", task).join(F.broadcast(starts), "_task").select(*rows.columns, at.alias(name))
