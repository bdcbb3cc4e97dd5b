"""Gapless numbers within groups that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one window, on average.
BLOCK = 10_000


def number_within(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``df`` with a column ``name`` that counts the rows of every ``group`` from 0 without gaps.

    ``df`` is read more than once and should be stored.  ``key`` is unique and decides,
    hashed, to which block of its group a row belongs.  Blocks are numbered side by side
    and start where the smaller blocks of the group end, so a large group is spread out.
    """
    blocks = max(1, df.count() // BLOCK)
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(group, "_block")
        .count()
        .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_block").orderBy(key)
    return (
        blocked.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [group, "_block"])
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_block", "_start", "_row")
    )
