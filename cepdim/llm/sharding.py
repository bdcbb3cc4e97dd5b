"""Shards of near-equal size from a k-d tree over metadata columns.

Every node of the tree is split at the weighted median of its widest dimension, so rows
with similar metadata meet in a shard and a reader that filters on it skips the others.
The tree is built level by level: two aggregations find the splits of all nodes
of a level at once, whatever their size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cepdim.session import materialize

# Steps in which a dimension, and the order of rows that agree in it, are measured.
STEPS = 4096
# Splits of so many leaves are broadcast, at about 50 bytes each.  The splits of more leaves are joined by a shuffle,
# which spreads well, since leaves have about the same weight.
BROADCAST_LEAVES = 1 << 17
# Levels of the tree after which the rows are stored with their leaves, so that plans stay short.
STORED_LEVELS = 4


def split_into_leaves(rows: DataFrame, dimensions: list[str], weight: str, target: float) -> DataFrame:
    """``rows`` with a column ``leaf``, numbered from 0, whose weights sum to about ``target`` at most.

    ``rows`` is read several times and should be stored.  ``weight`` is a positive whole
    number.  ``dimensions`` are metadata columns: numbers are measured on a logarithmic
    scale between their extremes, other values by their hash, and null comes first.
    The number of leaves is a power of two.  Where the median value of a dimension is shared by
    many rows they are split among themselves, so leaves differ by little more than
    the largest rows.  Rows heavier than ``target`` get a leaf that exceeds it.  An empty
    table stays empty.  Rows that are equal in all columns stay together.  A column of ``rows`` that is
    named ``leaf`` itself is replaced.
    """
    # Columns get numbers for names, so that none clashes with those added here.
    names = rows.columns
    numbers = {name: f"c{i}" for i, name in enumerate(names)}
    rows = rows.toDF(*numbers.values())
    dimensions, weight = [numbers[d] for d in dimensions], numbers[weight]
    total = rows.agg(F.sum(weight)).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, total / target))))
    places = _places(rows, dimensions)
    named = rows.withColumn("leaf", F.lit(0)).withColumn("_at", F.array(*places))
    for level in range(depth):
        if level and level % STORED_LEVELS == 0:
            named = materialize(named, "tree-level")
        # Every level orders rows that agree anew, so that they can be split any number of times.
        tie = F.pmod(F.xxhash64(F.lit(level), *rows.columns), F.lit(STEPS)).cast("int")
        named = _split(named, len(dimensions), weight, tie, 2**level <= BROADCAST_LEAVES)
    kept = [F.col(numbers[name]).alias(name) for name in names if name.lower() != "leaf"]
    return named.select(*kept, "leaf")


def _places(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a step from 0 (null) to STEPS."""
    numbers = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    scaled = {d: F.signum(d) * F.log1p(F.abs(F.nanvl(F.col(d).cast("double"), F.lit(0.0)))) for d in numbers}
    ends = {}
    if numbers:
        row = rows.agg(*(f(scaled[d]).alias(f"{f.__name__}_{d}") for d in numbers for f in (F.min, F.max))).first()
        ends = {d: (row[f"min_{d}"] or 0.0, row[f"max_{d}"] or 0.0) for d in numbers}
    places = []
    for d in dimensions:
        if d in ends:
            low, high = ends[d]
            step = F.floor((scaled[d] - low) / ((high - low) or 1.0) * (STEPS - 1)) + 1
        else:
            step = F.pmod(F.xxhash64(d), F.lit(STEPS)) + 1
        places.append(F.when(F.col(d).isNull(), 0).otherwise(step).cast("int"))
    return places


def _split(rows: DataFrame, dimensions: int, weight: str, tie: Column, few: bool) -> DataFrame:
    """Replace every leaf by two halves of about the same weight; ``few`` leaves have their splits broadcast."""
    sent = F.broadcast if few else (lambda splits: splits)
    w = F.col(weight)
    tenths = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    medians = rows.groupBy("leaf").agg(
        *(F.percentile(F.col("_at")[i], tenths, w).alias(f"q{i}") for i in range(dimensions))
    )
    widest = F.array_max(
        F.array(
            *(
                F.struct((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]).alias("width"), F.lit(-i).alias("axis"),
                         F.floor(F.col(f"q{i}")[1]).alias("value"))
                for i in range(dimensions)
            )
        )
    )
    axes = medians.select("leaf", widest.alias("widest")).select(
        "leaf", (-F.col("widest.axis")).alias("_axis"), F.col("widest.value").alias("_median")
    )
    axes = materialize(axes, "tree-axes")
    at = F.col("_at")[F.col("_axis")]
    # Rows below the median come first, those on it in the order of their hash, the others last.
    place = F.when(at < F.col("_median"), -1).when(at == F.col("_median"), tie).otherwise(STEPS)
    placed = rows.join(sent(axes), "leaf").withColumn("_place", place)
    upto = Window.partitionBy("leaf").orderBy("_place")
    # At most STEPS + 2 sums for each leaf.
    sums = placed.groupBy("leaf", "_place").agg(F.sum(w).alias("_sum"))
    imbalance = F.abs(2 * F.sum("_sum").over(upto) - F.sum("_sum").over(Window.partitionBy("leaf")))
    cuts = (
        sums.withColumn("_off", imbalance)
        .groupBy("leaf")
        .agg(F.min(F.struct("_off", "_place"))["_place"].alias("_cut"))
    )
    cuts = materialize(axes.join(cuts, "leaf"), "tree-cuts")
    return (
        rows.join(sent(cuts), "leaf")
        .withColumn("leaf", 2 * F.col("leaf") + (place > F.col("_cut")).cast("int"))
        .drop("_axis", "_median", "_cut")
    )
