"""Lookups on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one in SHARE rows, so there are fewer than SHARE hot keys.
SHARE = 1000


def hot_keys(rows: DataFrame, key: str) -> list:
    """The non-null values of ``key`` that hold more than one in ``SHARE`` rows.

    A frequency sketch finds them in one scan.  It never misses a value that is clearly above
    the share, and its size does not depend on the rows.
    """
    top, total = rows.agg(F.expr(f"approx_top_k(`{key}`, {SHARE}, {16 * SHARE})"), F.count(F.lit(1))).first()
    return [item["item"] for item in top if item["item"] is not None and item["count"] * SHARE > total]


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has at most one row for each ``key``.

    Rows without a match, or with a null key, get nulls.  The few table rows of hot keys are
    broadcast; all other rows are shuffled by their key.  Hot rows and those without a key are
    shuffled by a number instead, so no task gets more than its share, with or without adaptive
    execution.  ``rows`` is read twice.
    """
    spread, found, hot_found = _free_names(rows, table, "spread", "found", "hot_found")
    hot = hot_keys(rows, key)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    values = table.select(key, F.struct(*[c for c in table.columns if c != key]).alias(found))
    # The number is part of the key, since the optimiser would take a constant column out of the join.
    number = F.when(F.col(key).isNull() | is_hot, F.monotonically_increasing_id() + 1).otherwise(F.lit(0).cast("long"))
    joined = rows.withColumn(spread, F.struct(F.col(key).alias("key"), number.alias("number"))).join(
        values.select(F.struct(F.col(key).alias("key"), F.lit(0).cast("long").alias("number")).alias(spread), found),
        spread,
        "left",
    )
    if hot:
        few = F.broadcast(values.where(is_hot).withColumnRenamed(found, hot_found))
        joined = joined.join(few, key, "left").withColumn(found, F.coalesce(found, hot_found))
    return joined.select(*rows.columns, f"{found}.*")


def _free_names(rows: DataFrame, table: DataFrame, *names: str) -> list[str]:
    taken = {c.lower() for c in (*rows.columns, *table.columns)}
    return [next(c for c in ("_" * i + name for i in range(1, len(taken) + 2)) if c not in taken) for name in names]
