"""Cutting pending codes into numbered batches and packing them as code-list messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.session import materialize

BATCH_SIZE = 100
# Codes are numbered within groups of a common prefix.  A 3-character prefix
# of an 8-digit code bounds each group at 100,000 codes, whatever the data size.
_PREFIX = 3


def assign_batches(
    codes: DataFrame, size: int = BATCH_SIZE, drop_partial: bool = False, checkpoint_input: bool = True,
    group: str = "table_origin",
) -> DataFrame:
    """Number each origin's codes in ascending string order and cut them into batches of ``size``.

    ``batch_id = floor((number - 1) / size)`` with numbers from 1.  A single
    window over a large origin would sort it in one task, so codes are numbered
    within (origin, prefix) groups and shifted by the running count of the
    smaller prefixes of the same origin.  The table of counts has at most 1,000
    rows per origin; adaptive execution broadcasts it once its measured size is
    small enough.  ``drop_partial`` drops
    each origin's last batch when it is short, as the older loader did.

    The codes are read twice (for the counts and for the numbering), so they are
    first written once under ``spark.checkpoint.dir`` unless ``checkpoint_input``
    is false (for an input that is already a stored table).  ``group`` names the column
    whose values are numbered apart.
    """
    keyed = codes.select("zipcode", group).withColumn("_prefix", F.substring("zipcode", 1, _PREFIX))
    if checkpoint_input:
        keyed = materialize(keyed, "batch-input")
    counts = keyed.groupBy(group, "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_origin"),
        F.col("_prefix").alias("_offset_prefix"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    joined = keyed.join(
        offsets,
        F.col(group).eqNullSafe(F.col("_origin")) & (F.col("_prefix") == F.col("_offset_prefix")),
    ).select("zipcode", group, "_prefix", "_offset", "_total")
    within = Window.partitionBy(group, "_prefix").orderBy("zipcode")
    numbered = joined.withColumn("_number", F.col("_offset") + F.row_number().over(within))
    batched = numbered.withColumn("batch_id", F.floor((F.col("_number") - 1) / size).cast("int"))
    if drop_partial:
        batched = batched.where(F.col("batch_id") < F.floor(F.col("_total") / size))
    return batched.select("zipcode", group, "batch_id")


def pack_batches(batches: DataFrame) -> DataFrame:
    """One code-list message per ``(table_origin, batch_id)``: its codes in order and the JSON text.

    A batch holds at most ``size`` codes, so collecting it is bounded.  The
    message has exactly the keys ``tabela_origem`` and ``ceps``.
    """
    grouped = batches.groupBy("table_origin", "batch_id").agg(F.sort_array(F.collect_list("zipcode")).alias("codes"))
    message = F.to_json(
        F.struct(F.col("table_origin").alias("tabela_origem"), F.col("codes").alias("ceps")),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(
        "table_origin", "batch_id", F.size("codes").cast("int").alias("n_codes"), "codes", message.alias("message")
    )
