"""Which codes to ask the directory for first, when calls are limited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.operators.batches import BATCH_SIZE
from cepdim.operators.numbering import number_in_order
from cepdim.plans.discover import pending_by_source
from cepdim.plans.resolve import directory_requests
from cepdim.session import materialize


def plan_lookups(
    source: DataFrame, catalog: DataFrame, addresses: DataFrame, rejects: DataFrame, responses: DataFrame,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """The codes of ``directory_requests`` in the order of the source rows that each would serve, most first.

    ``position`` counts from 1 over all sources, ``batch_id`` cuts it into batches of ``size``, and
    ``covered_share`` is the share of rows served once all codes up to this one are known.  The
    sources are scanned once.
    """
    per_source = pending_by_source(source, catalog, addresses, rejects)
    pending = materialize(
        per_source.groupBy("zipcode")
        .agg(F.min(F.struct("source_rank", "table_origin")).alias("owner"), F.sum("rows").alias("rows"))
        .select("zipcode", "owner.table_origin", "rows"),
        "pending-rows",
    )
    asked = directory_requests(pending, responses).select("zipcode").join(pending, "zipcode")
    order = F.struct((-F.col("rows")).alias("most"), "zipcode")
    numbered = materialize(number_in_order(asked.withColumn("order", order), "order", "position"), "lookup-order")

    # Codes that serve equally many rows follow each other, so sums over the codes before them are enough.  There are
    # at most as many different numbers as the root of twice the source rows.
    before = Window.orderBy(F.desc("rows")).rowsBetween(Window.unboundedPreceding, -1)
    steps = numbered.groupBy("rows").agg(F.count(F.lit(1)).alias("codes"))
    served = F.col("rows") * F.col("codes")
    steps = steps.select(
        "rows",
        F.coalesce(F.sum("codes").over(before), F.lit(0)).alias("codes_before"),
        F.coalesce(F.sum(served).over(before), F.lit(0)).alias("rows_before"),
        F.sum(served).over(Window.partitionBy()).alias("all_rows"),
    )
    covered = F.col("rows_before") + (F.col("position") - F.col("codes_before")) * F.col("rows")
    return numbered.join(F.broadcast(steps), "rows").select(
        "zipcode",
        "table_origin",
        "rows",
        "position",
        F.floor((F.col("position") - 1) / size).alias("batch_id"),
        (covered / F.col("all_rows")).alias("covered_share"),
    )
