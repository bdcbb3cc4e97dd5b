"""Source rows with the address of their postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.operators.audit import dedupe_address_dim
from cepdim.operators.filters import kept_or_null
from cepdim.operators.hot_keys import look_up
from cepdim.session import broadcast_if_small
from cepdim.sources.codes import code_choice

ADDRESS_FIELDS = (
    "street", "street_range", "district", "city", "state", "latitude", "longitude", "openstreetmap_flag",
)


def read_all_codes(source: DataFrame, catalog: DataFrame, default_column: str = "postal_code") -> DataFrame:
    """``row_id, table_origin, raw_code`` of every source row, from the column that the catalog names for its origin.

    Inactive sources count too.  Origins that the catalog lacks are read from ``default_column``.
    """
    chosen = first_by(catalog.select("table_origin", "source_rank", "code_column"), ["table_origin"], [F.col("source_rank")])
    columns = sorted({default_column, *(r["code_column"] for r in chosen.select("code_column").distinct().collect())})
    return (
        source.select("row_id", "table_origin", *columns)
        .join(broadcast_if_small(chosen.select("table_origin", "code_column")), "table_origin", "left")
        .withColumn("code_column", F.coalesce("code_column", F.lit(default_column)))
        .select("row_id", "table_origin", code_choice(source, "code_column", columns).alias("raw_code"))
    )


def enrich_source_rows(
    source: DataFrame, catalog: DataFrame, addresses: DataFrame, rejects: DataFrame, default_column: str = "postal_code"
) -> DataFrame:
    """Every source row with its code, ``code_status`` and, for known codes, the address.

    The catalog names the code column of each origin; others are read from ``default_column``.
    ``code_status`` is ``no_code``, ``known``, ``rejected`` or ``pending``.  Both targets are
    reduced to one row for each key first, so no source row is multiplied.  The
    addresses of codes that hold many source rows are broadcast, so these rows are not gathered
    in one task.
    """
    rows = kept_or_null(read_all_codes(source, catalog, default_column)).select("row_id", "table_origin", "zipcode")

    known = dedupe_address_dim(addresses).select("zipcode", F.lit("known").alias("status"), *ADDRESS_FIELDS)
    rejected = (
        rejects.select("zipcode").where(F.col("zipcode").isNotNull()).distinct().join(known, "zipcode", "left_anti")
    )
    seen = known.unionByName(rejected.withColumn("status", F.lit("rejected")), allowMissingColumns=True)
    status = F.when(F.col("zipcode").isNull(), "no_code").otherwise(F.coalesce("status", F.lit("pending")))
    return look_up(rows, seen, "zipcode").select(
        "row_id", "table_origin", "zipcode", status.alias("code_status"), *ADDRESS_FIELDS
    )
