"""A second chance for rejected codes, which discovery never tries again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.operators.filters import drop_null_code, kept_or_null
from cepdim.operators.merge import new_addresses
from cepdim.plans.load import stage
from cepdim.plans.resolve import RESOLVED_COLUMNS, resolve_codes
from cepdim.schemas import REJECT_COLUMNS
from cepdim.sources.targets import Target


def recover_rejects(
    spark: SparkSession,
    responses: DataFrame,
    geocodes: DataFrame,
    addresses: Target,
    rejects: Target,
    repaired: str,
    work_dir: str,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Load the rejected codes that the directory now knows: ``zipcode, status, inserted, cleared``.

    ``inserted`` codes got an address row, perhaps keyed by another code that the directory
    returned.  ``cleared`` codes are keys of the address dimension after the inserts.  The
    reject rows of all other codes are written unchanged to the new folder ``repaired``.
    """
    rows = kept_or_null(rejects.read(spark).select(*REJECT_COLUMNS, F.col("zipcode").alias("raw_code")).withColumnRenamed("zipcode", "stored"))
    codes = drop_null_code(rows.select("zipcode").distinct()).withColumn("table_origin", F.lit(None).cast("string"))
    outcomes = stage(
        resolve_codes(codes, responses, geocodes, run_ts).select(*RESOLVED_COLUMNS), f"{work_dir}/outcomes"
    )
    found = outcomes.where(F.col("status") == "found")
    inserts = stage(new_addresses(found, addresses.keys(spark)), f"{work_dir}/new_addresses")
    addresses.append(inserts)
    result = (
        outcomes.select(F.col("request_code").alias("zipcode"), "status")
        .join(inserts.select(F.col("request_code").alias("zipcode"), F.lit(True).alias("inserted")), "zipcode", "left")
        .join(addresses.keys(spark).withColumn("cleared", F.lit(True)), "zipcode", "left")
        .select("zipcode", "status", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("inserted", "cleared")))
    )
    result = stage(result, f"{work_dir}/recovered")
    left = rows.join(result.where("cleared").select("zipcode"), "zipcode", "left_anti")
    stage(left.drop("zipcode", "raw_code").withColumnRenamed("stored", "zipcode").select(*REJECT_COLUMNS), repaired)
    return result
