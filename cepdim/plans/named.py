"""A refresh from source tables that are found by name."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.plans.discover import owned_codes
from cepdim.plans.load import load_outcomes
from cepdim.plans.resolve import resolve_codes
from cepdim.schemas import STATUSES
from cepdim.sources.named import read_named_codes
from cepdim.sources.targets import Target


def refresh_named_tables(
    spark: SparkSession, catalog: DataFrame, database: str, responses: DataFrame, geocodes: DataFrame,
    addresses: Target, rejects: Target, work_dir: str, run_ts: datetime | str | None = None,
) -> DataFrame:
    """Refresh from the tables of ``database`` that the catalog names; one row for each active source.

    ``readable`` tells whether its table and column were found; the others are refreshed all the same.  The counts are
    those of the pending codes that a source owns, by status.
    """
    started = time.time()
    codes, readable = read_named_codes(spark, catalog, database)
    pending = owned_codes(codes, addresses.read(spark), rejects.read(spark))
    outcomes = resolve_codes(pending, responses, geocodes, run_ts)
    loaded = load_outcomes(spark, outcomes, addresses, rejects, run_ts, work_dir, started)
    counts = loaded.codes.groupBy("table_origin").agg(
        F.count(F.lit(1)).alias("codes"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    )
    sources = spark.createDataFrame(list(readable.items()), "table_origin string, readable boolean")
    return sources.join(counts, "table_origin", "left").fillna(0)
