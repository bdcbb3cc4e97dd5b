"""Loads of several sources at the same time, brought together without storing a key twice.

The targets allow one writer at a time.  Here every load writes to folders of its own and sees the targets as they
were before, so loads need not wait for each other; a single merge then appends what they found.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cepdim.functions.address import null_marker
from cepdim.functions.stamps import run_instant, stamp_values
from cepdim.plans.load import refresh_table, stage
from cepdim.schemas import ADDRESS_COLUMNS, REJECT_COLUMNS
from cepdim.sources.targets import Target


@dataclass(frozen=True)
class StoredLoad:
    """A load that has written its outcomes and the rows it would insert to ``work_dir``."""

    work_dir: str
    source_rank: int
    started: datetime


def start_of(source: Row, day: date) -> datetime:
    """When the scheduled run of a catalog row starts on ``day``."""
    return datetime(day.year, day.month, day.day, source["schedule_hour"], tzinfo=ZoneInfo(source["time_zone"]))


def load_apart(
    spark: SparkSession, source: DataFrame, catalog: DataFrame, responses: DataFrame, geocodes: DataFrame,
    addresses: Target, rejects: Target, day: date, work_dir: str, at_once: int = 4,
) -> list[StoredLoad]:
    """Load every active source of the catalog by itself, up to ``at_once`` of them at the same time.

    The targets are only read.  ``catalog`` is the configuration of the sources, one row for each.
    """

    def load(number: int, row: Row) -> StoredLoad:
        folder, start = f"{work_dir}/load-{number}", start_of(row, day)
        refresh_table(
            spark, source, row["table_origin"], row["code_column"], responses, geocodes,
            Target.addresses(f"{folder}/address_dim", *addresses.snapshots, addresses.path),
            Target.rejects(f"{folder}/code_rejects", *rejects.snapshots, rejects.path),
            start, work_dir=folder,
        )
        return StoredLoad(folder, row["source_rank"], start)

    active = catalog.where("active").orderBy("source_rank").collect()
    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(load), i, row) for i, row in enumerate(active)]
        return [run.result() for run in runs]


def _offers(spark: SparkSession, load: StoredLoad) -> DataFrame:
    """The rows that ``load`` would insert, with the target of each."""
    outcomes = spark.read.parquet(f"{load.work_dir}/outcomes").drop("ingestion_date", "ingestion_hour")
    inserts = spark.read.parquet(f"{load.work_dir}/inserts")
    is_address = F.col("target") == "address"
    day, hour = stamp_values(load.started)
    return outcomes.join(inserts, "request_code").select(
        F.when(is_address, "address_dim").otherwise("code_rejects").alias("target"),
        F.when(is_address, F.col("zipcode")).otherwise(F.col("request_code")).alias("zipcode"),
        F.struct(
            F.lit(run_instant(load.started).timestamp()).alias("started"),
            F.lit(load.source_rank).alias("source_rank"),
            "request_code",
            "table_origin",
            F.lit(day).alias("ingestion_date"),
            F.lit(hour).alias("ingestion_hour"),
            *[c for c in ADDRESS_COLUMNS if c in outcomes.columns and c != "zipcode"],
        ).alias("row"),
    )


def merge_loads(
    spark: SparkSession, loads: list[StoredLoad], addresses: Target, rejects: Target, work_dir: str
) -> DataFrame:
    """Append what ``loads`` offer and the targets lack; one row for each key added.

    Of several offers for a key, that of the load with the earliest start counts, then the smallest source rank;
    ``loads`` tells how many there were.  Merging the same loads again adds nothing.
    """
    if not loads:
        return spark.createDataFrame(
            [], "target string, zipcode string, request_code string, table_origin string, loads long, "
            "ingestion_date date, ingestion_hour string"
        )
    offers = reduce(DataFrame.unionByName, [_offers(spark, load) for load in loads])
    held = addresses.keys(spark).select(F.lit("address_dim").alias("target"), "zipcode").unionByName(
        rejects.keys(spark).select(F.lit("code_rejects").alias("target"), "zipcode")
    )
    first = offers.groupBy("target", "zipcode").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("loads"))
    added = stage(
        first.join(held, ["target", "zipcode"], "left_anti").select("target", "zipcode", "loads", "row.*"),
        f"{work_dir}/merged",
    )
    origin = null_marker(F.col("table_origin"))
    rejects.append(added.where("target = 'code_rejects'").withColumn("table_origin", origin).select(*REJECT_COLUMNS))
    addresses.append(added.where("target = 'address_dim'").select(*ADDRESS_COLUMNS))
    return added.select(
        "target", "zipcode", "request_code", "table_origin", "loads", "ingestion_date", "ingestion_hour"
    )
