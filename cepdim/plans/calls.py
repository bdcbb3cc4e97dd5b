"""A scheduled refresh that asks the directory and the geocoder for what the stored answers lack."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.operators.fetch import Fetch, fetch_with_journal
from cepdim.operators.lookups import best_responses, responses_to, search_texts
from cepdim.plans.discover import code_owner
from cepdim.plans.load import load_outcomes, stage
from cepdim.plans.resolve import directory_requests, geocode_requests, resolve_codes
from cepdim.schemas import GEO_RESULTS, LOOKUP_RESPONSES
from cepdim.sources.targets import Target


def _with_answers(stored: DataFrame, answers: DataFrame, key: str) -> DataFrame:
    """``stored`` with all rows of the keys in ``answers`` replaced by these."""
    return stored.select(answers.columns).join(answers, key, "left_anti").unionByName(answers)


def refresh_with_calls(
    spark: SparkSession,
    source: DataFrame,
    catalog: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    directory: Fetch,
    geocoder: Fetch,
    addresses: Target,
    rejects: Target,
    work_dir: str,
    run_ts: datetime | str | None = None,
    partitions: int = 8,
    min_interval_s: float = 0.0,
) -> DataFrame:
    """Refresh all active sources after asking ``directory`` and ``geocoder`` once per missing key.

    The new answers are kept in ``lookup_responses`` and ``geo_results`` in the work folder and
    replace stored ones.  Codes of failed calls stay pending.  Each service gets at most
    ``partitions / min_interval_s`` calls a second.  One row per pending code tells its
    status, whether it or its search text was asked, and whether a row was stored.
    """
    pending = stage(code_owner(source, catalog, addresses.read(spark), rejects.read(spark)), f"{work_dir}/pending")
    answers = fetch_with_journal(
        directory_requests(pending, responses), directory, LOOKUP_RESPONSES, partitions,
        f"{work_dir}/lookup_responses", "zipcode", min_interval_s=min_interval_s,
    )
    responses = _with_answers(responses, answers, "request_code")
    places = fetch_with_journal(
        geocode_requests(pending, responses, geocodes), geocoder, GEO_RESULTS, partitions,
        f"{work_dir}/geo_results", "geo_query", min_interval_s=min_interval_s,
    )
    geocodes = _with_answers(geocodes, places, "geo_query")
    loaded = load_outcomes(
        spark, resolve_codes(pending, responses, geocodes, run_ts), addresses, rejects, run_ts, work_dir
    )
    texts = search_texts(best_responses(responses_to(pending, "zipcode", responses))).select(
        F.col("request_code").alias("zipcode"), "geo_query"
    )
    called = {
        "directory_called": answers.select(F.col("request_code").alias("zipcode")),
        "geocoder_called": texts.join(places, "geo_query", "left_semi").select("zipcode"),
    }
    flags = spark.read.parquet(f"{work_dir}/outcomes").select(F.col("request_code").alias("zipcode"), "openstreetmap_flag")
    result = loaded.codes.join(flags, "zipcode")
    for name, codes in called.items():
        result = result.join(codes.withColumn(name, F.lit(True)), "zipcode", "left")
    return result.select(
        "zipcode",
        "table_origin",
        "status",
        *(F.coalesce(name, F.lit(False)).alias(name) for name in called),
        "openstreetmap_flag",
        "inserted",
    )
