"""Resolution of pending codes into statuses and address rows, and reports on what is left."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.address import null_marker
from cepdim.functions.stamps import stamp_values, time_of_day_micros
from cepdim.operators.lookups import (
    attach_geocodes,
    best_geocodes,
    best_responses,
    choose_coordinates,
    final_status,
    geocodes_of,
    parsed_responses,
    responses_to,
    search_texts,
)
from cepdim.schemas import ADDRESS_COLUMNS
from cepdim.session import materialize

RESOLVED_COLUMNS = ("request_code", "table_origin", "status", *ADDRESS_COLUMNS)


def resolve_lookups(codes: DataFrame, responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Attach to each ``request_code`` of ``codes`` its best response, parsed, geocoded, with ``status``.

    Only responses to the requested codes, and geocodes of their hits, are reduced to the
    best one.  The codes and the parsed hits are stored for that, so neither is
    computed twice.  A code without any response row gets status ``retry``.
    """
    codes = materialize(codes, "requested-codes")
    best = best_responses(responses_to(codes, "request_code", responses)).withColumn("has_response", F.lit(True))
    looked = codes.join(best, "request_code", "left").withColumn(
        "has_response", F.coalesce(F.col("has_response"), F.lit(False))
    )
    parsed = parsed_responses(looked)
    parsed = parsed.withColumn(
        "directory_status", F.when(F.col("has_response"), F.col("directory_status")).otherwise(F.lit("retry"))
    )
    parsed = materialize(parsed, "parsed-responses")
    with_geo = attach_geocodes(parsed, best_geocodes(geocodes_of(parsed, geocodes)))
    return with_geo.withColumn("status", final_status(F.col("directory_status"), F.col("geo_failed")))


def resolve_codes(
    pending: DataFrame,
    responses: DataFrame,
    geocodes: DataFrame,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """One row per pending code (``zipcode, table_origin``) with its status and address row.

    For status ``found`` the address columns are filled: ``zipcode`` is the code
    the directory returned (it may differ from ``request_code``), the text
    fields have the marker ``None`` turned into null, the coordinates come from
    ``choose_coordinates`` and both stamps from ``run_ts`` in UTC.  For the
    other statuses they are null.
    """
    codes = pending.select(F.col("zipcode").alias("request_code"), "table_origin")
    resolved = choose_coordinates(resolve_lookups(codes, responses, geocodes))
    found = F.col("status") == "found"
    day, hour = stamp_values(run_ts)
    return resolved.select(
        "request_code",
        "table_origin",
        "status",
        F.when(found, F.col("cep")).alias("zipcode"),
        F.when(found, null_marker(F.col("logradouro"))).alias("street"),
        F.when(found, null_marker(F.col("complemento"))).alias("street_range"),
        F.when(found, null_marker(F.col("bairro"))).alias("district"),
        F.when(found, null_marker(F.col("city_name"))).alias("city"),
        F.when(found, null_marker(F.col("state_code"))).alias("state"),
        F.when(found, F.col("latitude")).alias("latitude"),
        F.when(found, F.col("longitude")).alias("longitude"),
        F.when(found, F.col("openstreetmap_flag")).alias("openstreetmap_flag"),
        F.when(found, F.lit(day)).cast("date").alias("ingestion_date"),
        F.when(found, F.lit(hour)).alias("ingestion_hour"),
    )


def pending_hits(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """``request_code, geo_query`` of the pending codes whose best response is a hit, stored once."""
    codes = materialize(pending.select(F.col("zipcode").alias("request_code")), "pending-codes")
    return materialize(search_texts(best_responses(responses_to(codes, "request_code", responses))), "pending-hits")


def directory_requests(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Pending codes whose directory answer is unusable, with ``reason``.

    ``no_response`` (never asked), ``http_error`` (best response not 200) or
    ``bad_body`` (200 but not a JSON object).  ``pending`` has ``zipcode, table_origin``.
    """
    codes = materialize(pending.select(F.col("zipcode").alias("request_code"), "table_origin"), "pending-codes")
    best = best_responses(responses_to(codes, "request_code", responses)).withColumn("has_response", F.lit(True))
    looked = parsed_responses(codes.join(best, "request_code", "left"))
    reason = (
        F.when(F.col("has_response").isNull(), F.lit("no_response"))
        .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), F.lit("http_error"))
        .when(~F.col("is_object"), F.lit("bad_body"))
    )
    return looked.select(F.col("request_code").alias("zipcode"), "table_origin", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def geocode_requests(pending: DataFrame, responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Search texts of pending directory hits that the geocoder must be asked (again).

    ``no_row`` when no geocoder row has the exact text, ``failed`` when its best
    row is a failed call; ``codes`` counts the pending codes sharing the text.
    """
    hits = pending_hits(pending, responses)
    per_text = hits.groupBy("geo_query").agg(F.count(F.lit(1)).alias("codes"))
    geo = best_geocodes(geocodes_of(hits, geocodes)).select("geo_query", "geo_failed", F.lit(True).alias("has_row"))
    joined = per_text.join(geo, "geo_query", "left")
    reason = F.when(F.col("has_row").isNull(), F.lit("no_row")).when(
        F.coalesce(F.col("geo_failed"), F.lit(False)), F.lit("failed")
    )
    return joined.select("geo_query", reason.alias("reason"), "codes").where(F.col("reason").isNotNull())


def code_mismatches(responses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Directory hits whose returned code differs from the requested one.

    ``returned_known`` tells whether the returned code is already an address key
    and ``requests_for_code`` how many such requests share the returned code
    (counted before the join, so a code that many requests get is combined in each task).
    """
    hits = parsed_responses(best_responses(responses)).where(F.col("directory_status") == "found")
    mismatched = hits.where(F.col("cep") != F.col("request_code")).select(
        "request_code",
        F.col("cep").alias("returned_code"),
    )
    mismatched = materialize(mismatched, "returned-codes")
    counts = mismatched.groupBy("returned_code").agg(F.count(F.lit(1)).alias("requests_for_code"))
    known = addresses.select(F.col("zipcode").alias("returned_code")).where(
        F.col("returned_code").isNotNull()
    ).distinct().withColumn("returned_known", F.lit(True))
    return mismatched.join(counts.join(known, "returned_code", "left"), "returned_code").select(
        "request_code",
        "returned_code",
        F.coalesce(F.col("returned_known"), F.lit(False)).alias("returned_known"),
        "requests_for_code",
    )


def rejects_now_found(rejects: DataFrame, responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Rejected codes that the directory now resolves, with the code it returns and the first origin."""
    first_reject = first_by(
        rejects.where(F.col("zipcode").isNotNull()).select("zipcode", "table_origin", "ingestion_date", "ingestion_hour"),
        ["zipcode"],
        [F.col("ingestion_date"), time_of_day_micros(F.col("ingestion_hour")), F.col("table_origin")],
    )
    codes = first_reject.select(F.col("zipcode").alias("request_code"), "table_origin")
    resolved = resolve_lookups(codes, responses, geocodes).where(F.col("status") == "found")
    return resolved.select(F.col("request_code").alias("zipcode"), F.col("cep").alias("returned_code"), "table_origin")
