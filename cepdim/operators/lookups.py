"""Lookups against the recorded directory and geocoder responses, and code statuses.

The address directory and the geocoder are web services; their calls are kept
as tables: ``lookup_responses`` (one row per directory call) and
``geo_results`` (one row per geocoder search).
Each lookup is then an equi join on a key that is unique after reduction, so no
lookup can multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.address import (
    coordinate_from_double,
    fold_search_text,
    geocode_query,
    parse_address,
    to_coordinate,
)
from cepdim.functions.geography import great_circle_km, is_place
from cepdim.session import materialize

OK_STATUS = 200


def best_responses(responses: DataFrame) -> DataFrame:
    """One directory response per ``request_code`` with a fixed tie-break.

    Order: status 200 before any other (null included), then the smaller body
    in UTF-8 byte order (null last), the earlier ``fetched_at``, the smaller
    status (null last).  Rows with a null ``request_code`` are dropped.
    """
    rows = responses.select("request_code", "http_status", "body", "fetched_at").where(
        F.col("request_code").isNotNull()
    )
    not_ok = ~F.coalesce(F.col("http_status") == OK_STATUS, F.lit(False))
    return first_by(rows, ["request_code"], [not_ok, F.col("body"), F.col("fetched_at"), F.col("http_status")])


def best_geocodes(geocodes: DataFrame) -> DataFrame:
    """One geocoder result per exact ``geo_query`` with a fixed tie-break, plus ``matched``.

    Order: both coordinates present first, then ``geo_failed`` false before true
    or null, then the smaller latitude, longitude and ``fetched_at``.
    ``matched`` is true when the chosen row has both coordinates.
    """
    rows = geocodes.select("geo_query", "geo_lat", "geo_lon", "geo_failed", "fetched_at").where(
        F.col("geo_query").isNotNull()
    )
    both = F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull()
    failed = ~F.coalesce(F.col("geo_failed") == F.lit(False), F.lit(False))
    best = first_by(rows, ["geo_query"], [~both, failed, F.col("geo_lat"), F.col("geo_lon"), F.col("fetched_at")])
    return best.select(
        "geo_query",
        "geo_lat",
        "geo_lon",
        "geo_failed",
        (F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull()).alias("matched"),
    )


def geocode_text_variants(hits: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Hits whose search text has no geocoder row but matches one after folding (``fold_search_text``).

    ``hits`` has ``request_code, geo_query``.  Each returned hit carries
    ``variant_query`` (the smallest geocoder text that folds to the same value),
    ``n_variants`` (how many distinct geocoder texts do) and ``variant_matched``
    (whether any of their results has both coordinates, i.e. whether exact
    matching lost a coordinate pair).  The geocoder rows are first reduced to
    one row per text and then to one per folded text, so each hit meets at
    most one row and a text repeated many times is combined before any shuffle.
    """
    both = F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull()
    texts = (
        geocodes.where(F.col("geo_query").isNotNull())
        .groupBy("geo_query")
        .agg(F.bool_or(both).alias("has_pair"))
        .withColumn("folded", fold_search_text(F.col("geo_query")))
    )
    variants = texts.groupBy("folded").agg(
        F.min("geo_query").alias("variant_query"),
        F.count(F.lit(1)).alias("n_variants"),
        F.bool_or("has_pair").alias("variant_matched"),
    )
    # A left join on the one-row-per-text frame, not an anti join: under an anti join the optimizer
    # drops the aggregate and shuffles every raw geocoder row, so a hot text would land in one task.
    present = texts.select("geo_query", F.lit(True).alias("_exact"))
    unmatched = (
        hits.where(F.col("geo_query").isNotNull())
        .join(present, "geo_query", "left")
        .where(F.col("_exact").isNull())
        .drop("_exact")
    )
    return (
        unmatched.withColumn("folded", fold_search_text(F.col("geo_query")))
        .join(variants, "folded")
        .select("request_code", "geo_query", "variant_query", "n_variants", "variant_matched")
    )


def directory_status(has_response: Column | None = None) -> Column:
    """Status from the directory response alone (columns of ``parse_address``).

    ``retry``: no response, a status other than 200, or a body that is not a
    JSON object; ``not_found``: no ``cep``; ``malformed``: ``cidade`` or
    ``estado`` missing; ``found`` otherwise.
    """
    missing = ~has_response if has_response is not None else F.lit(False)
    return (
        F.when(missing, F.lit("retry"))
        .when(~F.coalesce(F.col("http_status") == OK_STATUS, F.lit(False)), F.lit("retry"))
        .when(~F.col("is_object"), F.lit("retry"))
        .when(F.col("cep").isNull(), F.lit("not_found"))
        .when(~(F.col("has_cidade") & F.col("has_estado")), F.lit("malformed"))
        .otherwise(F.lit("found"))
    )


def parsed_responses(best: DataFrame) -> DataFrame:
    """Best responses with their parsed fields, ``directory_status`` and, for hits, ``geo_query``."""
    parsed = parse_address(best)
    return parsed.withColumn("directory_status", directory_status()).withColumn(
        "geo_query",
        F.when(
            F.col("directory_status") == "found",
            geocode_query(F.col("cep"), F.col("logradouro"), F.col("city_name")),
        ),
    )


def search_texts(best: DataFrame) -> DataFrame:
    """``request_code, geo_query`` of the directory hits among the best responses.

    Gives the texts of ``parsed_responses``, but parses only successful calls and takes
    only the fields that the text is made of, which is much of the work on large tables.
    """
    answered = best.where(F.col("http_status") == OK_STATUS)
    parsed = parse_address(answered, fields=("cep", "logradouro", "city_name"))
    text = geocode_query(F.col("cep"), F.col("logradouro"), F.col("city_name"))
    return parsed.where(directory_status() == "found").select("request_code", text.alias("geo_query"))


def attach_geocodes(parsed: DataFrame, best_geo: DataFrame) -> DataFrame:
    """Attach ``geo_lat, geo_lon, geo_failed, matched`` of the best geocode to directory hits.

    Only hits carry a search text.  Joining on the text alone would send every
    other row, all with a null key, to the same task; instead the join key is
    the pair (is a hit, text), where rows without a text use their own request
    code in the second slot and a false first slot, so they never match and
    stay spread over all tasks.
    """
    geo_cols = ["geo_lat", "geo_lon", "geo_failed", "matched"]
    keyed = parsed.withColumn("_geo_hit", F.col("geo_query").isNotNull()).withColumn(
        "_geo_key", F.coalesce(F.col("geo_query"), F.col("request_code"))
    )
    geo = best_geo.select(
        F.lit(True).alias("_geo_hit"), F.col("geo_query").alias("_geo_key"), *geo_cols
    )
    return keyed.join(geo, ["_geo_hit", "_geo_key"], "left").drop("_geo_hit", "_geo_key")


def final_status(status: Column, geo_failed: Column) -> Column:
    """A directory hit goes back to ``retry`` when its best geocode is a failed call."""
    return F.when((status == "found") & F.coalesce(geo_failed, F.lit(False)), F.lit("retry")).otherwise(status)


def choose_coordinates(df: DataFrame) -> DataFrame:
    """Replace ``latitude, longitude`` with the chosen pair and add ``openstreetmap_flag``.

    The geocoder's pair is taken when its best result matched, otherwise the
    directory's own text converted to ``decimal(38,9)``.  The pair is chosen as
    a whole, never one coordinate from each source.
    """
    matched = F.coalesce(F.col("matched"), F.lit(False))
    chosen = {
        "latitude": F.when(matched, coordinate_from_double(F.col("geo_lat"))).otherwise(to_coordinate(F.col("latitude"))),
        "longitude": F.when(matched, coordinate_from_double(F.col("geo_lon"))).otherwise(to_coordinate(F.col("longitude"))),
    }
    others = [F.col(c) for c in df.columns if c not in chosen and c != "openstreetmap_flag"]
    return df.select(*others, *[v.alias(k) for k, v in chosen.items()], matched.alias("openstreetmap_flag"))


def classified_responses(responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every distinct requested code with its best response, parsed, geocoded and ``status``."""
    parsed = parsed_responses(best_responses(responses))
    with_geo = attach_geocodes(parsed, best_geocodes(geocodes))
    return with_geo.withColumn("status", final_status(F.col("directory_status"), F.col("geo_failed")))


def geocode_distance(responses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """``request_code, geo_query, distance_km``: how far the geocoder's place lies from the directory's.

    Found codes for which both give a pair of numbers.  The distance is that of a great circle
    on a sphere of radius 6,371 km, and null where a value is not finite or out of range.
    """
    both = classified_responses(responses, geocodes).where((F.col("status") == "found") & F.col("matched"))
    points = both.select(
        "request_code",
        "geo_query",
        to_coordinate(F.col("latitude")).alias("lat_a"),
        to_coordinate(F.col("longitude")).alias("lon_a"),
        coordinate_from_double(F.col("geo_lat")).alias("lat_b"),
        coordinate_from_double(F.col("geo_lon")).alias("lon_b"),
    ).where(F.col("lat_a").isNotNull() & F.col("lon_a").isNotNull())
    in_range = is_place(F.col("lat_a"), F.col("lon_a")) & is_place(F.col("lat_b"), F.col("lon_b"))
    distance = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return points.select("request_code", "geo_query", F.when(in_range, distance).alias("distance_km"))


def lookup_addresses(codes: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the best response (``http_status, body, fetched_at``) to each code; none keeps nulls."""
    codes = materialize(codes.select("zipcode"), "asked-codes")
    best = best_responses(responses_to(codes, "zipcode", responses)).withColumnRenamed("request_code", "zipcode")
    return codes.join(best, "zipcode", "left")


def geocodes_of(hits: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The geocoder results for the texts in ``geo_query`` of ``hits``, so that others are not sorted and shuffled."""
    return geocodes.join(hits.select("geo_query"), "geo_query", "left_semi")


def responses_to(codes: DataFrame, column: str, responses: DataFrame) -> DataFrame:
    """The responses to the codes in ``column``, so that others are not sorted and shuffled."""
    return responses.join(codes.select(F.col(column).alias("request_code")), "request_code", "left_semi")
