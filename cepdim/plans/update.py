"""Corrections of stored addresses by answers that came after they were loaded.

Loads never change a stored row.  These plans return the whole dimension anew, for a new location.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.address import coordinate_from_double, geocode_query, null_marker, parse_address
from cepdim.functions.stamps import stamp_values, time_of_day_micros
from cepdim.operators.audit import dedupe_address_dim
from cepdim.operators.hot_keys import look_up
from cepdim.operators.lookups import OK_STATUS, best_geocodes, directory_status, geocodes_of
from cepdim.schemas import ADDRESS_COLUMNS

_DAY = 86_400_000_000
# Text columns of the dimension and the parsed fields that fill them.
_TEXTS = {
    "street": "logradouro",
    "street_range": "complemento",
    "district": "bairro",
    "city": "city_name",
    "state": "state_code",
}


def latest_answers(responses: DataFrame) -> DataFrame:
    """``zipcode, fetched, texts``: the latest hit of each code that the directory returned under that very code.

    ``fetched`` is in microseconds; of answers at the same time the smallest body counts.
    """
    hits = parse_address(responses.where(F.col("http_status") == OK_STATUS)).where(
        (directory_status() == "found") & (F.col("cep") == F.col("request_code"))
    )
    texts = F.struct(*[null_marker(F.col(field)).alias(name) for name, field in _TEXTS.items()])
    latest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "body", texts.alias("texts")))
    return hits.groupBy(F.col("request_code").alias("zipcode")).agg(latest.alias("latest")).select(
        "zipcode", (-F.col("latest.age")).alias("fetched"), F.col("latest.texts").alias("texts")
    )


def update_addresses(addresses: DataFrame, responses: DataFrame, run_ts: datetime | str | None = None) -> DataFrame:
    """The dimension, one row for each key, with the texts that the directory gave after the row was loaded.

    All five text fields are replaced if any differs, and the row gets the stamps of ``run_ts``;
    ``updated`` marks these rows.  Coordinates stay.  If the latest answer of a code is older than its row, no other
    one can be newer, so answers are reduced to one for each code before they are joined.
    """
    kept = dedupe_address_dim(addresses)
    loaded = F.unix_date("ingestion_date").cast("long") * _DAY + time_of_day_micros(F.col("ingestion_hour"))
    stored = F.struct(*_TEXTS)
    joined = kept.join(latest_answers(responses), "zipcode", "left")
    updated = F.coalesce((F.col("fetched") > loaded) & ~stored.eqNullSafe(F.col("texts")), F.lit(False))
    day, hour = stamp_values(run_ts)
    new = {name: F.col(f"texts.{name}") for name in _TEXTS}
    new |= {"ingestion_date": F.lit(day).cast("date"), "ingestion_hour": F.lit(hour)}
    marked = joined.withColumn("updated", updated)
    return marked.select(
        *[F.when(F.col("updated"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in ADDRESS_COLUMNS],
        "updated",
    )


def upgrade_coordinates(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every row of the dimension, with the geocoder's coordinates where it had none of these and they exist now.

    Looked up are rows without a coordinate, or with the directory's.  The pair is taken as a whole, and only if both
    values are numbers; ``upgraded`` marks these rows.  Nothing else changes.
    """
    wanted = ~F.coalesce("openstreetmap_flag", F.lit(False)) | F.col("latitude").isNull() | F.col("longitude").isNull()
    rows = addresses.select(*ADDRESS_COLUMNS).withColumn(
        "geo_query", F.when(wanted, geocode_query(F.col("zipcode"), F.col("street"), F.col("city")))
    )
    pairs = best_geocodes(geocodes_of(rows, geocodes)).select(
        "geo_query",
        coordinate_from_double(F.col("geo_lat")).alias("new_latitude"),
        coordinate_from_double(F.col("geo_lon")).alias("new_longitude"),
    ).where("new_latitude is not null and new_longitude is not null")
    found = F.col("new_latitude").isNotNull()
    new = {
        "latitude": F.coalesce("new_latitude", "latitude"),
        "longitude": F.coalesce("new_longitude", "longitude"),
        "openstreetmap_flag": F.col("openstreetmap_flag") | found,
    }
    return look_up(rows, pairs, "geo_query").select(
        *[new[c].alias(c) if c in new else c for c in ADDRESS_COLUMNS], found.alias("upgraded")
    )
