"""Data-quality reports on the two targets and their repair to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.frames import first_by
from cepdim.functions.geography import great_circle_km, is_place
from cepdim.functions.stamps import time_of_day_micros
from cepdim.schemas import ADDRESS_COLUMNS, REJECT_COLUMNS

_CODE_FORMAT = r"^[0-9]{8}\z"


def dual_listed_codes(addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Codes held by both targets, with the number of rows carrying them in each."""
    a = addresses.where(F.col("zipcode").isNotNull()).groupBy("zipcode").agg(F.count(F.lit(1)).alias("address_rows"))
    r = rejects.where(F.col("zipcode").isNotNull()).groupBy("zipcode").agg(F.count(F.lit(1)).alias("reject_rows"))
    return a.join(r, "zipcode")


def key_issues(table: DataFrame, table_name: str) -> DataFrame:
    """``table_name, zipcode, issue, n_rows`` for null, repeated and badly formatted keys of one table."""
    counts = table.groupBy("zipcode").agg(F.count(F.lit(1)).alias("n_rows"))
    key = F.col("zipcode")
    issues = F.array_compact(
        F.array(
            F.when(key.isNull(), F.lit("null_key")),
            F.when(key.isNotNull() & (F.col("n_rows") > 1), F.lit("repeated_key")),
            F.when(key.isNotNull() & ~key.rlike(_CODE_FORMAT), F.lit("bad_format")),
        )
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), "zipcode", F.explode(issues).alias("issue"), "n_rows"
    )


def target_key_audit(addresses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Key issues of both targets; clean keys give no row and a key with two issues gives two."""
    return key_issues(addresses, "address_dim").unionByName(key_issues(rejects, "code_rejects"))


def address_conflicts(addresses: DataFrame) -> DataFrame:
    """Keys held by more than one dimension row, with the fields whose values differ between them.

    Racing inserts can store a key twice with different values (a street in
    capitals, other coordinates).  ``differing_fields`` lists, in column order,
    the fields with more than one distinct value among the key's rows, null
    counting as a value; an empty list means exact repeats.  Repeated keys are found
    first, so only their rows are compared.
    """
    fields = [c for c in ADDRESS_COLUMNS if c != "zipcode"]
    distinct_values = [
        (F.countDistinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in fields
    ]
    repeated = (
        addresses.where(F.col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    per_key = addresses.join(repeated, "zipcode").groupBy("zipcode", "n_rows").agg(*distinct_values)
    differing = F.array_compact(F.array(*[F.when(F.col(c) > 1, F.lit(c)) for c in fields]))
    return per_key.select("zipcode", "n_rows", differing.alias("differing_fields"))


def dedupe_address_dim(addresses: DataFrame) -> DataFrame:
    """The dimension repaired to one row per non-null key, keeping the earliest write.

    Earliest means the smallest ``ingestion_date``, then the smallest time of day
    (a missing fraction is zero), then the smallest street, district, city,
    state, street range, latitude, longitude and flag, nulls last.  The kept row
    is copied unchanged.
    """
    rows = addresses.select(*ADDRESS_COLUMNS).where(F.col("zipcode").isNotNull())
    order = [F.col("ingestion_date"), time_of_day_micros(F.col("ingestion_hour"))] + [
        F.col(c)
        for c in ("street", "district", "city", "state", "street_range", "latitude", "longitude", "openstreetmap_flag")
    ]
    return first_by(rows, ["zipcode"], order).select(*ADDRESS_COLUMNS)


def dedupe_code_rejects(rejects: DataFrame) -> DataFrame:
    """The reject table repaired to one row per non-null key, keeping the earliest write."""
    rows = rejects.select(*REJECT_COLUMNS).where(F.col("zipcode").isNotNull())
    order = [F.col("ingestion_date"), time_of_day_micros(F.col("ingestion_hour")), F.col("table_origin")]
    return first_by(rows, ["zipcode"], order).select(*REJECT_COLUMNS)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Per origin (null is its own group): rows, distinct keys, null keys, first and last load date."""
    return rejects.groupBy("table_origin").agg(
        F.count(F.lit(1)).alias("reject_rows"),
        F.countDistinct("zipcode").alias("distinct_codes"),
        F.count(F.when(F.col("zipcode").isNull(), 1)).alias("null_keys"),
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
    )


def geocode_coverage(addresses: DataFrame) -> DataFrame:
    """Per state: rows, rows with geocoder coordinates, rows lacking a coordinate, geocoded share."""
    counts = addresses.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("openstreetmap_flag"), 1)).alias("osm_rows"),
        F.count(F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), 1)).alias("null_coordinate_rows"),
    )
    return counts.withColumn("osm_share", F.col("osm_rows") / F.col("rows"))


def stray_coordinates(addresses: DataFrame) -> DataFrame:
    """``zipcode, area, area_codes, distance_km``: how far each address lies from the middle of its postal area.

    An area is the first five digits of a code, so it has at most 1,000 codes.  Its middle is the
    median latitude and the median longitude of its places, which one wrong place hardly moves.  Only keys
    of eight digits with both coordinates are listed, each once as ``dedupe_address_dim`` keeps it.  The
    distance is null for coordinates out of range, which count for no area.
    """
    rows = dedupe_address_dim(addresses).where(
        F.col("zipcode").rlike(_CODE_FORMAT) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    valid = is_place(F.col("latitude"), F.col("longitude"))
    area = Window.partitionBy("area")
    middle = [F.median(F.when(valid, F.col(c).cast("double"))).over(area) for c in ("latitude", "longitude")]
    placed = rows.withColumn("area", F.substring("zipcode", 1, 5)).select(
        "zipcode", "area", "latitude", "longitude", valid.alias("valid"),
        F.count(F.when(valid, 1)).over(area).alias("area_codes"),
        middle[0].alias("middle_latitude"),
        middle[1].alias("middle_longitude"),
    )
    distance = great_circle_km(*map(F.col, ("latitude", "longitude", "middle_latitude", "middle_longitude")))
    return placed.select("zipcode", "area", "area_codes", F.when(F.col("valid"), distance).alias("distance_km"))
