"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COORDINATE = DecimalType(38, 9)

ADDRESS_COLUMNS = (
    "zipcode",
    "street",
    "street_range",
    "district",
    "city",
    "state",
    "latitude",
    "longitude",
    "openstreetmap_flag",
    "ingestion_date",
    "ingestion_hour",
)

ADDRESS_DIM = StructType(
    [
        StructField("zipcode", StringType()),
        StructField("street", StringType()),
        StructField("street_range", StringType()),
        StructField("district", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("latitude", COORDINATE),
        StructField("longitude", COORDINATE),
        StructField("openstreetmap_flag", BooleanType()),
        StructField("ingestion_date", DateType()),
        StructField("ingestion_hour", StringType()),
    ]
)

REJECT_COLUMNS = ("zipcode", "table_origin", "ingestion_date", "ingestion_hour")

CODE_REJECTS = StructType(
    [
        StructField("zipcode", StringType()),
        StructField("table_origin", StringType()),
        StructField("ingestion_date", DateType()),
        StructField("ingestion_hour", StringType()),
    ]
)

LOOKUP_RESPONSES = StructType(
    [
        StructField("request_code", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

GEO_RESULTS = StructType(
    [
        StructField("geo_query", StringType()),
        StructField("geo_lat", DoubleType()),
        StructField("geo_lon", DoubleType()),
        StructField("geo_failed", BooleanType()),
        StructField("fetched_at", TimestampType()),
    ]
)

REQUEST_LOG = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("content_type", StringType()),
        StructField("body", StringType()),
    ]
)

SOURCE_CATALOG = StructType(
    [
        StructField("source_rank", IntegerType()),
        StructField("table_origin", StringType()),
        StructField("code_column", StringType()),
        StructField("schedule_hour", IntegerType()),
        StructField("time_zone", StringType()),
        StructField("active", BooleanType()),
    ]
)

CODE_LIST_MESSAGE = StructType(
    [
        StructField("tabela_origem", StringType()),
        StructField("ceps", ArrayType(StringType())),
    ]
)

STATUSES = ("found", "not_found", "retry", "malformed")
