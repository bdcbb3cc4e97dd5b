"""Parsing directory responses, statuses, coordinates, null markers and stamps.

All response bodies below are made up for the tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from cepdim.functions.address import geocode_query, null_marker, parse_address, to_coordinate
from cepdim.functions.stamps import ingestion_stamps, time_of_day_micros
from cepdim.operators.lookups import (
    best_geocodes,
    best_responses,
    classified_responses,
    geocode_text_variants,
    search_texts,
)

FULL = (
    '{"cep": "%s", "logradouro": "Rua A", "complemento": "", "bairro": "B",'
    ' "cidade": {"nome": "C"}, "estado": {"sigla": "SP"}, "latitude": "-23.5", "longitude": "-46.6"}'
)


def _classify(spark, rows, geo=()):
    responses = spark.createDataFrame(
        [(code, status, body, "2024-01-01 00:00:00") for code, status, body in rows],
        "request_code string, http_status int, body string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    geocodes = spark.createDataFrame(
        [(q, lat, lon, failed, "2024-01-01 00:00:00") for q, lat, lon, failed in geo],
        "geo_query string, geo_lat double, geo_lon double, geo_failed boolean, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    out = classified_responses(responses, geocodes)
    return {r["request_code"]: r["status"] for r in out.collect()}


def test_statuses(spark):
    rows = [
        ("01001000", 200, FULL % "01001000"),
        ("01001001", 200, FULL.replace('"cidade": {"nome": "C"}', '"cidade": {}') % "01001001"),
        ("01001002", 200, (FULL % "01001002").replace("Rua A", "Rua d'Agua")),
        ("01001003", 200, FULL % "01001999"),
        ("01001004", 200, "{}"),
        ("01001005", 200, '{"cep": "01001005"}'),
        ("01001006", 429, '{"message":"limit"}'),
        ("01001007", 503, "<html>busy</html>"),
        ("01001008", 503, ""),
        ("01001009", 200, "[]"),
        ("01001010", 200, "null"),
        ("01001011", 404, "{}"),
        ("01001012", None, None),
        ("01001013", 200, '{"cep": null}'),
        ("01001014", 200, '{"cep": "01001014", "cidade": null, "estado": {"sigla": "SP"}}'),
        ("01001015", 200, '{"cep": "0100'),
    ]
    assert _classify(spark, rows) == {
        "01001000": "found",
        "01001001": "found",
        "01001002": "found",
        "01001003": "found",
        "01001004": "not_found",
        "01001005": "malformed",
        "01001006": "retry",
        "01001007": "retry",
        "01001008": "retry",
        "01001009": "retry",
        "01001010": "retry",
        "01001011": "retry",
        "01001012": "retry",
        "01001013": "not_found",
        "01001014": "malformed",
        "01001015": "retry",
    }


def test_failed_geocode_sends_hit_back_to_retry(spark):
    rows = [("01001000", 200, FULL % "01001000"), ("01001001", 200, FULL % "01001001")]
    geo = [("01001000 Rua A C", None, None, True), ("01001001 Rua A C", None, None, False)]
    assert _classify(spark, rows, geo) == {"01001000": "retry", "01001001": "found"}


def test_best_response_prefers_200_then_smallest_body(spark):
    df = spark.createDataFrame(
        [("a", 503, "<x>", 1), ("a", 200, "{\"b\"}", 2), ("a", 200, "{\"a\"}", 3), ("b", None, None, 1), ("b", 500, "", 2)],
        "request_code string, http_status int, body string, t int",
    ).select("request_code", "http_status", "body", F.timestamp_seconds("t").alias("fetched_at"))
    best = {r["request_code"]: (r["http_status"], r["body"]) for r in best_responses(df).collect()}
    assert best == {"a": (200, '{"a"}'), "b": (500, "")}


def test_best_geocode_prefers_coordinates_then_not_failed(spark):
    df = spark.createDataFrame(
        [("q", None, None, False, 1), ("q", -2.0, -3.0, True, 2), ("q", -1.0, -3.0, False, 3), ("r", None, 1.0, False, 1)],
        "geo_query string, geo_lat double, geo_lon double, geo_failed boolean, t int",
    ).select("geo_query", "geo_lat", "geo_lon", "geo_failed", F.timestamp_seconds("t").alias("fetched_at"))
    best = {r["geo_query"]: (r["geo_lat"], r["geo_failed"], r["matched"]) for r in best_geocodes(df).collect()}
    assert best == {"q": (-1.0, False, True), "r": (None, False, False)}


def test_parse_keeps_text_and_numbers(spark):
    body = '{"cep": "01001000", "logradouro": "None", "bairro": "S\\u00e9", "latitude": -23.5, "cidade": {"nome": null}}'
    df = parse_address(spark.createDataFrame([(body,), ("[1]",), (None,)], "body string"))
    rows = df.collect()
    assert rows[0]["is_object"] and rows[0]["logradouro"] == "None" and rows[0]["bairro"] == "Sé"
    assert rows[0]["latitude"] == "-23.5" and rows[0]["city_name"] is None and rows[0]["has_cidade"]
    assert not rows[1]["is_object"] and rows[1]["cep"] is None
    assert not rows[2]["is_object"]


def test_numbers_keep_their_own_text(spark):
    body = (
        '{"extra": {"latitude": 7.25}, "cep": "1.50", "latitude" : -23.50, "longitude": 1e-05, "bairro": 12, '
        '"logradouro": "3.0E1", "complemento": 100.0, "cidade": {"nome": 1.20}, "estado": {"sigla": -0.10E2}}'
    )
    row = parse_address(spark.createDataFrame([(body,)], "body string")).first()
    assert [row[name] for name in ("cep", "longitude", "bairro", "logradouro", "complemento", "city_name", "state_code")] == [
        "1.50", "1e-05", "12", "3.0E1", "100.0", "1.20", "-0.10E2"]
    # A field of the same name comes first, so the spelling is not found; the value is right.
    assert row["latitude"] == "-23.5"


def test_coordinates(spark):
    cases = [
        ("-23.5479099981", Decimal("-23.547909998")),
        ("-23.5479099985", Decimal("-23.547909999")),
        ("1e-05", Decimal("0.000010000")),
        ("None", None),
        ("abc", None),
        ("NaN", None),
        ("-23,5", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").select(to_coordinate(F.col("t")).alias("d"))
    assert [r["d"] for r in df.collect()] == [d for _, d in cases]


def test_null_marker_is_exact(spark):
    df = spark.createDataFrame([("None",), ("none",), (" None",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(null_marker(F.col("t"))).collect()] == [None, "none", " None", "", None]


def test_geocode_query_keeps_empty_slots(spark):
    df = spark.createDataFrame([("01001000", None, "Sao Paulo"), ("01001000", "Rua", None)], "c string, s string, t string")
    got = [r[0] for r in df.select(geocode_query(F.col("c"), F.col("s"), F.col("t"))).collect()]
    assert got == ["01001000  Sao Paulo", "01001000 Rua "]


def test_only_hits_have_search_texts(spark):
    hit = '{"cep": "01001000", "logradouro": %s, "cidade": {"nome": "C"}, "estado": {}}'
    rows = [
        ("1", 200, hit % '"Rua A"'),
        ("2", 200, hit % "1.50"),
        ("3", 200, hit % "null"),
        ("4", 503, hit % '"Rua A"'),
        ("5", None, hit % '"Rua A"'),
        ("6", 200, '{"cep": "01001000", "cidade": null, "estado": {}}'),
        ("7", 200, '{"cep": null, "cidade": {}, "estado": {}}'),
        ("8", 200, None),
    ]
    best = spark.createDataFrame(rows, "request_code string, http_status int, body string")
    assert {r["request_code"]: r["geo_query"] for r in search_texts(best).collect()} == {
        "1": "01001000 Rua A C", "2": "01001000 1.50 C", "3": "01001000  C"}


def test_stamps_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        day, hour = ingestion_stamps("2026-12-31T23:30:00.5-05:00")
        row = spark.range(1).select(day, hour).first()
        assert str(row["ingestion_date"]) == "2027-01-01" and row["ingestion_hour"] == "04:30:00.500000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_time_of_day_reads_missing_fraction_as_zero(spark):
    df = spark.createDataFrame([("10:00:00",), ("10:00:00.000000",), ("09:59:59.999999",), ("x",)], "h string")
    got = [r[0] for r in df.select(time_of_day_micros(F.col("h"))).collect()]
    assert got[0] == got[1] == 36_000_000_000 and got[2] == got[0] - 1 and got[3] is None


def test_geocode_text_variants(spark):
    # Search texts and geocoder rows are made up for the test.
    hits = spark.createDataFrame(
        [
            ("01001000", "01001000 Rua A C"),
            ("01001001", "01001001 Praça É Çidade"),
            ("01001002", "01001002  Rua B D"),
            ("01001003", "01001003 Rua E F"),
            ("01001004", "01001004 Rua G H"),
            ("01001005", None),
            ("01001006", "01001006 Rua I J"),
        ],
        "request_code string, geo_query string",
    )
    geo = spark.createDataFrame(
        [
            ("01001000 Rua A C", 1.0, 2.0, False),
            ("01001000 rua a c", 1.0, 2.0, False),
            ("01001001 praça é çidade", 3.0, 4.0, False),
            ("01001002\tRua B D ", None, None, True),
            ("01001002 RUA B D", 5.0, None, False),
            ("01001002 RUA B D", None, 6.0, False),
            ("01001003 Rua E  F", None, None, True),
            ("01001003 Rua E F ", 7.0, 8.0, False),
            ("01001004 RuaG H", 9.0, 9.0, False),
            (None, 0.0, 0.0, False),
        ],
        "geo_query string, geo_lat double, geo_lon double, geo_failed boolean",
    )
    out = {r["request_code"]: r.asDict() for r in geocode_text_variants(hits, geo).collect()}
    assert sorted(out) == ["01001001", "01001002", "01001003"]
    assert out["01001001"]["variant_query"] == "01001001 praça é çidade"
    assert (out["01001001"]["n_variants"], out["01001001"]["variant_matched"]) == (1, True)
    assert out["01001002"]["variant_query"] == "01001002\tRua B D "
    assert (out["01001002"]["n_variants"], out["01001002"]["variant_matched"]) == (2, False)
    assert out["01001003"]["variant_query"] == "01001003 Rua E  F"
    assert (out["01001003"]["n_variants"], out["01001003"]["variant_matched"]) == (2, True)
