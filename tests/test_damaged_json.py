"""Bodies that are not exactly one JSON value, and numbers in code lists.  All are made up."""

import datetime

import pytest

from cepdim.functions.json import parse_json
from cepdim.operators.lookups import best_geocodes, parsed_responses

T0 = datetime.datetime(2024, 1, 1)
DAMAGED = ['{"cep": "1"}{"cep": "2"}', '{"cep": "1"} rest', '{"cep": "1"}, {"cep": "2"}', '{"cep": "1"', "", "1] [2", None]


def test_only_one_whole_value_is_json(spark):
    bodies = [*DAMAGED, '{"cep": "1"}', " [1, 2] ", "[]", "7"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    valid = rows.where(parse_json(rows["body"]).isNotNull()).select("i").collect()
    assert sorted(r["i"] for r in valid) == [7, 8, 9, 10]


def test_a_damaged_response_is_asked_again(spark):
    rows = [(f"0100100{i}", 200, body, T0) for i, body in enumerate(DAMAGED)]
    responses = spark.createDataFrame(rows, "request_code string, http_status int, body string, fetched_at timestamp")
    assert {r["directory_status"] for r in parsed_responses(responses).collect()} == {"retry"}


def test_best_geocodes_has_five_columns(spark):
    geocodes = spark.createDataFrame(
        [("a", 1.0, 2.0, False, T0), ("a", None, 2.0, False, T0)],
        "geo_query string, geo_lat double, geo_lon double, geo_failed boolean, fetched_at timestamp",
    )
    assert [tuple(r) for r in best_geocodes(geocodes).collect()] == [("a", 1.0, 2.0, False, True)]
