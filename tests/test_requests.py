"""Serving table requests, loading the whole request log, and reports on both."""

import math
import os

import pytest

from cepdim import jobs
from cepdim.operators.lookups import geocode_distance
from cepdim.plans.recover import recover_rejects
from cepdim.plans.requests import message_outcomes
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target


@pytest.fixture(params=["sf0.001", "odd"])
def root(data_root, request):
    return os.path.join(data_root, request.param)


def test_handled_requests_cover_lists_and_tables(spark, root):
    handled = {r["zipcode"]: r["status"] for r in jobs.handle_requests(spark, root).collect()}
    listed = {r["zipcode"]: r["status"] for r in jobs.load_code_lists(spark, root).collect()}
    asked = {code for r in jobs.dispatch_requests(spark, root).collect() for code in r["codes"]}
    assert set(handled) == set(listed) | asked
    assert all(handled[code] == status for code, status in listed.items())


def test_outcomes_of_each_message(spark):
    # Messages made up for the test.
    lists = ['{"tabela_origem": "a.b.c", "ceps": ["01001-000", 1001000, "02002000", null, "03003000"]}', '{"ceps": []}', "ping"]
    log = spark.createDataFrame(
        [(i, "application/json", body) for i, body in enumerate(lists)], "msg_id long, content_type string, body string"
    ).selectExpr("*", "timestamp '2024-01-01' AS received_at")
    known = spark.createDataFrame([("01001000",), ("09009000",)], "zipcode string")
    rejected = spark.createDataFrame([("01001000",), ("02002000",), (None,)], "zipcode string")
    assert sorted(map(tuple, message_outcomes(log, known, rejected).collect())) == [
        (0, "a.b.c", 3, 1, 1, 1), (1, None, 0, 0, 0, 0),
    ]


def test_recovered_codes_leave_the_reject_table(spark, root, scratch):
    t = TableSet(spark, root)
    addresses = Target.addresses(f"{scratch}/address_dim", t.path("address_dim"))

    def recover(rejects, name):
        work = f"{scratch}/{name}"
        rows = recover_rejects(
            spark, t.lookup_responses, t.geo_results, addresses, Target.rejects(rejects), f"{work}/repaired", work
        ).collect()
        return {r["zipcode"] for r in rows if r["cleared"]}, [r for r in rows if r["inserted"]]

    cleared, inserted = recover(t.path("code_rejects"), "first")
    assert cleared
    left = {(r["zipcode"] or "").zfill(8) for r in spark.read.parquet(f"{scratch}/first/repaired").collect()}
    assert not left & cleared
    assert recover(f"{scratch}/first/repaired", "second") == (set(), [])


def test_every_source_row_is_enriched_once(spark, root):
    t = TableSet(spark, root)
    rows = jobs.enrich_source_rows(spark, root)
    assert rows.count() == t.source_rows.count()
    statuses = {r["code_status"]: r["count"] for r in rows.groupBy("code_status").count().collect()}
    assert set(statuses) == {"no_code", "known", "rejected", "pending"}
    known = rows.where("code_status = 'known'").select("zipcode").distinct()
    assert known.join(t.address_dim, "zipcode", "left_anti").count() == 0
    assert rows.where("code_status <> 'known' AND openstreetmap_flag IS NOT NULL").count() == 0


def test_distance_of_a_quarter_circle(spark):
    body = '{"cep": "01001000", "cidade": {"nome": "C"}, "estado": {"sigla": "SP"}, "latitude": "0", "longitude": %s}'
    responses = spark.createDataFrame(
        [("1", 200, body % '"0"', None), ("2", 200, body % '"190"', None), ("3", 200, body % '"n/a"', None)],
        "request_code string, http_status int, body string, fetched_at timestamp",
    )
    text = jobs.lookups.parsed_responses(responses).first()["geo_query"]
    places = spark.createDataFrame(
        [(text, 0.0, 90.0, False, None)], "geo_query string, geo_lat double, geo_lon double, geo_failed boolean, fetched_at timestamp"
    )
    found = {r["request_code"]: r["distance_km"] for r in geocode_distance(responses, places).collect()}
    assert found == {"1": pytest.approx(6371 * math.pi / 2), "2": None}
