"""Codes that are misread, lookups worth most, and corrections of stored addresses."""

import os
from datetime import datetime, timezone

import pytest

from cepdim import jobs
from cepdim.operators.audit import stray_coordinates
from cepdim.plans.misread import misread_codes
from cepdim.plans.update import update_addresses, upgrade_coordinates
from cepdim.schemas import ADDRESS_DIM
from cepdim.sources.tables import TableSet


def test_misread_codes(spark):
    # Made-up values: raw text, the code that is read, the code that is meant.
    cases = [
        ("1001000.0", "10010000", "01001000"),
        ("Rua A, 1863", "00001863", None),
        ("01001000.0", None, None),
        ("０１００１-０００", None, "01001000"),
        ("١001000\U0001d7ce", "00001000", "10010000"),
        ("1001000", None, None),
        ("1001000.0\n", "10010000", "10010000"),
        (None, None, None),
        ("", None, None),
    ]
    source = spark.createDataFrame([(i, "o", raw) for i, (raw, _, _) in enumerate(cases)], "row_id long, table_origin string, postal_code string")
    catalog = spark.createDataFrame([], "table_origin string, source_rank int, code_column string")
    found = {r["row_id"]: (r["raw_code"], r["zipcode"], r["meant_code"]) for r in misread_codes(source, catalog).collect()}
    expected = {i: case for i, case in enumerate(cases) if case[1] != case[2]}
    # '00001863' and '00001000' start with four zeros only, so they are kept as codes.
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookups_are_ordered_by_the_rows_they_serve(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    served = {}
    for r in jobs.pending_by_source(spark, root).collect():
        served[r["zipcode"]] = served.get(r["zipcode"], 0) + r["rows"]
    asked = {r["zipcode"]: r["table_origin"] for r in jobs.directory_requests(spark, root).collect()}
    total, covered, expected = sum(served[code] for code in asked), 0, []
    for i, code in enumerate(sorted(asked, key=lambda code: (-served[code], code))):
        covered += served[code]
        expected.append((code, asked[code], served[code], i + 1, i // 100, covered / total))
    found = sorted(map(tuple, jobs.plan_lookups(spark, root).collect()), key=lambda r: r[3])
    assert found == expected and found[-1][5] == 1.0


def test_a_second_correction_changes_nothing(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.01"))
    first = jobs.update_addresses(spark, t.root)
    assert first.where("updated").count() > 0
    assert update_addresses(first, t.lookup_responses, jobs.RUN_TS).where("updated").count() == 0
    first = jobs.upgrade_coordinates(spark, t.root)
    assert first.where("upgraded").count() > 0
    assert upgrade_coordinates(first, t.geo_results).where("upgraded").count() == 0


def test_only_later_answers_for_the_same_code_count(spark):
    row = ("01001000", "Old", None, None, "C", "SP", None, None, False, datetime(2025, 1, 1).date(), "12:00:00")
    dim = spark.createDataFrame([row, (*("02002000", "Old"), *row[2:])], ADDRESS_DIM)

    def answer(code, returned, street, hour, minute=0):
        body = '{"cep": "%s", "logradouro": "%s", "cidade": {"nome": "C"}, "estado": {"sigla": "SP"}}' % (returned, street)
        return code, 200, body, datetime(2025, 1, 1, hour, minute, tzinfo=timezone.utc)

    answers = [
        answer("01001000", "01001000", "Early", 11), answer("01001000", "01001000", "Late", 13),
        answer("01001000", "01001000", "Later", 14), answer("01001000", "01001000", "Last", 14),
        answer("01001000", "09009000", "Other", 15), answer("02002000", "02002000", "Same time", 12),
    ]
    responses = spark.createDataFrame(answers, "request_code string, http_status int, body string, fetched_at timestamp")
    found = {r["zipcode"]: (r["street"], r["updated"]) for r in update_addresses(dim, responses, jobs.RUN_TS).collect()}
    assert found == {"01001000": ("Last", True), "02002000": ("Old", False)}


def test_a_wrong_place_stands_out(spark):
    places = [(-23.5, -46.6)] * 4 + [(23.5, -46.6), (91.0, 0.0)]
    rows = [(f"0100100{i}", None, None, None, None, None, *map(str, place), False, None, None) for i, place in enumerate(places)]
    dim = spark.createDataFrame(rows, ADDRESS_DIM.simpleString().replace("decimal(38,9)", "string")).selectExpr(
        *[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in ADDRESS_DIM])
    found = [r["distance_km"] for r in stray_coordinates(dim).orderBy("zipcode").collect()]
    assert found[:4] == [0.0] * 4 and found[4] == pytest.approx(5226, abs=1) and found[5] is None
