"""Calling a lookup client once per distinct key across tasks."""

import os

from cepdim.operators.fetch import fetch_lookups, fetch_with_journal
from cepdim.operators.lookups import classified_responses
from cepdim.schemas import GEO_RESULTS, LOOKUP_RESPONSES


class Directory:
    """An in-process directory: fails for codes ending in 9, knows codes ending in 0."""

    def __call__(self, key):
        if key.endswith("9"):
            raise ConnectionError("made-up outage for the test")
        body = '{"cep": "%s", "cidade": {"nome": "C"}, "estado": {"sigla": "SP"}}' % key if key.endswith("0") else "{}"
        return {"http_status": 200, "body": body, "fetched_at": None}


def test_one_call_per_distinct_key_and_failures_become_retry(spark):
    keys = spark.createDataFrame([(k,) for k in ["01001000", "01001000", "01001001", "01001009", None]], "key string")
    fetched = fetch_lookups(keys, Directory(), LOOKUP_RESPONSES, partitions=3)
    rows = {r["request_code"]: r for r in fetched.collect()}
    assert sorted(rows) == ["01001000", "01001001", "01001009"]
    assert rows["01001009"]["http_status"] is None
    geocodes = spark.createDataFrame([], "geo_query string, geo_lat double, geo_lon double, geo_failed boolean, fetched_at timestamp")
    statuses = {r["request_code"]: r["status"] for r in classified_responses(fetched, geocodes).collect()}
    assert statuses == {"01001000": "found", "01001001": "not_found", "01001009": "retry"}


def test_failed_geocoder_call_keeps_the_code_pending(spark):
    def outage(text):
        raise ConnectionError("made-up outage for the test")

    directory = fetch_lookups(spark.createDataFrame([("01001000",)], "key string"), Directory(), LOOKUP_RESPONSES, 1)
    texts = classified_responses(directory, spark.createDataFrame([], GEO_RESULTS)).select("geo_query")
    places = fetch_lookups(texts, outage, GEO_RESULTS, 1, "geo_query")
    assert [r["status"] for r in classified_responses(directory, places).collect()] == ["retry"]


def counting_client(folder, stop_at=None, busy=0):
    """A made-up directory that notes each call in a file, fails the task once at a key, and starts with 429 replies."""

    def call(key):
        import os
        import uuid

        earlier = len([name for name in os.listdir(folder) if name.startswith(key)])
        open(os.path.join(folder, f"{key}-{uuid.uuid4()}"), "w").close()
        if key == stop_at and not earlier:
            raise SystemExit("made-up loss of the task")
        return {"http_status": 429 if earlier < busy else 200, "body": "{}", "fetched_at": None}

    return call


def _calls(folder):
    return sorted(name.split("-")[0] for name in os.listdir(folder))


def test_a_stopped_run_repeats_at_most_one_chunk_of_calls(spark, scratch):
    notes, journal = os.path.join(scratch, "calls"), os.path.join(scratch, "journal")
    os.mkdir(notes)
    codes = [f"010010{i:02d}" for i in range(60)]
    keys = spark.createDataFrame([(c,) for c in [*codes, codes[0], None]], "key string")
    try:
        fetch_with_journal(keys, counting_client(notes, stop_at=codes[37]), LOOKUP_RESPONSES, 2, journal, chunk=5)
        stopped = False
    except Exception:
        stopped = True
    assert stopped and spark.read.parquet(journal).count() == 30
    rows = fetch_with_journal(keys, counting_client(notes), LOOKUP_RESPONSES, 2, journal, chunk=5).collect()
    assert sorted(r["request_code"] for r in rows) == codes
    calls = _calls(notes)
    assert set(calls) == set(codes) and len(calls) <= 60 + 2 * 5
    assert fetch_with_journal(keys, counting_client(notes), LOOKUP_RESPONSES, 2, journal).count() == 60
    assert len(_calls(notes)) == len(calls)


def test_no_chunk_reads_the_keys_of_another(spark, scratch, monkeypatch):
    keys, read = spark.createDataFrame([(f"010010{i:02d}",) for i in range(40)], "key string"), []
    ask = type(keys).mapInPandas

    def noted(frame, *args, **options):
        read.extend(frame.inputFiles())
        return ask(frame, *args, **options)

    monkeypatch.setattr(type(keys), "mapInPandas", noted)
    rows = fetch_with_journal(keys, Directory(), LOOKUP_RESPONSES, 2, os.path.join(scratch, "journal"), chunk=5)
    assert rows.count() == 40 and len(read) >= 4
    assert len(read) == len(set(read))


def test_no_keys_give_an_empty_table(spark, scratch):
    keys = spark.createDataFrame([], "key string")
    assert fetch_with_journal(keys, Directory(), LOOKUP_RESPONSES, 2, os.path.join(scratch, "journal")).count() == 0


def test_busy_service_is_asked_again_after_longer_pauses(spark, scratch):
    keys = spark.createDataFrame([("01001000",)], "key string")
    for busy, tries, status in ((2, 5, 200), (9, 3, 429)):
        notes = os.path.join(scratch, f"calls{busy}")
        os.mkdir(notes)
        client = counting_client(notes, busy=busy)
        rows = fetch_lookups(keys, client, LOOKUP_RESPONSES, 1, first_pause_s=0.01, tries=tries).collect()
        assert [r["http_status"] for r in rows] == [status] and len(_calls(notes)) == 3
