"""Sharding, archives and the pipeline on whole tables."""

import base64
import hashlib
import os
import random

import pytest

import corpus_pipeline
from cepdim.llm.numbering import number_within
from cepdim.llm.sharding import split_into_leaves
from cepdim.llm.web_archive import index_archives, merge_histories, merge_sorted, url_key, write_archives
from cepdim.session import materialize
from tests.llm.rows import passage


def test_leaves_have_equal_weight_though_most_rows_agree(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice([None, 5, 5, 5, pick.randrange(1000)]), "hot" if i % 3 else None, pick.randrange(1, 100))
            for i in range(4000)]
    table = materialize(spark.createDataFrame(rows, "id long, size int, source string, weight long"), "weighed-rows")
    total = sum(r[3] for r in rows)
    leaves = materialize(split_into_leaves(table, ["size", "source"], "weight", total / 8), "leaves")
    sums = {r["leaf"]: r["sum(weight)"] for r in leaves.groupBy("leaf").sum("weight").collect()}
    assert sorted(sums) == list(range(8)) and sum(sums.values()) == total
    assert max(sums.values()) < 1.05 * total / 8
    slots = number_within(leaves, "leaf", "id", "slot").groupBy("leaf").agg({"slot": "max", "id": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(id)"] for r in slots)
    assert split_into_leaves(table.limit(0), ["size", "source"], "weight", 10).count() == 0


def test_archives_hold_every_page_and_merge_into_one_order(spark, scratch):
    page = "<p>é</p>\r\n\r\nContent-Length: 7"
    rows = [(i, f"https://www.Site{i % 7}.example:80/p/{i % 5}/#top", passage(i % 40, 30), i % 11) for i in range(200)]
    rows += [(300, None, page, 1), (301, "not a url\r\nX: y", page, None), (302, "http://a.example", None, 2),
             (303, "http://a.example/", "", 2), (None, "http://b.example", "alone", 3)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, seconds long").selectExpr(
        "*", "timestamp_seconds(seconds) as captured_at", "'x' as digest")
    write_archives(table.repartition(5), f"{scratch}/archives")
    found = merge_histories(materialize(index_archives(spark, f"{scratch}/archives"), "index")).collect()
    assert len(found) == len(rows)
    first = {}
    for page_id, _, html, _ in sorted(rows, key=lambda r: r[0] if r[0] is not None else 1e9):
        first.setdefault(html or "", page_id)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html, _ in rows:
        payload, row = (html or "").encode(), by_id[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = first[html or ""] == page_id
        assert (row["record_type"], row["refers_to"]) == (("response", None) if response else ("revisit", first[html or ""]))
    order = [(r["url_key"], r["captured_at"], r["page_id"] or -1) for r in sorted(found, key=lambda r: r["position"])]
    assert order == sorted(order) and len({r["position"] for r in found}) == len(found)


def test_an_empty_table_gives_no_records(spark, scratch):
    table = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    write_archives(table, f"{scratch}/archives")
    assert index_archives(spark, f"{scratch}/archives").count() == 0


def test_url_keys():
    assert url_key("https://me@www.News.example:443/A/?b=1#c") == "example,news)/a/?b=1"
    assert url_key("http://a.example") == url_key("https://A.example/") == "example,a)/"
    assert url_key("urn:page:5") == "urn:page:5"


@pytest.mark.parametrize("lengths", [[], [3], [0, 4], [5, 1, 0, 7, 7], [1] * 9])
def test_runs_merge_in_order(lengths):
    pick = random.Random(2)
    keys, runs = [], []
    for n in lengths:
        runs.append((len(keys), len(keys) + n))
        keys += sorted(pick.randrange(6) for _ in range(n))
    if lengths:
        assert [keys[i] for i in merge_sorted(keys, runs)] == sorted(keys)


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, data_root, scratch):
    schema = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    # Made-up credential.
    secret = "password = q7Zr9XkW2vLp8TnY4bHc "
    texts = [None, "", "too short", passage(1, 200), passage(1, 200) + " end", passage(2, 200), secret + passage(3, 200)]
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": "web", "n_chars": len(t or "")} for i, t in enumerate(texts, 1)]
    data = [[row.get(field.name) for field in schema] for row in rows]
    docs = spark.createDataFrame(data, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch), "stage")
        assert docs.columns == schema.names, name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == [4, 6, 7]
    assert kept[6]["text"] == texts[5] and kept[7]["text"] == "[secret] " + passage(3, 200)
    assert kept[7]["n_chars"] == len(kept[7]["text"])


def test_one_row_of_each_group_stays_though_ids_repeat_or_lack(spark, scratch):
    texts = {name: passage(seed, 200) for seed, name in enumerate("abcd")}
    rows = [(None, "a"), (7, "a"), (7, "a"), (5, "b"), (5, "c"), (9, "b"), (None, "d"), (None, "d"), (2, "a")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id long, text string, name string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, materialize(docs.repartition(3), "stage"), scratch)
    assert kept.columns == docs.columns
    assert sorted((r["name"], r["doc_id"]) for r in kept.collect()) == [("a", 2), ("b", 5), ("c", 5), ("d", None)]


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_pipeline_on_odd_rows_and_on_none(spark, data_root, scratch, folder):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    if folder == "empty":
        docs = docs.limit(0)
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    assert "sequence_id" in pieces.columns and (pieces.count() == 0) == (folder == "empty")
