"""Job-level behaviour that the reference SQL does not cover."""

import json
import os

import pytest

from cepdim import jobs
from cepdim.plans.load import listed_codes
from cepdim.schemas import REQUEST_LOG


def test_table_request_fields_are_validated(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError):
        jobs.dispatch_table_request(spark, root, projeto="")
    with pytest.raises(ValueError):
        jobs.dispatch_table_request(spark, root, nome_tabela="clientes.x")
    with pytest.raises(TypeError):
        jobs.pending_codes(spark, root, column="updated_at")


def test_dispatched_messages_are_written_for_the_loader(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "messages")
    batches = {b["message"]: b for b in jobs.dispatch_table_request(spark, root, out_dir=out).collect()}
    sent = spark.read.schema(REQUEST_LOG).parquet(out)
    rows = sent.collect()
    assert sorted(r["body"] for r in rows) == sorted(batches) and len({r["msg_id"] for r in rows}) == len(rows) > 0
    for text, batch in batches.items():
        message = json.loads(text)
        assert message["tabela_origem"] == "varejo-prd.cadastro.clientes"
        assert message["ceps"] == batch["codes"] and len(batch["codes"]) <= 100
    listed = sorted(map(tuple, listed_codes(sent).collect()))
    assert listed == sorted((code, "varejo-prd.cadastro.clientes") for b in batches.values() for code in b["codes"])


def test_run_summary_counts_every_status(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    row = jobs.run_summary(spark, root).first()
    assert row["codes"] == row["found"] + row["not_found"] + row["retry"] + row["malformed"] > 0
    assert row["elapsed_seconds"] > 0 and row["mean_seconds_per_code"] == pytest.approx(row["elapsed_seconds"] / row["codes"])


def test_repaired_tables_have_one_row_per_key(spark, data_root):
    root = os.path.join(data_root, "odd")
    dim = jobs.dedupe_address_dim(spark, root)
    rejects = jobs.dedupe_code_rejects(spark, root)
    assert dim.count() == dim.select("zipcode").distinct().count()
    assert rejects.count() == rejects.select("zipcode").distinct().count()
    assert rejects.where("zipcode IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_by_column_agrees_with_one_column_profiles(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    by_column = {(r["table_origin"], r["code_column"]): r.asDict() for r in jobs.source_code_profile_by_column(spark, root).collect()}
    columns = {column for _, column in by_column}
    assert columns == {"postal_code", "delivery_code", "postal_code_num"}
    for column in columns:
        for r in jobs.source_code_profile(spark, root, column=column).collect():
            got = dict(by_column[(r["table_origin"], column)])
            got.pop("code_column")
            assert got == r.asDict()


def test_profile_by_column_refuses_unknown_and_float_columns(spark):
    from cepdim.plans.discover import source_code_profile_by_column

    source = spark.createDataFrame([(1, "a.b.c", "01001000", 1.5)], "row_id long, table_origin string, postal_code string, f double")
    seen = spark.createDataFrame([], "zipcode string")
    with pytest.raises(ValueError):
        source_code_profile_by_column(source, seen, seen, ["postal_code", "missing"])
    with pytest.raises(TypeError):
        source_code_profile_by_column(source, seen, seen, ["postal_code", "f"])
