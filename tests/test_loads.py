"""Insert-if-absent loads: first write wins, reruns append nothing, a stopped run is repaired."""

import os

from pyspark.sql import functions as F

from cepdim.operators.merge import new_addresses, new_rejects
from cepdim.plans import load
from cepdim.plans.resolve import RESOLVED_COLUMNS
from cepdim.schemas import ADDRESS_DIM
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target, exists

RUN_TS = "2027-01-01T03:00:00Z"


def _found(spark, rows):
    """Resolved rows (request_code, zipcode, street) with the other columns filled."""
    df = spark.createDataFrame(rows, "request_code string, zipcode string, street string")
    return df.select(
        "request_code",
        F.lit("t").alias("table_origin"),
        F.lit("found").alias("status"),
        "zipcode",
        "street",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ADDRESS_DIM.fields[2:8]],
        F.lit(False).alias("openstreetmap_flag"),
        F.lit("2027-01-01").cast("date").alias("ingestion_date"),
        F.lit("03:00:00.000000").alias("ingestion_hour"),
    ).select(*RESOLVED_COLUMNS)


def test_same_key_twice_keeps_request_equal_to_key(spark):
    found = _found(spark, [("01001999", "01001000", "b"), ("01001000", "01001000", "a"), ("01001500", "01001000", "c")])
    rows = new_addresses(found, spark.createDataFrame([], "zipcode string")).collect()
    assert [(r["zipcode"], r["street"], r["request_code"]) for r in rows] == [("01001000", "a", "01001000")]


def test_otherwise_smallest_request_wins_and_null_keys_drop(spark):
    found = _found(spark, [("01001999", "01001000", "b"), ("01001500", "01001000", "c"), ("01002000", None, "x")])
    rows = new_addresses(found, spark.createDataFrame([], "zipcode string")).collect()
    assert [(r["zipcode"], r["request_code"]) for r in rows] == [("01001000", "01001500")]


def test_existing_key_is_never_updated(spark):
    found = _found(spark, [("01001000", "01001000", "new")])
    existing = spark.createDataFrame([("01001000",)], "zipcode string")
    assert new_addresses(found, existing).count() == 0


def test_rejects_drop_null_keys_and_none_origin(spark):
    rows = spark.createDataFrame(
        [("01001000", "None"), (None, "t"), ("01002000", "t"), ("01003000", None)],
        "request_code string, table_origin string",
    )
    existing = spark.createDataFrame([("01002000",)], "zipcode string")
    got = sorted((r["zipcode"], r["table_origin"], r["ingestion_hour"]) for r in new_rejects(rows, existing, RUN_TS).collect())
    assert got == [("01001000", None, "03:00:00.000000"), ("01003000", None, "03:00:00.000000")]


def test_target_is_created_with_its_schema(spark, scratch):
    target = Target.addresses(os.path.join(scratch, "address_dim"))
    assert not exists(spark, target.path)
    assert target.read(spark).count() == 0
    assert target.read(spark).schema == ADDRESS_DIM


def _run_refresh(spark, t, addresses, rejects, work):
    return load.refresh(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects, RUN_TS,
        work_dir=work,
    )


def test_second_refresh_appends_nothing(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    addresses = Target.addresses(os.path.join(scratch, "a"), t.path("address_dim"))
    rejects = Target.rejects(os.path.join(scratch, "r"), t.path("code_rejects"))
    first = _run_refresh(spark, t, addresses, rejects, os.path.join(scratch, "w1"))
    n_addr, n_rej = addresses.read(spark).count(), rejects.read(spark).count()
    assert first.inserted_addresses.count() > 0 and first.inserted_rejects.count() > 0
    second = _run_refresh(spark, t, addresses, rejects, os.path.join(scratch, "w2"))
    assert second.inserted_addresses.count() == 0 and second.inserted_rejects.count() == 0
    assert (addresses.read(spark).count(), rejects.read(spark).count()) == (n_addr, n_rej)
    statuses = {r["status"] for r in second.codes.collect()}
    assert statuses <= {"retry", "malformed", "found"}
    assert second.codes.where(F.col("inserted")).count() == 0


def test_rerun_after_a_stop_between_appends_repairs_addresses(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    addresses = Target.addresses(os.path.join(scratch, "a"), t.path("address_dim"))
    rejects = Target.rejects(os.path.join(scratch, "r"), t.path("code_rejects"))
    full = _run_refresh(spark, t, Target.addresses(os.path.join(scratch, "a2"), t.path("address_dim")),
                        Target.rejects(os.path.join(scratch, "r2"), t.path("code_rejects")), os.path.join(scratch, "w0"))
    expected = {r["zipcode"] for r in full.inserted_addresses.collect()}

    class Stop(Exception):
        pass

    def failing_append(rows):
        raise Stop()

    original = Target.append
    try:
        Target.append = lambda self, rows: original(self, rows) if self is rejects else failing_append(rows)
        try:
            _run_refresh(spark, t, addresses, rejects, os.path.join(scratch, "w1"))
        except Stop:
            pass
    finally:
        Target.append = original
    assert addresses.read(spark).count() == spark.read.parquet(t.path("address_dim")).count()
    assert rejects.read(spark).count() > spark.read.parquet(t.path("code_rejects")).count()
    repaired = _run_refresh(spark, t, addresses, rejects, os.path.join(scratch, "w2"))
    assert {r["zipcode"] for r in repaired.inserted_addresses.collect()} == expected
    assert repaired.inserted_rejects.count() == 0


def test_code_lists_can_put_a_code_in_both_tables(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.01"))
    addresses = Target.addresses(os.path.join(scratch, "a"), t.path("address_dim"))
    rejects = Target.rejects(os.path.join(scratch, "r"), t.path("code_rejects"))
    result = load.load_code_lists(spark, t.request_log, t.lookup_responses, t.geo_results, addresses, rejects, RUN_TS,
                                  work_dir=os.path.join(scratch, "w"))
    codes = result.codes
    rejected_before = t.code_rejects.select("zipcode").where(F.col("zipcode").isNotNull())
    relisted = codes.join(rejected_before, "zipcode").where(F.col("status") == "found")
    dual = relisted.join(result.inserted_addresses.select("zipcode"), "zipcode")
    assert dual.count() == relisted.where(F.col("inserted")).count()
    summary = result.summary.first()
    assert summary["codes"] == codes.count()
    assert summary["found"] + summary["not_found"] + summary["retry"] + summary["malformed"] == summary["codes"]


def test_run_summary_of_nothing_has_null_mean(spark):
    empty = spark.createDataFrame([], "status string")
    row = load.run_summary(empty, 0.0, 2.0).first()
    assert row["codes"] == 0 and row["mean_seconds_per_code"] is None and row["elapsed_minutes"] == 2.0 / 60


def test_counts_are_taken_while_the_outcomes_are_written(spark, scratch):
    rows = [("found",)] * 5 + [("retry",)] * 2 + [("malformed",), (None,)]
    for name, held in (("some", rows), ("none", [])):
        outcomes = spark.createDataFrame(held, "status string").repartition(3)
        staged, counts = load.stage_counted(outcomes, os.path.join(scratch, name))
        assert staged.count() == len(held)
        assert load.timed_summary(counts, 0.0, 2.0).collect() == load.run_summary(staged, 0.0, 2.0).collect()
