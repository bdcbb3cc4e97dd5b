"""Streams end with the batch result, survive restarts and append nothing on replay."""

import os

from pyspark.sql import functions as F

from cepdim.plans import discover, load
from cepdim.plans.load import stage
from cepdim.schemas import CODE_REJECTS
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target
from cepdim.streaming.discover import pending_codes_stream
from cepdim.streaming.loader import refresh_stream

RUN_TS = "2027-01-01T03:00:00Z"


def _split(df, folder, column, parts):
    """Write ``df`` as ``parts`` files in ``column`` order, one file per call, in order of arrival."""
    ordered = df.orderBy(column).withColumn("_n", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_n", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = ordered
        if edges[i] is not None:
            piece = piece.where(F.col("_n") > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col("_n") <= edges[i + 1])
        piece.drop("_n").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        yield os.path.join(folder, f"part{i}")


def test_pending_stream_equals_batch_across_restarts(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.01"))
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = t.source_rows.schema
    pieces = list(_split(t.source_rows, os.path.join(scratch, "staging"), "updated_at", 3))
    os.makedirs(src)
    for i, piece in enumerate(pieces):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(src, f"{i}-{name}"))
        query = pending_codes_stream(spark, src, schema, t.address_dim, t.code_rejects, out, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
    got = spark.read.parquet(out)
    expected = discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects)
    assert got.count() == got.distinct().count()
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in expected.collect())


def test_a_load_reads_only_the_keys_near_its_codes(spark, scratch):
    rows = [(f"{p:02d}00100{i}", "o", None, None) for p in range(10, 60) for i in range(3)] + [(None, "o", None, None)]
    snapshot = os.path.join(scratch, "snapshot")
    spark.createDataFrame(rows, CODE_REJECTS).write.parquet(snapshot)
    target = Target.rejects(os.path.join(scratch, "appended"), snapshot).partitioned()
    target.append(spark.createDataFrame([("10001009", "o", None, None), ("77001009", "o", None, None)], CODE_REJECTS))
    assert target.read(spark).count() == len(rows) + 2
    keys = os.path.join(scratch, "keys")
    target.store_snapshot_keys(spark, keys)
    codes = stage(spark.createDataFrame([("10999999",), ("31000000",), (None,)], "zipcode string"), os.path.join(scratch, "codes"))
    near = target.keys_near(codes, keys)
    assert sorted(r[0] for r in near.collect()) == ["10001000", "10001001", "10001002", "10001009", "31001000", "31001001", "31001002"]
    plan = near._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet [zipcode" in line and "code_prefix" in line]
    assert scans and all("dynamicpruningexpression(code_prefix" in line for line in scans)
