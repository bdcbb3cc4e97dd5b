"""Batch numbering and code-list messages."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cepdim.operators.batches import assign_batches, pack_batches


def _codes(spark, n, origin="t", start=1001000):
    return spark.createDataFrame([(f"{start + i * 7919:08d}", origin) for i in range(n)], "zipcode string, table_origin string")


def _sizes(df):
    return sorted((r["table_origin"], r["batch_id"], r["n"]) for r in df.groupBy("table_origin", "batch_id").agg(F.count("*").alias("n")).collect())


def test_batch_sizes(spark):
    for n, full, partial in [(0, [], []), (99, [], [99]), (100, [100], [100]), (250, [100, 100], [100, 100, 50])]:
        codes = _codes(spark, n)
        kept = [s for _, _, s in _sizes(assign_batches(codes, 100, drop_partial=True))]
        default = [s for _, _, s in _sizes(assign_batches(codes, 100))]
        assert kept == full and default == partial


def test_numbering_equals_one_window_per_origin(spark):
    codes = _codes(spark, 730, "a").unionByName(_codes(spark, 205, "b", start=30000000)).unionByName(
        spark.createDataFrame([("99999999", None), ("10000000", None)], "zipcode string, table_origin string")
    )
    w = Window.partitionBy("table_origin").orderBy("zipcode")
    expected = codes.select(
        "zipcode", "table_origin", F.floor((F.row_number().over(w) - 1) / 100).cast("int").alias("batch_id")
    )
    got = assign_batches(codes.repartition(7), 100)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_messages_parse_back(spark):
    packed = pack_batches(assign_batches(_codes(spark, 250), 100)).collect()
    assert [r["n_codes"] for r in sorted(packed, key=lambda r: r["batch_id"])] == [100, 100, 50]
    for r in packed:
        message = json.loads(r["message"])
        assert set(message) == {"tabela_origem", "ceps"}
        assert message["tabela_origem"] == "t" and message["ceps"] == r["codes"] == sorted(r["codes"])


def test_null_origin_is_written_as_null(spark):
    codes = spark.createDataFrame([("01001000", None)], "zipcode string, table_origin string")
    message = json.loads(pack_batches(assign_batches(codes)).first()["message"])
    assert message == {"tabela_origem": None, "ceps": ["01001000"]}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1000, 99999999), st.sampled_from(["a", "b", "c"])), max_size=260, unique_by=lambda x: x[0]),
    st.integers(1, 40),
)
def test_batches_cover_input_exactly(spark, pairs, size):
    codes = spark.createDataFrame([(f"{c:08d}", o) for c, o in pairs], "zipcode string, table_origin string")
    got = assign_batches(codes, size, checkpoint_input=False).collect()
    assert sorted((r["zipcode"], r["table_origin"]) for r in got) == sorted((f"{c:08d}", o) for c, o in pairs)
    for origin in "abc":
        mine = sorted((r["zipcode"], r["batch_id"]) for r in got if r["table_origin"] == origin)
        assert [b for _, b in mine] == [i // size for i in range(len(mine))]
