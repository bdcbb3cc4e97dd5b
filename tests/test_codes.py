"""Normalising, filtering and reading code columns."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cepdim.functions.codes import is_kept_code, normalize_code
from cepdim.operators.filters import drop_sentinel_codes
from cepdim.sources.codes import read_codes

# (raw value, normalised code, kept)
CASES = [
    ("01001-000", "01001000", True),
    ("CEP 01.001-000", "01001000", True),
    ("1001000", "01001000", True),
    ("-1001000", "01001000", True),
    ("010010009", "01001000", True),
    ("1001000.0", "10010000", True),
    ("1000", "00001000", True),
    ("123", "00000123", False),
    ("00000-000", "00000000", False),
    ("\\N", "00000000", False),
    ("n/a", "00000000", False),
    ("", "00000000", False),
    ("０１００１０００", "00000000", False),
    ("01001‑000", "01001000", True),
    ("01001 000", "01001000", True),
    (None, None, False),
]


def test_normalize_and_keep(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in CASES], "raw string")
    out = df.select(normalize_code(F.col("raw")).alias("z")).select("z", is_kept_code(F.col("z")).alias("k"))
    got = [(r["z"], bool(r["k"]) if r["k"] is not None else False) for r in out.collect()]
    assert got == [(z, k) for _, z, k in CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-. aZ １", max_size=14), min_size=1, max_size=20))
def test_normalising_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    once = df.select(normalize_code(F.col("raw")).alias("z"))
    twice = once.select(F.col("z"), normalize_code(F.col("z")).alias("zz"))
    for row in twice.collect():
        assert row["z"] == row["zz"]
        assert len(row["z"]) == 8


def test_sentinels_are_exact(spark):
    df = spark.createDataFrame([("\\N",), ("00000000",), (" 00000000",), ("\\n",), (None,), ("01001000",)], "raw_code string")
    kept = [r[0] for r in drop_sentinel_codes(df).collect()]
    assert kept == [" 00000000", "\\n", "01001000"]


def test_integer_column_reads_as_decimal_text(spark):
    df = spark.createDataFrame([(1, "t", 1001000), (2, "t", -5), (3, "t", None)], "row_id long, table_origin string, c long")
    assert [r["raw_code"] for r in read_codes(df, "c").collect()] == ["1001000", "-5", None]


def test_float_column_is_refused(spark):
    df = spark.createDataFrame([(1, "t", 20040020.0)], "row_id long, table_origin string, c double")
    with pytest.raises(TypeError):
        read_codes(df, "c")


def test_unknown_column_is_refused(spark):
    df = spark.createDataFrame([(1, "t", "x")], "row_id long, table_origin string, c string")
    with pytest.raises(ValueError):
        read_codes(df, "missing")


def test_catalog_may_read_two_columns_of_one_table(spark):
    from cepdim.plans.discover import code_owner

    rows = spark.createDataFrame(
        [(1, "s.d.t", "01001-000", "02002000", None), (2, "s.d.u", None, None, 3003000)],
        "row_id long, table_origin string, postal_code string, delivery_code string, postal_code_num long",
    )
    catalog = spark.createDataFrame(
        [(1, "s.d.t", "delivery_code", True), (2, "s.d.t", "postal_code", True), (3, "s.d.u", "postal_code_num", True),
         (4, "s.d.u", "postal_code", False)],
        "source_rank int, table_origin string, code_column string, active boolean",
    )
    empty = spark.createDataFrame([], "zipcode string")
    got = sorted(map(tuple, code_owner(rows, catalog, empty, empty).collect()))
    assert got == [("01001000", "s.d.t", 2, 1), ("02002000", "s.d.t", 1, 1), ("03003000", "s.d.u", 3, 1)]
