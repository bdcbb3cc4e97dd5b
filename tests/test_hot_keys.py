"""Lookups on keys that hold a large share of the rows."""

from pyspark.sql import functions as F

from cepdim.operators.hot_keys import hot_keys, look_up


def test_every_row_finds_its_key_and_no_task_gets_a_hot_one_alone(spark):
    rows = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "case when id % 3 = 0 then 'hot' when id % 3 = 1 then null else cast(id % 5000 as string) end as k",
        "1 as _spread")
    table = spark.range(2500).selectExpr("cast(id as string) as k", "id as value").union(
        spark.createDataFrame([("hot", None)], "k string, value long")).withColumn("known", F.lit(True))
    assert hot_keys(rows, "k") == ["hot"] and hot_keys(rows.limit(0), "k") == []
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = look_up(rows, table, "k")
        assert found.columns == ["id", "k", "_spread", "value", "known"]
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * sorted(sizes)[4]
        got = {r["id"]: (r["value"], r["known"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(got) == 40_000
    for i, row in got.items():
        code = i % 5000
        assert row == ((None, True) if i % 3 == 0 else (code, True) if i % 3 == 2 and code < 2500 else (None, None))
