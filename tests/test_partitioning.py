"""Results do not depend on how the input is partitioned or on the shuffle width."""

import os

import pytest
from pyspark.sql import functions as F

from cepdim.operators.batches import assign_batches
from cepdim.plans import discover, resolve
from cepdim.sources.tables import TableSet


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("parts,shuffle", [(1, "3"), (13, "29")])
def test_resolution_is_partitioning_independent(spark, data_root, parts, shuffle):
    t = TableSet(spark, os.path.join(data_root, "odd"))

    def run(source, responses, geocodes):
        pending = discover.code_owner(source, t.source_catalog, t.address_dim, t.code_rejects)
        resolved = resolve.resolve_codes(pending, responses, geocodes, "2027-01-01T03:00:00Z")
        return _rows(resolved), _rows(assign_batches(pending, 100, checkpoint_input=False))

    baseline = run(t.source_rows, t.lookup_responses, t.geo_results)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        shuffled = run(
            t.source_rows.repartition(parts).orderBy(F.rand(7)),
            t.lookup_responses.repartition(parts),
            t.geo_results.repartition(parts),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert shuffled == baseline


def test_repeated_rows_change_nothing(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    once = _rows(discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects))
    doubled = t.source_rows.unionByName(t.source_rows)
    assert _rows(discover.pending_codes(doubled, t.address_dim.unionByName(t.address_dim), t.code_rejects)) == once
