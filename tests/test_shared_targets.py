"""Targets that several loads write to, and their compaction."""

import os
from datetime import date

import pytest

from cepdim.plans import parallel
from cepdim.schemas import CODE_REJECTS
from cepdim.sources import compaction
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target


def test_parallel_loads_store_no_key_twice(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    addresses = Target.addresses(f"{scratch}/address_dim", t.path("address_dim"))
    rejects = Target.rejects(f"{scratch}/code_rejects", t.path("code_rejects"))
    before = {"address_dim": addresses.read(spark).count(), "code_rejects": rejects.read(spark).count()}
    held = {"address_dim": {r[0] for r in addresses.keys(spark).collect()}, "code_rejects": {r[0] for r in rejects.keys(spark).collect()}}
    loads = parallel.load_apart(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects, date(2027, 1, 1), scratch
    )
    offers = {}
    for load in loads:
        rank, folder = load.source_rank, load.work_dir
        for name, target in (("address_dim", Target.addresses), ("code_rejects", Target.rejects)):
            for row in target(f"{folder}/{name}").read(spark).select("zipcode", "ingestion_hour").collect():
                offers.setdefault((name, row["zipcode"]), []).append((load.started, rank, row["ingestion_hour"]))
    merged = parallel.merge_loads(spark, loads[::-1], addresses, rejects, f"{scratch}/first").collect()
    assert {(r["target"], r["zipcode"]): (r["loads"], r["ingestion_hour"]) for r in merged} == {
        key: (len(found), min(found)[2]) for key, found in offers.items()
    }
    assert len(merged) == len(offers) > 0 and any(r["loads"] > 1 for r in merged)
    for name, target in (("address_dim", addresses), ("code_rejects", rejects)):
        added = [r["zipcode"] for r in merged if r["target"] == name]
        assert not held[name] & set(added) and target.read(spark).count() == before[name] + len(added)
    assert parallel.merge_loads(spark, loads, addresses, rejects, f"{scratch}/second").count() == 0


@pytest.mark.parametrize("by_prefix", [False, True])
def test_compaction_keeps_every_row(spark, scratch, monkeypatch, by_prefix):
    target = Target.rejects(f"{scratch}/code_rejects")
    target = target.partitioned() if by_prefix else target
    rows = [("01001000", "a", None, None), ("01001000", "a", None, None), (None, None, None, None)]
    rows += [(f"0{i}001000", "b", None, None) for i in range(4)]
    for row in rows:
        target.append(spark.createDataFrame([row], CODE_REJECTS))

    def stored(table):
        return sorted(map(tuple, table.read(spark).collect()), key=str)

    def files(table):
        return sum(name.endswith(".parquet") for _, _, names in os.walk(table.path) for name in names)

    assert files(target) >= len(rows)
    # A rewrite that stops before readers are switched leaves the table as it was.
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(spark, target)
    assert stored(compaction.current(spark, target)) == sorted(rows, key=str)
    small = compaction.compact(spark, target)
    assert stored(small) == sorted(rows, key=str) and files(small) < len(rows)
    assert by_prefix or files(small) == 1
    small.append(spark.createDataFrame([("99001000", "c", None, None)], CODE_REJECTS))
    again = compaction.compact(spark, target)
    assert again.path != small.path and stored(again) == sorted([*rows, ("99001000", "c", None, None)], key=str)


def test_merge_of_no_loads(spark, scratch):
    targets = Target.addresses(f"{scratch}/a"), Target.rejects(f"{scratch}/r")
    merged = parallel.merge_loads(spark, [], *targets, scratch)
    assert merged.count() == 0 and merged.columns[:2] == ["target", "zipcode"]
