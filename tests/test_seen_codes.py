"""Seen codes leave by a bitmap before the first shuffle."""

import os

from cepdim.operators.discovery import exclude_seen
from cepdim.operators.seen_codes import drop_seen, seen_bitmap
from cepdim.plans import discover
from cepdim.sources.tables import TableSet

EDGES = ["00001000", "00001063", "00001064", "00001511", "00001512", "12345678", "99999999", "99999936", "50000000"]


def test_bitmap_hides_what_an_anti_join_hides(spark):
    # Every code next to a stored one, and keys that equal no normalised code.
    codes = sorted({f"{int(c) + d:08d}" for c in EDGES for d in (-1, 0, 1) if int(c) + d < 10**8})
    rows = spark.createDataFrame([(c, 1) for c in codes for _ in range(2)] + [(None, 2)], "zipcode string, _block int")
    odd = ["1001", "", "0001000 ", "١" * 8, "123456789", None, "abcdefgh"]
    known = spark.createDataFrame([(c,) for c in [*EDGES[:5], *EDGES[:2], *odd]], "zipcode string")
    rejected = spark.createDataFrame([(c,) for c in EDGES[5:]], "zipcode string")
    got = sorted(map(str, drop_seen(rows, known, rejected).collect()))
    assert got == sorted(map(str, exclude_seen(rows, known, rejected).select(*rows.columns).collect()))
    assert len(got) == 2 * (len(codes) - len(EDGES)) + 1
    assert drop_seen(rows, known.limit(0)).count() == rows.count()


def test_every_possible_code_fits_in_the_bitmap(spark):
    every = spark.range(0, 10**8, 64).selectExpr("lpad(cast(id as string), 8, '0') as zipcode")
    assert seen_bitmap(every).count() == 195_313


def test_known_codes_leave_before_the_first_shuffle(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    for df in (
        discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects),
        discover.code_owner(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects),
    ):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, line in enumerate(lines) if "source_rows" in line)
        # From the scan upwards: the bitmap is tested before anything is exchanged.
        above = [line for line in reversed(lines[:scan]) if "getbit" in line or "Exchange hashpartitioning" in line]
        assert "getbit" in above[0] and any("Exchange" in line for line in above)
