"""Draining the backlog in rounds, checked against a plain Python simulation of the schedule."""

import os
import random

from cepdim import sql as reference_sql
from cepdim.plans.backlog import drain_backlog, plan_rounds
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target
from tests.compare import duckdb_for

RUN_TS = "2027-01-01T03:00:00Z"


def simulate(root, n):
    """The round schedule written out in Python over the resolved pending set."""
    con = duckdb_for(root)
    resolved = con.execute(reference_sql.load("resolve_codes")).fetchall()
    known = {k for (k,) in con.execute("SELECT zipcode FROM address_dim WHERE zipcode IS NOT NULL").fetchall()}
    rows = {r[0]: r for r in resolved}
    attempted, inserted, out, r = set(), set(), {}, 1
    while True:
        batch = sorted(c for c in rows if c not in attempted and c not in inserted)[:n]
        if not batch:
            return out
        winners = {}
        for code in batch:
            req, origin, status, zipcode = rows[code][:4]
            out[code] = (origin, r, status)
            if status == "found" and zipcode is not None and zipcode not in known and zipcode not in inserted:
                best = winners.get(zipcode)
                if best is None or (req != zipcode, req) < (best != zipcode, best):
                    winners[zipcode] = req
        inserted |= set(winners)
        attempted |= set(batch)
        r += 1


def _drain(spark, t, scratch, n, max_rounds=None, work="w"):
    addresses = Target.addresses(os.path.join(scratch, "a"), t.path("address_dim"))
    rejects = Target.rejects(os.path.join(scratch, "r"), t.path("code_rejects"))
    return drain_backlog(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects,
        work_dir=os.path.join(scratch, work), n=n, run_ts=RUN_TS, max_rounds=max_rounds,
    ), addresses, rejects


def test_resume_after_a_stop(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    whole, a1, r1 = _drain(spark, t, os.path.join(scratch, "one"), 120)
    expected = sorted(map(tuple, whole.collect()))
    part, a2, r2 = _drain(spark, t, os.path.join(scratch, "two"), 120, max_rounds=1)
    assert {r["round"] for r in part.collect()} == {1}
    resumed, a2, r2 = _drain(spark, t, os.path.join(scratch, "two"), 120)
    assert sorted(map(tuple, resumed.collect())) == expected
    assert a2.read(spark).count() == a1.read(spark).count() and r2.read(spark).count() == r1.read(spark).count()


def test_codes_that_others_return_are_hidden_in_later_rounds_only(spark):
    pick = random.Random(5)
    codes = [f"{c:08d}" for c in sorted(pick.sample(range(1000, 4000), 1200))]
    # Half of the hits return a code nearby, which may be pending itself, and some of these return another one.
    rows = [(c, "found", pick.choice([c, codes[min(i + pick.randrange(60), 1199)], "99999999"])) for i, c in enumerate(codes)]
    resolved = spark.createDataFrame(rows, "request_code string, status string, zipcode string").repartition(5)
    expected, stored, left, r = {}, set(), codes, 1
    returned = {c: z for c, _, z in rows}
    while left := [c for c in left if c not in stored]:
        expected |= {c: r for c in left[:25]}
        stored |= {returned[c] for c in left[:25]}
        left, r = left[25:], r + 1
    assert {row["request_code"]: row["round"] for row in plan_rounds(resolved, 25).collect()} == expected
    assert len(expected) < 1150


def test_more_rounds_take_no_more_jobs(spark, data_root, scratch):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))

    def jobs(n, work):
        spark.sparkContext.setJobGroup(work, work)
        rounds = _drain(spark, t, os.path.join(scratch, work), n)[0].agg({"round": "max"}).first()[0]
        return rounds, len(spark.sparkContext.statusTracker().getJobIdsForGroup(work))

    few, many = jobs(200, "few"), jobs(5, "many")
    assert many[0] > 20 * few[0] and many[1] < few[1] + 10
