"""The fast pending-count estimate stays within 5% of the exact count for every source."""

import os

import pytest

from cepdim.plans.discover import pending_count_estimate, source_code_profile
from cepdim.sources.tables import TableSet


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_within_five_percent(spark, data_root, folder):
    t = TableSet(spark, os.path.join(data_root, folder))
    exact = {r["table_origin"]: (r["pending_codes"], r["rows"], r["distinct_codes"])
             for r in source_code_profile(t.source_rows, t.address_dim, t.code_rejects).collect()}
    estimate = {r["table_origin"]: (r["pending_estimate"], r["rows"])
                for r in pending_count_estimate(t.source_rows, t.address_dim, t.code_rejects).collect()}
    assert set(estimate) == {o for o, (_, _, distinct) in exact.items() if distinct > 0}
    for origin, (value, rows) in estimate.items():
        pending, all_rows, _ = exact[origin]
        assert rows == all_rows
        if pending == 0:
            assert value == 0
        else:
            assert abs(value - pending) <= 0.05 * pending
