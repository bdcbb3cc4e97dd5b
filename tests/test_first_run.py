"""Jobs in a new deployment, where neither target table exists yet."""

import os

import pytest

from cepdim import jobs


@pytest.fixture()
def new_deployment(data_root, scratch):
    """A folder with the inputs and without targets."""
    for name in ("source_rows", "source_catalog", "lookup_responses", "geo_results", "request_log"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_missing_targets_count_as_empty(spark, new_deployment):
    assert jobs.read_seen_keys(spark, new_deployment).count() == 0
    pending = jobs.pending_codes(spark, new_deployment).count()
    assert pending == jobs.distinct_codes(spark, new_deployment).count() > 0


@pytest.mark.parametrize("job", [jobs.merge_addresses, jobs.merge_rejects, jobs.refresh, jobs.refresh_stream])
def test_loads_create_the_targets(spark, new_deployment, job):
    assert job(spark, new_deployment).count() > 0
