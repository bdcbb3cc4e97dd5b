"""Every job with reference SQL returns exactly the rows of that SQL, on regular and odd tables."""

import os

import pytest

from cepdim import jobs
from cepdim import sql as reference_sql
from tests.compare import assert_same, duckdb_for

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duckdb_for(root)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    root, con = folder
    assert_same(getattr(jobs, name)(spark, root), con, reference_sql.load(name))
