"""Physical plans: narrow scans and no Python outside the lookup client."""

import os

from cepdim import jobs
from cepdim.plans import discover, resolve
from cepdim.sources.tables import TableSet

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_codes_reads_one_column_of_the_source(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects))
    source_scan = [line for line in plan.splitlines() if "source_rows" in line and "ReadSchema" in line]
    assert source_scan and all("ReadSchema: struct<postal_code:string>" in line for line in source_scan)
    target_scans = [line for line in plan.splitlines() if ("address_dim" in line or "code_rejects" in line) and "ReadSchema" in line]
    assert target_scans and all("ReadSchema: struct<zipcode:string>" in line for line in target_scans)
    assert "PushedFilters: [IsNotNull(zipcode)]" in plan


def test_resolution_runs_without_python(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    pending = discover.code_owner(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)
    plan = _plan(resolve.resolve_codes(pending, t.lookup_responses, t.geo_results, "2027-01-01T03:00:00Z"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_normalisation_is_not_repeated_in_a_filter(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    for df in (
        discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects),
        discover.code_owner(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects),
    ):
        filters = [line for line in _plan(df).splitlines() if "Filter" in line]
        assert not any("regexp_replace" in line for line in filters)


def test_answers_are_filtered_before_the_best_is_chosen(spark, data_root):
    t = TableSet(spark, os.path.join(data_root, "sf0.001"))
    pending = discover.code_owner(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)
    for df, table in (
        (resolve.directory_requests(pending, t.lookup_responses), "lookup_responses"),
        (resolve.geocode_requests(pending, t.lookup_responses, t.geo_results), "geo_results"),
    ):
        lines = _plan(df).splitlines()
        scan = next(i for i, line in enumerate(lines) if table in line)
        above = [line for line in reversed(lines[:scan]) if "LeftSemi" in line or "Aggregate" in line]
        assert "LeftSemi" in above[0]


def test_parsing_is_not_repeated_in_a_filter(spark, data_root):
    for job in (jobs.geocode_query, jobs.geocode_text_variants):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "parseJson" in plan
        assert not any("parseJson" in line for line in plan.splitlines() if "Filter" in line)


def test_search_texts_take_only_their_own_fields(spark, data_root):
    for job in (jobs.geocode_query, jobs.geocode_text_variants):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "$.logradouro" in plan
        assert not any(path in plan for path in ("$.complemento", "$.bairro", "$.latitude", "$.longitude"))
