"""Test every job on sample, edge-case and empty tables against its DuckDB query, if it has one."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.catalog import JOBS
from blotter.crosscheck import get_duckdb_sql
from tests.compare import assert_matches_sql, get_physical_plan, collect_rows

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_as_if_large": ("large_data_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}

# Jobs without a DuckDB query run only on empty tables here; dedicated tests cover the rest.
CASES = [
    (scenario, name)
    for scenario in SCENARIOS
    for name, job in JOBS.items()
    if get_duckdb_sql(job) or scenario == "empty"
]


def check_job(name, spark, data_dir):
    job = JOBS[name]
    result_df = job(spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin", get_physical_plan(result_df)
    )
    if get_duckdb_sql(job):
        assert_matches_sql(result_df, job, data_dir)
    else:
        assert all(row[1] == 0 for row in collect_rows(result_df))


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected cases concurrently, since planning and waiting dominate on small tables."""
    items = request.session.items
    selected = [item.callspec.params for item in items if item.parent is request.node]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["scenario"], case["name"]): pool.submit(
            check_job,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["scenario"]])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job_returns_expected_rows(checks, scenario, name):
    checks[scenario, name].result()
