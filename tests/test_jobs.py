"""Tests for every built-in job on sample fleet data, edge-case data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barolake.plans.catalog import JOBS, get_job_sql
from tests.compare import assert_matches_sql, connect_duckdb, get_physical_plan

# Plan nodes that run Python outside the JVM or evaluate a Cartesian product.
EXPENSIVE_PLAN_NODES = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module")
def snapshots(spark, awkward_spark, small_dir, odd_dir, empty_dir):
    return {
        "small": (spark, small_dir),
        "odd": (awkward_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(request, snapshots):
    """Yield futures for the selected jobs, run concurrently since one job leaves most cores idle."""

    def run_job(name, snapshot):
        result_df = JOBS[name](*snapshots[snapshot])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(10) as pool:
        yield {
            (case["name"], case["snapshot"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, snapshot, snapshots, outcomes):
    result_table, plan = outcomes[name, snapshot].result()
    assert not [node for node in EXPENSIVE_PLAN_NODES if node in plan]
    if get_job_sql(name):
        assert_matches_sql(
            result_table, connect_duckdb(snapshots[snapshot][1]), get_job_sql(name)
        )
    elif snapshot == "empty":
        assert result_table.num_rows == 0
