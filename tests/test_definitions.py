"""Test that every job with a SQL definition returns the same result as that definition."""

import pytest

from starloom.jobs import discover_jobs, accepts_target
from starloom.plans.definitions import list_definition_names
from tests.support import assert_matches_definition, collect_multiset

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]
STAR_JOBS = "dim_customers dim_products fact_sales load_star sales_mart sales_merge stream_fact_load".split()


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_definition(spark, awkward_dir, name):
    assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        name if name in STAR_JOBS else pytest.param(name, marks=pytest.mark.slow)
        for name in JOBS_WITH_DEFINITIONS
    ],
)
def test_job_matches_definition_without_broadcast_joins(
    spark, awkward_dir, no_broadcast, name
):
    assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if accepts_target(job)]
)
def test_job_is_idempotent_on_same_warehouse(spark, awkward_dir, tmp_path, name):
    first_run, second_run = (
        collect_multiset(
            JOBS[name](spark, awkward_dir, target=str(tmp_path)).drop("action")
        )
        for _ in range(2)
    )
    assert first_run == second_run


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_sources(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_DEFINITIONS:
        assert_matches_definition(result_df, name, empty_dir)
    else:
        assert result_df.count() == (4 if name == "approx_key_overlap" else 0)
