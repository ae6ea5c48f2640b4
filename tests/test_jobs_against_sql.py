"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from modelyard.jobs.catalog import discover_jobs
from modelyard.plans import sizing
from tests.compare import assert_same_rows, run_sql, load_job_sql
from tests.settings import MANY_PARTITIONS, changed_settings

JOBS = {name: job for name, job in discover_jobs().items() if load_job_sql(name)}


def run_selected_jobs(request, spark, data_dir):
    """Run the selected tests' jobs concurrently for speed. Return one future per job so tests fail independently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, small_data):
    return run_selected_jobs(request, spark, small_data)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, MANY_PARTITIONS
    ):
        for threshold in ("BROADCAST_BYTES", "BYTES_PER_TASK"):
            patch.setattr(sizing, threshold, -1)
        return run_selected_jobs(request, spark, awkward_data)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(sample_results, small_data, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(load_job_sql(name), small_data)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data_with_large_table_plans(
    awkward_results, awkward_data, name
):
    assert_same_rows(
        awkward_results[name].result(), run_sql(load_job_sql(name), awkward_data)
    )
