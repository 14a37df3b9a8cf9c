"""Compare each job with an exact result to its reference SQL on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.sessions import LARGE_SCALE_CONF, NON_UTC_CONF
from tillwatch import plain_sql, settings
from tillwatch.cli import get_jobs

JOBS = {name: job for name, job in get_jobs().items() if plain_sql.has_statement(name)}
SCENARIOS = {
    "usual": ("data_dir", {}),
    "odd": ("odd_dir", NON_UTC_CONF),
    "odd_as_if_huge": ("odd_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return a comparison future per selected job. Small jobs mostly wait, so they run concurrently."""
    dir_fixture, conf = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(dir_fixture)
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_jobs = sorted({test.callspec.params["name"] for test in tests})

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, input_dir), name, input_dir)

    with settings.overridden(spark, conf), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
