"""Compare each job's output with the result of its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from epilake.jobs import discover_all_jobs, load_expected_sql
from tests.support import assert_matches_sql

JOBS = discover_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected comparison. Jobs run concurrently in one session, as each leaves most cores idle."""

    def compare(data_dir: str, name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), load_expected_sql(JOBS[name]), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["feeds"], case["name"]): pool.submit(
            compare, request.getfixturevalue(case["feeds"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("feeds", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_expected_sql(comparisons, feeds, name):
    comparisons[feeds, name].result()
