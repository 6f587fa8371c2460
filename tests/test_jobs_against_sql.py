"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from framematch.jobs import Job, discover_jobs
from tests.support import assert_same_rows, run_sql, get_job_sql

# Names of the Spark session and data directory fixtures for each case.
CASES = {
    "sample": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd-tight": ("tight_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}
JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each job uses only one core on tiny tables."""

    def compare_with_sql(job: Job, spark, data_dir: str) -> int:
        expected = run_sql(get_job_sql(job), data_dir)
        assert_same_rows(job(spark, data_dir), expected)
        return expected.num_rows

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(
            compare_with_sql,
            item.callspec.params["job"],
            *map(request.getfixturevalue, fixtures),
        )
        for item in selected_tests
        for fixtures in [CASES[item.callspec.params["case"]]]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_reference_sql(job, case, comparisons, request):
    rows_compared = comparisons[request.node.name].result()
    assert rows_compared or not case.startswith(
        "odd"
    ), "the odd archive should exercise every job"
