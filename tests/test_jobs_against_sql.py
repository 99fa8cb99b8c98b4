"""Compare job output with the reference SQL in DuckDB on typical, edge-case and empty datasets."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from playmart.registry import JOBS, expected_sql
from tests.helpers import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if expected_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


class JobRuns(NamedTuple):
    dataset: str
    data_dir: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def run(request, spark):
    """Submit the selected jobs for one dataset. They are small enough to run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["run"] == request.param]

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    # Submit in reverse order because the ML jobs are listed last and take the longest.
    yield JobRuns(
        request.param,
        data_dir,
        {name: pool.submit(run_job, name) for name in job_names[::-1]},
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(run, name):
    actual = run.results[name].result()
    expected = run_sql(run.data_dir, expected_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert run.dataset == "empty" or expected.num_rows > 0
