"""Tests that every job with a reference SQL statement returns exactly that statement's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows, job, query_duckdb, settings
from tillhouse.jobs import JOBS
from tillhouse.statements import build_sql_statement


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def outcomes(request, spark):
    """Run the selected jobs on one input folder and yield the folder and futures by job name.

    Jobs run concurrently because small jobs leave cores idle. Automatic broadcast joins are
    disabled for the edge-case inputs to exercise the plans used for large tables.
    """
    folder = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    broadcast_threshold = "-1" if request.param == "awkward" else "10MB"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        pool = ThreadPoolExecutor(6)
        yield folder, {
            n: pool.submit(lambda n=n: job(n)(spark, folder).toArrow())
            for n in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if build_sql_statement(JOBS[name])]
)
def test_job_matches_reference_sql(outcomes, name):
    folder, futures = outcomes
    assert_rows(
        futures[name].result(), query_duckdb(folder, build_sql_statement(JOBS[name]))
    )
