"""Test each job against its reference SQL on sample, edge-case and empty market data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.queries.catalog import JOBS
from tests.comparing import REFERENCE_SQL, assert_same_rows, run_sql

SPARK_FIXTURE_BY_MARKET = {
    "sample_market": "spark",
    "unruly_market": "strained_spark",
    "empty_market": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected jobs, run concurrently because small inputs leave most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]

    def run_job(session, name, data_dir):
        return JOBS[name](session, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["market"], case["name"]): pool.submit(
            run_job,
            request.getfixturevalue(SPARK_FIXTURE_BY_MARKET[case["market"]]),
            case["name"],
            request.getfixturevalue(case["market"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("market", SPARK_FIXTURE_BY_MARKET)
def test_job_matches_reference_sql(request, results, market, name):
    actual = results[market, name].result()
    assert_same_rows(
        actual, run_sql(REFERENCE_SQL[name], request.getfixturevalue(market))
    )
    assert actual.num_rows or market == "empty_market"


@pytest.mark.parametrize("name", [name for name in JOBS if name not in REFERENCE_SQL])
@pytest.mark.parametrize("market", ["empty_market"])
def test_approximate_jobs_return_no_rows_for_empty_input(results, market, name):
    assert results[market, name].result().num_rows == 0
