"""Check that every job with an exact result matches its SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from strongroom.plans.definitions import list_sql_jobs
from strongroom.plans.registry import JOBS
from tests.compare import assert_matches_definition

# These jobs are covered by test_estimates, test_predictions and test_generator.
INEXACT_JOBS = {
    "approx_hot_keys",
    "approx_processing_percentiles",
    "approx_unique_customers_rollup",
    "late_delivery_model",
    "repeat_purchase_model",
    "generate_cohort_orders",
}


def _run_checks_concurrently(request, session, data_dir):
    """Check the selected jobs concurrently, since a single job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]

    def check_job(job):
        assert_matches_definition(JOBS[job](session, data_dir), job, data_dir)

    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(check_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def realistic_checks(request, spark, shop):
    yield from _run_checks_concurrently(request, spark, shop)


@pytest.fixture(scope="module")
def messy_checks(request, strained, messy):
    yield from _run_checks_concurrently(request, strained, messy)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_realistic_data(realistic_checks, job):
    realistic_checks[job].result()


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_messy_data_with_hot_keys_and_no_broadcasts(messy_checks, job):
    messy_checks[job].result()
