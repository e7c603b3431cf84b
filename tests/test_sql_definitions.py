"""Test that every job with a SQL definition returns the same result as that SQL."""

import inspect

import pytest

from shelfcast.jobs import JOBS
from tests.support import FAST_POLICY, SQL, assert_matches_sql

JOBS_WITH_SQL = sorted(JOBS.keys() & SQL.keys())


def assert_job_matches_sql(spark, job_name, data_dir):
    job = JOBS[job_name]
    options = (
        {"policy": FAST_POLICY} if "policy" in inspect.signature(job).parameters else {}
    )
    assert_matches_sql(job(spark, data_dir, **options), data_dir, SQL[job_name])


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, small_shop, name):
    assert_job_matches_sql(spark, name, small_shop)
