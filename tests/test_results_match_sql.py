"""Check that every job with a reference SQL query matches it on dirty, skewed tables with many partitions."""

import pytest

from replycast.jobs import get_all_jobs
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_matches_sql(spark, awkward, many_partitions, name):
    job = JOBS_WITH_REFERENCE_SQL[name]
    assert_matches_sql(job, job(spark, awkward), awkward)
