"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from matchmill import catalog
from matchmill.statements import list_sql_jobs
from tests.support import assert_matches_sql, sample_dir

BATCH_JOBS = [name for name in list_sql_jobs() if not name.endswith("_stream")]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_matches_sql_on_edge_case_data(spark, odd_dir, job):
    assert_matches_sql(catalog.discover_jobs()[job](spark, odd_dir), job, odd_dir)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_on_sample_data(spark, job):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(catalog.discover_jobs()[job](spark, data_dir), job, data_dir)
