"""Tests that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from gradeflow.jobs import JOBS
from tests.compare import assert_same_rows, run_sql, get_job_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(get_job_sql(name), data_dir)
    assert expected
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_sql(get_job_sql(name), empty_dir)
    )
