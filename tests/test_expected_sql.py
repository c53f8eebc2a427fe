"""Every job with a DuckDB statement returns exactly that statement's rows."""

import pytest

from snapdiff import jobs, expected_sql
from tests.compare import compare

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", expected_sql.jobs_with_sql())
def test_job_matches_sql(spark, data_dir, job, folder):
    root = f"{data_dir}/{folder}"
    difference = compare(getattr(jobs, job)(spark, root), expected_sql.sql_for(job), root)
    assert difference is None, difference


def test_every_sql_file_names_a_job():
    for job in expected_sql.jobs_with_sql():
        assert callable(getattr(jobs, job, None)), job
