"""Verify that results are unchanged when shuffle files and cached blocks are lost mid-job, as on executor failure."""

import pytest

from eventmart.jobs import business, evaluation, storage
from tests.support import assert_matches_sql
from tests.test_jobs_against_sql import SQL_BY_JOB


@pytest.mark.parametrize(
    "job",
    [evaluation.leaderboard, storage.upsert_store, business.refresh_business_mart],
)
def test_job_recomputes_lost_shuffle_files_and_cached_blocks(
    spark, odd_dir, losing_work, job
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])
