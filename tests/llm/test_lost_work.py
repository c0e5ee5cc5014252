"""Test that multi-stage operators return the same result under executor loss and clean up their scratch tables."""

from pathlib import Path

import pytest

from eventmart.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.repeated_passages, jobs.nearest_vectors]
)
def test_recovers_from_executor_loss(spark, sample_dir, request, job):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(shared_dir.glob("*/table-*"))
    expected = sorted(job(spark, sample_dir).collect())
    request.getfixturevalue("losing_work")
    assert sorted(job(spark, sample_dir).collect()) == expected
    assert set(shared_dir.glob("*/table-*")) == tables_before
