"""The command-line job runner."""

from __future__ import annotations

import os

import pytest

from dinerank.__main__ import find_job, job_names
from dinerank.plans import jobs, pipeline
from dinerank.streaming import review_ingest


def test_find_job_resolves_every_module():
    assert find_job("returning_users") is jobs.returning_users
    assert find_job("recommend_returning_users") is pipeline.recommend_returning_users
    assert find_job("stream_review_ingest") is review_ingest.stream_review_ingest
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_output_can_be_written(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    find_job("catalog_summary")(spark, sf001).write.parquet(out)
    assert spark.read.parquet(out).count() == 1


def test_job_names_lists_runnable_jobs():
    names = job_names()
    for name in ("recommend_returning_users", "returning_users", "stream_review_ingest", "audit_businesses"):
        assert name in names
    assert "stored_grid" not in names and "trial_store" not in names
