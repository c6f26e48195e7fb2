"""Work folders: the session's checkpoint setting, keyed job folders, fresh run folders."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from dinerank.plans.writes import run_folder, write_table
from dinerank.session import CHECKPOINT_KEY, job_folder, work_root


def test_work_root_is_the_session_setting(spark):
    assert work_root(spark) == spark.conf.get(CHECKPOINT_KEY).rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_job_folders_are_keyed_and_run_folders_fresh(spark):
    a = job_folder(spark, "job", "input-1")
    assert a == job_folder(spark, "job", "input-1")
    assert a != job_folder(spark, "job", "input-2")
    assert a.startswith(work_root(spark))
    assert run_folder(spark, "job") != run_folder(spark, "job")


def test_written_tables_are_never_overwritten(spark):
    path = run_folder(spark, "write-test") + "/t"
    df = spark.range(3)
    assert write_table(df, path).count() == 3
    with pytest.raises(AnalysisException):
        write_table(df, path)
