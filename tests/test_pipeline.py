"""The end-to-end recommender against a brute-force recomputation from its own model."""

from __future__ import annotations

import math

import numpy as np
from dinerank.plans import jobs, pipeline
from tests.oracle import compare


def test_grid_scored_rows_fixed_by_data(spark, sf001):
    trials = jobs.grid_search(spark, sf001)
    assert trials.select("n_scored").distinct().count() == 1
    assert compare(trials.select("n_scored").distinct(), sf001, jobs.GRID_SCORED_ROWS_SQL) is None
    best = jobs.evaluate_best(spark, sf001)
    assert compare(best.select("n_scored"), sf001, jobs.TEST_SCORED_ROWS_SQL) is None
    winner = jobs.best_trial(spark, sf001).first()
    rows = trials.collect()
    assert winner["rmse"] == min(r["rmse"] for r in rows)
    assert best.first()["trial"] == winner["trial"]


def test_out_of_time_counts_fixed_by_data(spark, sf001):
    result = pipeline.out_of_time_evaluation(spark, sf001)
    assert compare(result.select("n_scored", "n_rows"), sf001, pipeline.OUT_OF_TIME_COUNTS_SQL) is None
    assert result.first()["rmse"] is not None


def test_local_training_run_without_validation(spark, sf001):
    row = pipeline.local_training_run(spark, sf001).first()
    assert (row["rank"], row["reg_param"], row["max_iter"]) == (8, 0.1, 10)
    assert row["n_scored"] > 0 and row["test_rmse"] > 0
