"""Visits, friends, baselines and the regular production run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.plans import jobs, production
from dinerank.plans.inputs import ReviewInputs
from tests.oracle import compare


def test_baseline_errors_match_sql(spark, sf01):
    splits = ReviewInputs(spark, sf01).splits
    train, test = op.split_part(splits, "train"), op.split_part(splits, "test")
    pairs = op.add_mean_ratings(test.select("user", "item").distinct(), train)
    errors = op.compare_errors(test, pairs, ["overall", "user_mean", "item_mean"]).toDF(
        "overall_rmse", "user_rmse", "item_rmse", "n_scored")
    problem = compare(errors, sf01, production.BASELINE_ERRORS_SQL)
    assert problem is None, problem
    nothing = op.compare_errors(test.limit(0), pairs, ["overall"]).first()
    assert tuple(nothing) == (None, 0)


def test_production_run_offers_open_places_never_rated(spark, sf001):
    rows = production.refresh_and_recommend(spark, sf001)
    assert rows.count() > 0
    assert rows.groupBy("user_id").agg(F.max("position").alias("last"), F.count("*").alias("n")).where(
        "last != n OR n > 10").isEmpty()
    reviews = production.jobs.review_feed_merge(spark, sf001)
    assert rows.join(reviews.where("stars IS NOT NULL"), ["user_id", "business_id"], "left_semi").isEmpty()
    catalogue = production.jobs.catalogue_refresh(spark, sf001)
    assert rows.join(catalogue.where("is_open = 1"), "business_id", "left_anti").isEmpty()


@pytest.mark.parametrize("job", [jobs.resume_grid_search, jobs.evaluate_best])
def test_grid_jobs_compare_repeated_reviews_once(spark, sf001, monkeypatch, job):
    """The many passes over the ratings read the stored reviews without repeats, not the raw ones."""
    class Reached(Exception):
        pass

    def grid(spark, train, validation):
        assert all("enriched_reviews" in file for file in train.inputFiles() + validation.inputFiles())
        raise Reached

    monkeypatch.setattr(jobs, "stored_grid", grid)
    with pytest.raises(Reached):
        job(spark, sf001)
