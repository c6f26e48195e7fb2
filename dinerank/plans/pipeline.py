"""End-to-end jobs: the recommender, its local training variant and an out-of-time check.

Each job reports its intermediate figures (counts, split sizes, trial
scores, test error) through logging and in a ``report`` table written next
to its result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.functions import in_holdout, in_region
from dinerank.plans.inputs import ReviewInputs
from dinerank.plans.jobs import fitted_factors, stored_grid
from dinerank.plans.writes import run_folder, write_table
from dinerank.functions.ids import duckdb_java_hash
from dinerank.operators.sql_parts import ENRICHED, HISTORY_RATINGS, IS_HOLDOUT, IS_REGIONAL, RETURNING_USERS
from dinerank.schemas import struct

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) of the out-of-time evaluation's columns fixed by the data:
# evaluation rows, and those whose user and item occur in the history ratings.
OUT_OF_TIME_COUNTS_SQL = f"""
WITH evaluation AS (
  SELECT {duckdb_java_hash('user_id')} AS "user", {duckdb_java_hash('business_id')} AS item
  FROM ({ENRICHED}) e
  WHERE user_id IS NOT NULL AND review_id IS NOT NULL AND stars IS NOT NULL
    AND {IS_REGIONAL} AND {IS_HOLDOUT}
    AND user_id IN (SELECT user_id FROM ({RETURNING_USERS}) u))
SELECT count(*) FILTER (WHERE "user" IN (SELECT "user" FROM ({HISTORY_RATINGS}) h)
                          AND item IN (SELECT item FROM ({HISTORY_RATINGS}) h)) AS n_scored,
       count(*) AS n_rows
FROM evaluation
"""

REPORT_SCHEMA = struct("step string, metric string, value double")

RESULT_COLUMNS = ["user_id", "position", "business_id", "name", "prediction", "actual"]


class Report:
    """Named figures of one run, logged as they are produced."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, str, float | None]] = []

    def add(self, step: str, **values) -> None:
        for metric, value in values.items():
            v = None if value is None else float(value)
            self.rows.append((step, metric, v))
            log.info("%s: %s = %s", step, metric, value)

    def add_row(self, step: str, row) -> None:
        self.add(step, **row.asDict())

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        return write_table(spark.createDataFrame(self.rows, REPORT_SCHEMA).coalesce(1), path)


def _grid_with_report(report: Report, train: DataFrame, validation: DataFrame):
    trials, best = stored_grid(train.sparkSession, train, validation)
    for r in trials.orderBy("trial").collect():
        report.add(f"trial {r['trial']}", rank=r["rank"], reg_param=r["reg_param"], max_iter=r["max_iter"],
                   validation_rmse=r["rmse"], n_scored=r["n_scored"])
    report.add("winner", trial=best.trial, rank=best.rank, reg_param=best.reg_param, max_iter=best.max_iter,
               validation_rmse=best.rmse)
    return trials, best


def recommend_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unvisited regional restaurants per returning user, beside the stars given later.

    Restaurants and their reviews; hashed ratings of every year split by
    review hash; the eight-trial grid picks the model with the lowest
    validation RMSE (not refitted) and reports its test RMSE; returning
    regional users get the top unseen regional restaurants by that model,
    named through the item dictionary and backtested against their
    regional holdout ratings. The recommendation table is written and
    returned.
    """
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    report = Report()
    folder = run_folder(spark, "recommend_returning_users")

    report.add_row("ratings", op.rating_summary(inputs.ratings).first())
    splits = inputs.splits
    report.add_row("splits", op.split_sizes(splits).first())
    train = op.split_part(splits, "train")
    validation = op.split_part(splits, "validation")
    test = op.split_part(splits, "test")

    _, best = _grid_with_report(report, train, validation)
    report.add_row("test", op.evaluate_best(best, test).first())
    report.add_row("catalogue", op.catalog_summary(inputs.businesses).first())

    cohort = inputs.cohort
    seen = op.user_history(inputs.history_ratings, cohort)
    recs = op.recommend(cohort, inputs.regional_items, seen, best.user_factors, best.item_factors,
                        n=10, rank=best.rank)
    named = op.attach_item_names(recs, op.item_dictionary(inputs.restaurants))
    result = op.backtest(named, op.holdout_actuals(inputs.lean)).select(*RESULT_COLUMNS)
    written = write_table(result, f"{folder}/recommendations")
    report.write(spark, f"{folder}/report")
    return written


def local_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local variant of the training half.

    Restaurant reviews rated with their own stars, split on the raw review
    hash at 6 and 9, the eight-trial grid and the winner's test RMSE. The
    business columns of a wide join depend only on business_id, so the
    narrow enrichment yields the same rating rows. These cuts leave validation
    almost always empty. When none of its rows can be scored all trials tie:
    they are reported without an error, a warning is logged and the first one
    wins. An empty train split is an error. The figures are written as a report.
    """
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    report = Report()
    ratings = op.to_ratings(inputs.lean, modulus=None)
    report.add_row("ratings", op.rating_summary(ratings).first())
    splits = op.split_ratings(ratings, cuts=(6, 9))
    report.add_row("splits", op.split_sizes(splits).first())
    train = op.split_part(splits, "train")
    validation = op.split_part(splits, "validation")
    test = op.split_part(splits, "test")
    if train.isEmpty():
        raise ValueError("the local run needs training rows, but the train split is empty")
    if op.has_scorable(train, validation):
        _, best = _grid_with_report(report, train, validation)
    else:
        log.warning("no validation row has a user and an item seen in training: the first trial wins")
        settings = op.grid()
        for trial, rank, reg_param, max_iter in settings:
            report.add(f"trial {trial}", rank=rank, reg_param=reg_param, max_iter=max_iter, validation_rmse=None, n_scored=0)
        trial, rank, reg_param, max_iter = settings[0]
        factors = fitted_factors(spark, train.select("user", "item", "rating"), rank, reg_param, max_iter)
        best = op.Trial(trial, rank, reg_param, max_iter, None, 0, *factors)
    result = op.evaluate_best(best, test).select("rank", "reg_param", "max_iter", "test_rmse", "n_scored")
    report.add_row("test", result.first())
    report.write(spark, f"{run_folder(spark, 'local_training_run')}/report")
    return result


def out_of_time_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits on history ratings only and scores returning users' regional holdout ratings.

    One row: pair-count-weighted ``rmse`` over evaluation rows with both
    factors, ``n_scored`` and ``n_rows``.
    """
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    user_factors, item_factors = fitted_factors(spark, inputs.history_ratings.select("user", "item", "rating"))
    cohort = inputs.cohort
    holdout = inputs.lean.where(in_region("state") & in_holdout("date")).join(cohort, "user_id", "left_semi")
    evaluation = op.to_ratings(holdout).select("user", "item", "rating")
    err = op.rmse(evaluation, op.score_pairs(evaluation, user_factors, item_factors, 8))
    return err.select(
        "rmse", "n_scored", (F.col("n_scored") + F.col("n_unscored")).cast("bigint").alias("n_rows")
    )


def out_of_time_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often recommendations from a history-only model were later rated.

    ALS (rank 8, reg_param 0.1, 10 iterations) is fitted on history-period
    ratings only; every returning user gets the ten best regional
    restaurants not rated in history; those recommendations are compared
    with the users' regional holdout ratings. One row: users, recommendations,
    hits, hit rate, mean later rating of hits and prediction error on hits.
    """
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    user_factors, item_factors = fitted_factors(spark, inputs.history_ratings.select("user", "item", "rating"))
    cohort = inputs.cohort
    seen = op.user_history(inputs.history_ratings, cohort)
    recs = op.recommend(cohort, inputs.regional_items, seen, user_factors, item_factors, n=10, rank=8)
    return op.backtest_summary(op.backtest(recs, op.holdout_actuals(inputs.lean)))
