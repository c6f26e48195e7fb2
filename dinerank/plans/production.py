"""Jobs around the tuned model: the regular production run, its baselines and its backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.functions import in_region
from dinerank.operators.sql_parts import SPLIT_RATINGS
from dinerank.plans import jobs
from dinerank.plans.inputs import ReviewInputs
from dinerank.plans.pipeline import recommend_returning_users
from dinerank.plans.writes import run_folder, write_table
from dinerank.sources.deliveries import load_business_files, load_review_files
from dinerank.sources.tables import read_checkins, read_users

# Reference SQL (DuckDB) of the baselines' errors, which no fit changes.
BASELINE_ERRORS_SQL = f"""
WITH s AS ({SPLIT_RATINGS}), train AS (SELECT * FROM s WHERE split = 'train'),
users AS (SELECT "user", avg(rating) AS user_mean FROM train GROUP BY "user"),
items AS (SELECT item, avg(rating) AS item_mean FROM train GROUP BY item),
pairs AS (
  SELECT "user", item, count(*) AS k, sum((rating - (SELECT avg(rating) FROM train)) ** 2) AS overall,
         sum((rating - user_mean) ** 2) AS by_user, sum((rating - item_mean) ** 2) AS by_item
  FROM s JOIN users USING ("user") JOIN items USING (item) WHERE split = 'test' GROUP BY "user", item)
SELECT sqrt(sum(k * overall) / sum(k * k)) AS overall_rmse, sqrt(sum(k * by_user) / sum(k * k)) AS user_rmse,
       sqrt(sum(k * by_item) / sum(k * k)) AS item_rmse, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_scored
FROM pairs
"""


def checkin_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins of every restaurant."""
    return op.checkin_popularity(ReviewInputs(spark, tables_dir).restaurants, read_checkins(spark, tables_dir))


def recommend_from_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten open regional restaurants per user that friends have rated and the user has not."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.recommend_from_friends(read_users(spark, tables_dir), inputs.lean,
                                     inputs.regional_restaurants.where("is_open = 1"))


def similar_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten restaurants of the region whose raters overlap most with those of each one."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.similar_restaurants(inputs.reviews, inputs.regional_restaurants)


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circle of friends that each user belongs to."""
    return op.friend_communities(read_users(spark, tables_dir))


def recommend_new_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten open restaurants of the region that nobody has rated, for every returning user."""
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    inputs.businesses = jobs.catalogue_refresh(spark, tables_dir).drop("origin")
    ratings = inputs.lean.where("user_id IS NOT NULL AND stars IS NOT NULL")
    fresh = inputs.regional_restaurants.where("is_open = 1").join(ratings.select("business_id"), "business_id", "left_anti")
    return op.recommend_new_places(ratings.join(inputs.cohort, "user_id", "left_semi"), inputs.restaurants, fresh)


def nearby_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten restaurants nearest to each restaurant."""
    return op.nearby_places(ReviewInputs(spark, tables_dir).restaurants)


def rating_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant rating beside what was known about restaurant and user the day before."""
    return op.rating_as_of(ReviewInputs(spark, tables_dir, durable=True).lean)


def rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which a restaurant drew far more ratings than its usual share."""
    return op.rating_bursts(ReviewInputs(spark, tables_dir, durable=True).lean)


def active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people rated restaurants in the 30 days up to each day, from stored daily summaries."""
    summaries = write_table(op.daily_raters(ReviewInputs(spark, tables_dir).lean), f"{run_folder(spark, 'daily_raters')}/days")
    return op.active_raters(summaries)


def _updated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Ratings after the feed, the people who rated in it, their new vectors and the model's restaurant vectors."""
    fitted = ReviewInputs(spark, tables_dir, durable=True).ratings.select("user", "item", "rating")
    _, item_factors = jobs.fitted_factors(spark, fitted)
    merged = jobs.review_feed_merge(spark, tables_dir)
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    inputs.reviews = merged.drop("origin")
    # A feed review replaces every stored row of its id, so the id tells where a rating is from.
    fed = inputs.lean.join(merged.where("origin = 'feed'").select("review_id"), "review_id", "left_semi")
    fed = fed.where("user_id IS NOT NULL AND stars IS NOT NULL")
    ratings = inputs.ratings.select("user", "item", "rating")
    users = op.to_ratings(fed).join(item_factors.withColumnRenamed("id", "item"), "item", "left_semi").select("user").distinct()
    vectors = op.fold_in_users(ratings.join(users, "user", "left_semi"), item_factors)
    return ratings, fed.select("user_id").distinct(), vectors, item_factors


def updated_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new vector for everyone who rated in the feed, beside the restaurant vectors as fitted."""
    _, _, vectors, item_factors = _updated(spark, tables_dir)
    return op.factors_long(vectors, item_factors)


def recommend_between_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated restaurants of the region for everyone who rated in the feed, without a new fit."""
    ratings, users, vectors, item_factors = _updated(spark, tables_dir)
    vectors = write_table(vectors, f"{run_folder(spark, 'updated_users')}/vectors")
    offered = op.item_dictionary(ReviewInputs(spark, tables_dir).regional_restaurants)
    found = op.recommend(users, offered, ratings, vectors, item_factors)
    named = op.attach_item_names(found, offered).select("user_id", "position", "business_id", "name", "prediction")
    return write_table(named, f"{run_folder(spark, 'recommend_between_fits')}/recommendations")


def load_json_files(spark: SparkSession, business_path: str, review_path: str) -> DataFrame:
    """Loads business and review files in JSON-lines form into typed tables; returns the reviews."""
    folder = run_folder(spark, "load_json_files")
    write_table(load_business_files(spark, business_path), f"{folder}/businesses")
    return write_table(load_review_files(spark, review_path), f"{folder}/reviews")


def compare_with_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned model's test error beside those of the overall, user and restaurant means.

    All errors are over the test rows whose user and restaurant occur in
    training; means are of training ratings.
    """
    splits = ReviewInputs(spark, tables_dir, durable=True).splits
    train, test = op.split_part(splits, "train"), op.split_part(splits, "test")
    _, best = jobs.stored_grid(spark, train, op.split_part(splits, "validation"))
    model = op.score_pairs(test, best.user_factors, best.item_factors, best.rank)
    predictions = op.add_mean_ratings(model.withColumnRenamed("prediction", "model"), train)
    return op.compare_errors(test, predictions, ["model", "overall", "user_mean", "item_mean"]).toDF(
        "model_rmse", "overall_rmse", "user_rmse", "item_rmse", "n_scored")


def backtest_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the tuned model's recommendations were later rated, and how well they were liked.

    The model has seen most of these later ratings in training.
    """
    return op.backtest_summary(recommend_returning_users(spark, tables_dir)).withColumnRenamed("hit_rmse", "rmse")


def refresh_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes in both deliveries, refits on all ratings and recommends open regional restaurants.

    Everyone who has rated a restaurant of the region gets up to ten that they
    have never rated. The refreshed catalogue, the merged reviews, the rejected
    lines of both deliveries and the recommendations are written.
    """
    inputs = ReviewInputs(spark, tables_dir, durable=True)
    inputs.businesses = jobs.catalogue_refresh(spark, tables_dir).drop("origin")
    inputs.reviews = jobs.review_feed_merge(spark, tables_dir).drop("origin")
    ratings = inputs.ratings.select("user", "item", "rating")
    user_factors, item_factors = jobs.fitted_factors(spark, ratings)
    rated = F.col("review_id").isNotNull() & F.col("user_id").isNotNull() & F.col("stars").isNotNull()
    users = inputs.lean.where(rated & in_region("state")).select("user_id").distinct()
    offered = op.item_dictionary(inputs.regional_restaurants.where("is_open = 1"))
    found = op.recommend(users, offered, ratings, user_factors, item_factors)
    named = op.attach_item_names(found, offered).select("user_id", "position", "business_id", "name", "prediction")
    return write_table(named, f"{run_folder(spark, 'refresh_and_recommend')}/recommendations")
