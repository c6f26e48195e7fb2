"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables under ``tables_dir`` (``<name>.parquet``),
composes the operators and returns the result lazily wherever it can. Jobs
that fit models or write tables run those steps eagerly and return a
DataFrame over what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.operators.model import DEFAULT_SEED, blocks_for
from dinerank.operators.sql_parts import SPLIT_RATINGS
from dinerank.operators.tuning import Trial
from dinerank.plans.inputs import ReviewInputs
from dinerank.plans.writes import cached, run_folder, write_table
from dinerank.session import job_folder
from dinerank.sources import deliveries
from dinerank.sources.tables import (
    load_business_lines,
    load_review_feed,
    read_checkins as scan_checkins,
    read_tips as scan_tips,
    read_users as scan_users,
)

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) of the columns of the grid jobs fixed by the data: validation and
# test rows whose user and item both occur in train (only those rows can be scored).
_SCORABLE = """
SELECT count(*) AS n_scored FROM ({splits}) s
WHERE split = '{part}'
  AND "user" IN (SELECT "user" FROM ({splits}) t WHERE split = 'train')
  AND item IN (SELECT item FROM ({splits}) t WHERE split = 'train')
"""
GRID_SCORED_ROWS_SQL = _SCORABLE.format(splits=SPLIT_RATINGS, part="validation")
TEST_SCORED_ROWS_SQL = _SCORABLE.format(splits=SPLIT_RATINGS, part="test")

# Grid trials fitted at once as concurrent Spark jobs; the session setting
# below overrides it (fewer on a busy shared cluster, more on an idle one).
PARALLEL_TRIALS = 4
PARALLEL_TRIALS_KEY = "spark.dinerank.grid.parallelism"


# ----------------------------------------------------------------- sources


def read_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business records of the valid lines of the business delivery."""
    return deliveries.read_businesses(load_business_lines(spark, tables_dir))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews of the valid lines of the review feed, with delivery number and arrival."""
    return deliveries.read_reviews(load_review_feed(spark, tables_dir))


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer profiles under the declared user schema."""
    return scan_users(spark, tables_dir)


def read_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips under the declared tip schema."""
    return scan_tips(spark, tables_dir)


def read_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins under the declared check-in schema."""
    return scan_checkins(spark, tables_dir)


def audit_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode check of the business delivery, one row per line.

    The record count is checked against the line count before returning.
    """
    lines = load_business_lines(spark, tables_dir)
    audit = deliveries.audit_businesses(lines)
    counts = audit.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_corrupt")).alias("corrupt"),
    ).first()
    n_lines = lines.count()
    log.info("business delivery: %d lines, %d records, %d corrupt", n_lines, counts["records"], counts["corrupt"])
    if counts["records"] != n_lines:
        raise RuntimeError(f"decoded {counts['records']} records from {n_lines} lines")
    return audit


def review_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject reason and re-delivery flag for every review feed line.

    The checked feed is written once; rejected lines go to a quarantine
    table with their raw text.
    """
    folder = run_folder(spark, "review_feed_validation")
    checked = write_table(deliveries.review_feed_validation(load_review_feed(spark, tables_dir)),
                          f"{folder}/checked")
    write_table(checked.where(F.col("reason").isNotNull()).select("feed_seq", "arrived_at", "reason", "line"),
                f"{folder}/quarantine")
    return checked.select("feed_seq", "arrived_at", "review_id", "reason", "is_redelivery")


# ------------------------------------------------------- catalogue & reviews


def filter_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that are restaurants."""
    return ReviewInputs(spark, tables_dir).restaurants


def filter_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants whose state is exactly NJ, NY or CT."""
    return ReviewInputs(spark, tables_dir).regional_restaurants


def catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant rows overall and in the region."""
    return op.catalog_summary(ReviewInputs(spark, tables_dir).businesses)


def group_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business names grouped by first character, repeats kept."""
    return op.group_by_initial(ReviewInputs(spark, tables_dir).businesses, "name")


def item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One business id and name per hashed restaurant id."""
    return op.item_dictionary(ReviewInputs(spark, tables_dir).restaurants)


def history_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of the history period."""
    return op.history_reviews(ReviewInputs(spark, tables_dir).reviews)


def holdout_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of the holdout period."""
    return op.holdout_reviews(ReviewInputs(spark, tables_dir).reviews)


def distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with exact repeats removed."""
    return op.distinct_reviews(ReviewInputs(spark, tables_dir).reviews)


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant reviews with name and state, exact repeats once."""
    return ReviewInputs(spark, tables_dir).enriched


def enrich_reviews_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant reviews with every business column, exact repeats once."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.enrich_reviews_wide(inputs.reviews, inputs.businesses)


def returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with regional restaurant reviews in both periods."""
    return op.returning_users(ReviewInputs(spark, tables_dir).lean)


def user_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional holdout reviews of returning users, ids matched without case."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.user_reviews(inputs.lean, inputs.cohort)


def holdout_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stars each hashed user later gave each regional restaurant."""
    return op.holdout_actuals(ReviewInputs(spark, tables_dir).lean)


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct id strings sharing a 32-bit hash."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.hash_collisions(op.collision_candidates(inputs.reviews, inputs.businesses))


# ------------------------------------------------------------------ ratings


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user and business id string of reviews with its hash."""
    return op.id_hashes(ReviewInputs(spark, tables_dir).reviews)


def assign_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct review id with its hash and signed bucket."""
    return op.review_buckets(ReviewInputs(spark, tables_dir).reviews)


def to_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed ratings of all enriched restaurant reviews."""
    return ReviewInputs(spark, tables_dir).ratings


def history_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed ratings of enriched history-period reviews."""
    return ReviewInputs(spark, tables_dir).history_ratings


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings labelled train, validation or test by review-hash bucket."""
    return ReviewInputs(spark, tables_dir).splits


def raw_hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings labelled on the raw review hash with cuts 6 and 9."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.split_ratings(op.to_ratings(inputs.lean, modulus=None), cuts=(6, 9))


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count with distinct hashed users and items."""
    return op.rating_summary(ReviewInputs(spark, tables_dir).ratings)


def approx_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rating count with sketched distinct user and item counts."""
    return op.approx_rating_summary(ReviewInputs(spark, tables_dir).ratings)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test sizes in one row."""
    return op.split_sizes(ReviewInputs(spark, tables_dir).splits)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed pairs rated by returning users in the history period."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.user_history(inputs.history_ratings, inputs.cohort)


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returning user with every regional restaurant, by hashed ids."""
    inputs = ReviewInputs(spark, tables_dir)
    return op.candidate_pairs(inputs.cohort, inputs.regional_items)


def exclude_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs minus the restaurants each user rated in the history period."""
    inputs = ReviewInputs(spark, tables_dir)
    cohort = inputs.cohort
    seen = op.user_history(inputs.history_ratings, cohort)
    return op.unseen_candidates(cohort, inputs.regional_items, seen)


# -------------------------------------------------------------------- model


def _train_validation_test(inputs: ReviewInputs):
    splits = inputs.splits
    return op.split_part(splits, "train"), op.split_part(splits, "validation"), op.split_part(splits, "test")


def fitted_factors(spark: SparkSession, train: DataFrame, rank: int = 8, reg_param: float = 0.1,
                   max_iter: int = 10, confidence: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Factor tables of one ALS fit on ``train``, stored and shared by every job over the same rows."""
    blocks = blocks_for(train)
    store = job_folder(spark, "fits", op.ratings_fingerprint(train), f"rank={rank}", f"reg_param={reg_param}",
                       f"max_iter={max_iter}", f"seed={DEFAULT_SEED}", f"blocks={blocks}", f"confidence={confidence}")
    return op.stored_fit(train, store, rank, reg_param, max_iter, num_blocks=blocks, confidence=confidence)


def fit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of ALS (rank 8, reg_param 0.1, 10 iterations) on the train split."""
    train, _, _ = _train_validation_test(ReviewInputs(spark, tables_dir, durable=True))
    return op.factors_long(*fitted_factors(spark, train))


def trial_store(spark: SparkSession, train: DataFrame, validation: DataFrame, blocks: int) -> str:
    """Durable folder for the grid trials of these train and validation rows.

    Keyed by the rows' content fingerprint, the grid, the seed and the ALS
    block count: fits are deterministic for those, so every job over the same
    splits reuses the stored trials and factors instead of refitting them.
    """
    return job_folder(spark, "grid_trials", op.ratings_fingerprint(train, validation), repr(op.grid()),
                      f"seed={DEFAULT_SEED}", f"blocks={blocks}")


def stored_grid(spark: SparkSession, train: DataFrame, validation: DataFrame) -> tuple[DataFrame, Trial]:
    """The eight-trial grid over the splits, fitted once and then read from its store."""
    blocks = blocks_for(train)
    parallelism = int(spark.conf.get(PARALLEL_TRIALS_KEY, str(PARALLEL_TRIALS)))
    trials, best = op.resume_grid_search(train, validation, trial_store(spark, train, validation, blocks),
                                         num_blocks=blocks, parallelism=parallelism)
    return trials, best


def _grid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Trial, DataFrame]:
    train, validation, test = _train_validation_test(ReviewInputs(spark, tables_dir, durable=True))
    trials, best = stored_grid(spark, train, validation)
    return trials, best, test


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight ALS settings scored by validation RMSE."""
    trials, _, _ = _grid(spark, tables_dir)
    return trials


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning trial of the grid search."""
    trials, _, _ = _grid(spark, tables_dir)
    return op.best_trial(trials)


def evaluate_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning trial's settings and test RMSE."""
    _, best, test = _grid(spark, tables_dir)
    return op.evaluate_best(best, test)


def resume_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search whose finished trials are stored and never refitted on restart."""
    train, validation, _ = _train_validation_test(ReviewInputs(spark, tables_dir, durable=True))
    trials, _ = stored_grid(spark, train, validation)
    return trials


# --------------------------------------------------------------- deliveries


def catalogue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue upserted with the latest valid record of each delivered business.

    Invalid lines are quarantined with line number and raw text; the
    refreshed catalogue is written and returned.
    """
    inputs = ReviewInputs(spark, tables_dir)
    lines = load_business_lines(spark, tables_dir)
    with cached(deliveries.decode_business_lines(lines)) as decoded:
        folder = run_folder(spark, "catalogue_refresh")
        write_table(op.invalid_business_lines(lines, decoded), f"{folder}/quarantine")
        refreshed = write_table(op.refresh_catalogue(inputs.businesses, decoded), f"{folder}/catalogue")
    return refreshed


def review_feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review snapshot merged with the latest valid feed delivery of each review.

    Invalid lines are quarantined with feed_seq and reason; the merged table
    is written and returned.
    """
    inputs = ReviewInputs(spark, tables_dir)
    with cached(deliveries.decode_review_feed(load_review_feed(spark, tables_dir))) as decoded:
        folder = run_folder(spark, "review_feed_merge")
        write_table(decoded.where(F.col("reason").isNotNull()).select("feed_seq", "arrived_at", "reason", "line"),
                    f"{folder}/quarantine")
        merged = write_table(op.merge_review_feed(inputs.reviews, decoded), f"{folder}/reviews")
    return merged
