"""Hashed ratings, reproducible splits and the id keys behind them.

Users, restaurants and reviews are keyed by the signed 32-bit Java string
hash of their ids; ids sharing a hash merge, exactly as the model sees them.
Split membership depends only on the review id's hash, never on row order
or a random draw, so every rerun and every partitioning gives the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.functions import java_string_hash, signed_bucket
from dinerank.functions.ids import duckdb_java_hash
from dinerank.operators.sql_parts import (
    COHORT,
    ENRICHED,
    HISTORY_RATINGS,
    RATINGS,
    SPLIT_RATINGS,
    USER_HISTORY,
)

RATING_COLUMNS = ["bucket", "user", "item", "rating"]

# Reference SQL (DuckDB, views named after the tables).
ENCODE_IDS_SQL = f"""
SELECT DISTINCT 'user' AS kind, user_id AS id, {duckdb_java_hash('user_id')} AS hash
FROM reviews WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'business' AS kind, business_id AS id, {duckdb_java_hash('business_id')} AS hash
FROM reviews WHERE business_id IS NOT NULL
"""
ASSIGN_BUCKETS_SQL = f"""
SELECT review_id, hash, CAST(hash % 10 AS INT) AS bucket
FROM (SELECT DISTINCT review_id, {duckdb_java_hash('review_id')} AS hash
      FROM reviews WHERE review_id IS NOT NULL) r
"""
TO_RATINGS_SQL = RATINGS
SPLIT_RATINGS_SQL = SPLIT_RATINGS
RAW_HASH_SPLIT_SQL = f"""
SELECT bucket, "user", item, rating,
       CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 9 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT {duckdb_java_hash('review_id')} AS bucket, {duckdb_java_hash('user_id')} AS "user",
             {duckdb_java_hash('business_id')} AS item, CAST(stars AS DOUBLE) AS rating
      FROM ({ENRICHED}) e
      WHERE user_id IS NOT NULL AND review_id IS NOT NULL AND stars IS NOT NULL) r
"""
HISTORY_RATINGS_SQL = HISTORY_RATINGS
USER_HISTORY_SQL = USER_HISTORY


def encode_ids(df: DataFrame, columns: Sequence[str], suffix: str = "_hash") -> DataFrame:
    """Adds ``<column><suffix>``, the signed 32-bit Java hash, for each id column."""
    return df.withColumns({f"{c}{suffix}": java_string_hash(c) for c in columns})


def id_hashes(reviews: DataFrame) -> DataFrame:
    """``(kind, id, hash)`` for every distinct user and business id string of reviews.

    Case matters and colliding strings stay separate rows. The distinct runs
    before hashing, with map-side partial deduplication.
    """
    users = reviews.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    businesses = reviews.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"))
    ids = users.unionByName(businesses).where(F.col("id").isNotNull()).distinct()
    return ids.withColumn("hash", java_string_hash("id"))


def assign_buckets(df: DataFrame, key: str = "review_id", modulus: int | None = 10) -> DataFrame:
    """Adds ``hash`` of ``key`` and ``bucket``, its remainder keeping the sign.

    ``modulus=None`` makes the bucket the raw hash.
    """
    return df.withColumn("hash", java_string_hash(key)).withColumn("bucket", signed_bucket("hash", modulus))


def review_buckets(reviews: DataFrame, modulus: int | None = 10) -> DataFrame:
    """``(review_id, hash, bucket)`` once per distinct non-null review id."""
    ids = reviews.select("review_id").where(F.col("review_id").isNotNull()).distinct()
    return assign_buckets(ids, "review_id", modulus).select("review_id", "hash", "bucket")


def to_ratings(enriched: DataFrame, rating_col: str = "stars", modulus: int | None = 10) -> DataFrame:
    """``(bucket, user, item, rating)`` from enriched reviews.

    Rows with a null user id, review id or rating drop; nothing else is
    deduplicated, so a pair rated twice gives two rows. ``rating_col`` picks
    the rated column (``business_stars`` rates with the business's score
    after a wide enrichment).
    """
    rows = enriched.where(
        F.col("user_id").isNotNull() & F.col("review_id").isNotNull() & F.col(rating_col).isNotNull()
    )
    return rows.select(
        signed_bucket(java_string_hash("review_id"), modulus).alias("bucket"),
        java_string_hash("user_id").alias("user"),
        java_string_hash("business_id").alias("item"),
        F.col(rating_col).cast("double").alias("rating"),
    )


def split_ratings(ratings: DataFrame, cuts: tuple[int, int] = (6, 8)) -> DataFrame:
    """Adds ``split``: train below ``cuts[0]``, validation below ``cuts[1]``, else test.

    With modulus 10 all negative buckets go to train, so the default cuts
    give roughly 80/10/10. With raw hashes and cuts (6, 9) validation is
    almost always empty.
    """
    lo, hi = cuts
    b = F.col("bucket")
    split = F.when(b < lo, "train").when(b < hi, "validation").otherwise("test")
    return ratings.withColumn("split", split)


def split_part(splits: DataFrame, name: str) -> DataFrame:
    """The ``(user, item, rating)`` rows of one split."""
    return splits.where(F.col("split") == name).select("user", "item", "rating")


def hash_users(users: DataFrame) -> DataFrame:
    """``(user_id, user)`` for a table of user id strings."""
    return users.select("user_id", java_string_hash("user_id").alias("user"))


def user_history(history_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct hashed ``(user, item)`` pairs rated by ``users`` in the history ratings.

    ``users`` holds user id strings; they match by hash, so a user sharing a
    hash with another also carries that user's pairs. Pairs are reduced
    map-side before the shuffle, so a very active user costs one row per
    restaurant, not per review.
    """
    cohort = hash_users(users).select("user").distinct()
    pairs = history_ratings.select("user", "item").distinct()
    return pairs.join(cohort, "user", "left_semi")


def cohort_hashes_sql() -> str:
    """Reference SQL of the hashed cohort ``(user_id, user)``."""
    return COHORT
