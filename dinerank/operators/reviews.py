"""Review operators: periods, deduplication, enrichment and the returning cohort.

Reviews are the largest table and are skewed: one business holds about a
tenth of all rows, a few users are very active and copies of one review may
be many. Plans here therefore deduplicate with map-side partial aggregation
(copies collapse before any shuffle, which then hashes whole rows), reduce
users to distinct ids before pairing them, and leave the skewed business_id
join to adaptive skew splitting, with nothing after it that needs
business_id partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.functions import (
    DEFAULT_HOLDOUT_YEARS,
    DEFAULT_STATES,
    in_history,
    in_holdout,
    in_region,
)
from dinerank.operators.catalog import filter_by_category
from dinerank.operators.sql_parts import (
    ENRICHED,
    IS_HISTORY,
    IS_HOLDOUT,
    IS_REGIONAL,
    IS_RESTAURANT,
    RETURNING_USERS,
)
from dinerank.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS

ENRICHED_COLUMNS = REVIEW_COLUMNS + ["name", "state"]

# Reference SQL (DuckDB, views named after the tables).
HISTORY_REVIEWS_SQL = f"SELECT * FROM reviews WHERE {IS_HISTORY}"
HOLDOUT_REVIEWS_SQL = f"SELECT * FROM reviews WHERE {IS_HOLDOUT}"
DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"
ENRICH_REVIEWS_SQL = ENRICHED
ENRICH_REVIEWS_WIDE_SQL = f"""
SELECT DISTINCT r.review_id, r.user_id, r.business_id, r.stars, r.date, r.text, r.useful,
       r.funny, r.cool, r.type, b.name, b.neighborhood, b.address, b.city, b.state,
       b.postal_code, b.latitude, b.longitude, b.stars AS business_stars, b.review_count,
       b.is_open, b.attributes, b.categories, b.hours, b.type AS business_type
FROM reviews r JOIN (SELECT DISTINCT * FROM businesses WHERE {IS_RESTAURANT}) b
  ON r.business_id = b.business_id
"""
RETURNING_USERS_SQL = RETURNING_USERS
USER_REVIEWS_SQL = f"""
SELECT e.user_id, e.business_id, e.stars, e.name
FROM ({ENRICHED}) e
WHERE {IS_REGIONAL} AND {IS_HOLDOUT} AND e.user_id IS NOT NULL
  AND lower(e.user_id) IN (SELECT lower(user_id) FROM ({RETURNING_USERS}) u)
"""


def history_reviews(reviews: DataFrame, holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> DataFrame:
    """Reviews dated outside the holdout years (four or more characters of date)."""
    return reviews.where(in_history("date", holdout_years))


def holdout_reviews(reviews: DataFrame, holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> DataFrame:
    """Reviews whose date starts with a holdout year, in any separator style."""
    return reviews.where(in_holdout("date", holdout_years))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Each row equal in every column once; rows sharing a review_id but
    differing anywhere (text, votes) all stay.

    Copies collapse map-side (partial aggregation) before the shuffle, which
    hashes whole rows, so even a group of copies holding a large share of
    the table never lands in one task.
    """
    return reviews.distinct()


def _restaurant_names(businesses: DataFrame) -> DataFrame:
    """``(business_id, name, state)`` of each restaurant once.

    A business_id never carries two different rows, so catalogue copies
    collapse on business_id alone.
    """
    return (
        filter_by_category(businesses.select("business_id", "name", "state", "categories"))
        .where(F.col("business_id").isNotNull())
        .select("business_id", "name", "state")
        .distinct()
    )


def enrich_reviews(reviews: DataFrame, businesses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Restaurant reviews with the restaurant's ``name`` and ``state``, exact repeats once.

    Inner equi-join on business_id: reviews of other, unknown or null
    businesses drop. Since each business_id has one
    restaurant row, removing repeats before the join gives the same rows as
    after it. Adaptive execution splits the partition of a dominant business.

    With ``columns`` the result keeps only those columns but the same rows:
    repeats are still judged on every column, with the review text
    represented by its SHA-256, so the text itself is not shuffled for it.
    """
    restaurants = _restaurant_names(businesses)
    if columns is None:
        # As in the wide join, the texts of a dominant business must not be compared in one task.
        return reviews.distinct().join(restaurants.hint("shuffle_hash"), "business_id").select(*ENRICHED_COLUMNS)
    key_cols = [c for c in REVIEW_COLUMNS if c != "text"]
    narrow = reviews.select(*key_cols, F.sha2("text", 256).alias("_text_digest"))
    return narrow.join(restaurants, "business_id").distinct().select(*columns)


def enrich_reviews_wide(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Restaurant reviews with every business column, exact repeats once.

    The business's ``stars`` and ``type`` become ``business_stars`` and
    ``business_type`` so that ``stars`` and ``type`` stay the review's.
    """
    rest = filter_by_category(businesses).where(F.col("business_id").isNotNull()).distinct()
    rest = rest.select(
        *[
            F.col(c).alias({"stars": "business_stars", "type": "business_type"}.get(c, c))
            for c in BUSINESS_COLUMNS
        ]
    )
    wide_columns = REVIEW_COLUMNS + [
        {"stars": "business_stars", "type": "business_type"}.get(c, c) for c in BUSINESS_COLUMNS if c != "business_id"
    ]
    # Repeats go first and reviews then stream past a table of the restaurants. Dealt out by
    # business and compared or sorted there, all texts of a dominant business would be in one task's memory.
    return reviews.distinct().join(rest.hint("shuffle_hash"), "business_id").select(*wide_columns)


def _regional_users(enriched: DataFrame, period, states: Sequence[str]) -> DataFrame:
    return (
        enriched.where(in_region("state", states) & period & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def returning_users(enriched: DataFrame, states: Sequence[str] = DEFAULT_STATES,
                    holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> DataFrame:
    """Distinct user ids with a regional restaurant review in both periods.

    The two reviews may be in different regional states. Each side is reduced
    to distinct users first (partial aggregation collapses even the most
    active user map-side), then a semi join intersects them: no user's
    reviews are ever paired with each other.
    """
    history = _regional_users(enriched, in_history("date", holdout_years), states)
    holdout = _regional_users(enriched, in_holdout("date", holdout_years), states)
    return history.join(holdout, "user_id", "left_semi")


def regional_holdout(enriched: DataFrame, states: Sequence[str] = DEFAULT_STATES,
                     holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> DataFrame:
    """Enriched holdout reviews of regional restaurants."""
    return enriched.where(in_region("state", states) & in_holdout("date", holdout_years))


def user_reviews(enriched: DataFrame, users: DataFrame, states: Sequence[str] = DEFAULT_STATES,
                 holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> DataFrame:
    """``(user_id, business_id, stars, name)`` of regional holdout reviews by ``users``.

    User ids match without regard to case; ``user_id`` is the review's own
    text. A semi join on the lower-cased id keeps one row per review row.
    """
    keys = users.select(F.lower("user_id").alias("user_key")).where(F.col("user_key").isNotNull()).distinct()
    reviews = regional_holdout(enriched, states, holdout_years).where(F.col("user_id").isNotNull())
    matched = reviews.join(keys, F.lower(reviews["user_id"]) == keys["user_key"], "left_semi")
    return matched.select("user_id", "business_id", "stars", "name")
