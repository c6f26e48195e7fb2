"""Merging deliveries into stored tables: the latest valid record of each key wins.

The winner of each key is one aggregation (``max_by`` over an ordering
struct, combined map-side), and rows of the stored table are kept with an
anti join on the key. No key's rows are ever collected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.operators.sql_parts import BUSINESS_FIELDS, IS_OBJECT_LINE, LATEST_FEED_REVIEWS, json_fields

_BUSINESS_COLS = ", ".join(name for name, _ in BUSINESS_FIELDS)
_REVIEW_COLS = "review_id, user_id, business_id, stars, date, text, useful, funny, cool, type"

# Reference SQL (DuckDB, views named after the tables).
CATALOGUE_REFRESH_SQL = f"""
WITH lines AS (
  SELECT line_no, {json_fields(BUSINESS_FIELDS)}
  FROM business_lines
  WHERE coalesce({IS_OBJECT_LINE}, false)
    AND CASE WHEN json_valid(line) THEN json_type(line, '$.business_id') = 'VARCHAR' ELSE false END),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn FROM lines) x
  WHERE rn = 1)
SELECT {_BUSINESS_COLS}, 'delivery' AS origin FROM latest
UNION ALL
SELECT DISTINCT {_BUSINESS_COLS}, 'catalogue' AS origin FROM businesses
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM latest)
"""
REVIEW_FEED_MERGE_SQL = f"""
WITH w AS ({LATEST_FEED_REVIEWS})
SELECT {_REVIEW_COLS}, 'feed' AS origin FROM w
UNION ALL
SELECT {_REVIEW_COLS}, 'snapshot' AS origin FROM reviews r
WHERE r.review_id IS NULL OR r.review_id NOT IN (SELECT review_id FROM w)
"""


def refresh_catalogue(businesses: DataFrame, decoded_lines: DataFrame) -> DataFrame:
    """Catalogue with every business of a delivery replaced by its latest valid line.

    ``decoded_lines`` comes from ``decode_business_lines``. A line is valid
    when it is one JSON object with a string business_id; per business_id
    the valid line with the highest line_no supplies every field, nulls
    included. Other businesses keep their catalogue row, copies collapsed.
    ``origin`` says which ('delivery' or 'catalogue').
    """
    cols = schemas.BUSINESS_COLUMNS
    valid = decoded_lines.where(F.col("has_string_id") & F.col("business_id").isNotNull())
    latest = valid.groupBy("business_id").agg(
        F.max_by(F.struct(*cols), F.col("line_no")).alias("rec")
    ).select("rec.*").withColumn("origin", F.lit("delivery"))
    kept = (
        businesses.where(F.col("business_id").isNotNull())
        .distinct()
        .join(latest.select("business_id"), "business_id", "left_anti")
        .select(*cols)
        .withColumn("origin", F.lit("catalogue"))
    )
    return latest.select(*cols, "origin").unionByName(kept)


def invalid_business_lines(lines: DataFrame, decoded_lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` of delivery lines that are not valid records."""
    bad = decoded_lines.where(~(F.col("has_string_id") & F.col("business_id").isNotNull())).select("line_no")
    return lines.join(bad, "line_no", "left_semi").select("line_no", "line")


def latest_feed_reviews(decoded_feed: DataFrame) -> DataFrame:
    """Per review_id, the valid feed line with the latest arrival (then higher feed_seq).

    Returns the ten review columns plus ``arrived_at`` and ``feed_seq``.
    """
    cols = schemas.REVIEW_COLUMNS
    valid = decoded_feed.where(F.col("reason").isNull())
    return valid.groupBy("review_id").agg(
        F.max_by(F.struct(*cols, "arrived_at", "feed_seq"), F.struct("arrived_at", "feed_seq")).alias("rec")
    ).select("rec.*")


def merge_review_feed(reviews: DataFrame, decoded_feed: DataFrame) -> DataFrame:
    """Review snapshot with the latest valid feed delivery of each review_id merged in.

    Winning feed reviews replace every snapshot row of their review_id;
    other snapshot rows stay unchanged, repeats and nulls included.
    ``origin`` is 'feed' or 'snapshot'.
    """
    cols = schemas.REVIEW_COLUMNS
    winners = latest_feed_reviews(decoded_feed)
    kept = reviews.join(winners.select("review_id"), "review_id", "left_anti").select(*cols)
    return winners.select(*cols).withColumn("origin", F.lit("feed")).unionByName(
        kept.withColumn("origin", F.lit("snapshot"))
    )
