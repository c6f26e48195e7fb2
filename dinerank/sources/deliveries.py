"""Raw JSON-lines deliveries: typed reads, decode checks and validation.

Lines are parsed once per check inside the JVM; no line is ever collected.
Re-delivered lines are found with a per-line aggregate (copies combine
map-side) joined back to the rows, never with a window over one text group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank import schemas
from dinerank.functions import is_restaurant
from dinerank.functions.json_lines import is_json_number, is_json_object, is_json_string, typed_fields, with_record
from dinerank.operators.sql_parts import (
    BUSINESS_FIELDS,
    DECODED_FEED,
    IS_OBJECT_LINE,
    IS_RESTAURANT,
    REVIEW_FIELDS,
    json_fields,
)

# Reasons a review feed line is rejected, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_id", "bad_stars")
# Ids a review feed line must carry as JSON strings.
REVIEW_IDS = ("review_id", "user_id", "business_id")

# Reference SQL (DuckDB, views named after the tables).
READ_BUSINESSES_SQL = f"""
SELECT line_no, {json_fields(BUSINESS_FIELDS)}
FROM business_lines WHERE coalesce({IS_OBJECT_LINE}, false)
"""
AUDIT_BUSINESSES_SQL = f"""
SELECT line_no, business_id, name, coalesce(ok AND {IS_RESTAURANT}, false) AS is_restaurant, NOT ok AS is_corrupt
FROM (SELECT line_no, ok,
             CASE WHEN json_valid(line) AND ok THEN json_extract_string(line, '$.business_id') END AS business_id,
             CASE WHEN json_valid(line) AND ok THEN json_extract_string(line, '$.name') END AS name,
             CASE WHEN json_valid(line) AND ok AND json_type(line, '$.categories') = 'ARRAY'
                  THEN CAST(json_extract(line, '$.categories') AS VARCHAR[]) END AS categories
      FROM (SELECT line_no, line, coalesce({IS_OBJECT_LINE}, false) AS ok FROM business_lines) l) a
"""
READ_REVIEWS_SQL = f"""
SELECT feed_seq, CAST(arrived_at AS TIMESTAMP) AS arrived_at, {json_fields(REVIEW_FIELDS)}
FROM review_feed WHERE coalesce({IS_OBJECT_LINE}, false)
"""
REVIEW_FEED_VALIDATION_SQL = f"""
SELECT feed_seq, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       CASE WHEN reason IS DISTINCT FROM 'malformed' THEN json_extract_string(line, '$.review_id') END AS review_id,
       reason,
       feed_seq > min(feed_seq) OVER (PARTITION BY line) AS is_redelivery
FROM ({DECODED_FEED}) d
"""


def _when_object(ok, columns, names):
    return [F.when(ok, c).alias(n) for c, n in zip(columns, names)]


def decode_business_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, <16 business fields>, is_object)`` for every delivery line.

    Fields are null unless the line is one JSON object.
    """
    v = F.col("variant")
    ok = is_json_object(v)
    return with_record(lines, schemas.BUSINESS).select(
        "line_no",
        *_when_object(ok, typed_fields(schemas.BUSINESS), schemas.BUSINESS_COLUMNS),
        ok.alias("is_object"),
        F.when(ok, is_json_string(v, "business_id")).otherwise(F.lit(False)).alias("has_string_id"),
    )


def read_businesses(lines: DataFrame) -> DataFrame:
    """Typed business records of the lines that are one JSON object each.

    Other lines give no row; ``line_no`` is carried; repeats stay. Of a key that
    an object repeats, the last value counts.
    """
    decoded = decode_business_lines(lines)
    return decoded.where("is_object").select("line_no", *schemas.BUSINESS_COLUMNS)


def audit_businesses(lines: DataFrame) -> DataFrame:
    """``(line_no, business_id, name, is_restaurant, is_corrupt)``, one row per line.

    Corrupt lines (not one JSON object, including empty ones) have null id
    and name and are not restaurants.
    """
    decoded = decode_business_lines(lines)
    return decoded.select(
        "line_no",
        "business_id",
        "name",
        (F.col("is_object") & is_restaurant("categories")).alias("is_restaurant"),
        (~F.col("is_object")).alias("is_corrupt"),
    )


def decode_review_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed review fields, ``reason`` and the raw ``line``.

    ``reason`` is the first failing rule or null: 'malformed' (not one JSON
    object), 'missing_id' (an id absent, null or not a JSON string),
    'bad_stars' (stars absent, null, not a JSON number, or outside 1 to 5).
    """
    v, rec = F.col("variant"), F.col("record")
    ok = is_json_object(v)
    # The review id is reported as decoded even when it is not a string.
    typed = [rec["review_id"]] + typed_fields(schemas.REVIEW, numbers_as_text=True)[1:]
    ids_ok = is_json_string(v, REVIEW_IDS[0])
    for field in REVIEW_IDS[1:]:
        ids_ok = ids_ok & is_json_string(v, field)
    stars_ok = is_json_number(v, "stars") & rec["stars"].between(1.0, 5.0)
    reason = (
        F.when(~ok, F.lit("malformed"))
        .when(~ids_ok, F.lit("missing_id"))
        .when(~F.coalesce(stars_ok, F.lit(False)), F.lit("bad_stars"))
    )
    return with_record(feed, schemas.REVIEW).select(
        "feed_seq",
        "arrived_at",
        *_when_object(ok, typed, schemas.REVIEW_COLUMNS),
        reason.alias("reason"),
        "line",
    )


def read_reviews(feed: DataFrame) -> DataFrame:
    """Typed reviews of the feed lines that are one JSON object each.

    Numbers in text columns, such as ids, become text. Any other field of the
    wrong JSON type (quoted stars, a misnamed key) is null while the row stays.
    Of a key that an object repeats, the last value counts. ``feed_seq`` and
    ``arrived_at`` are carried.
    """
    parsed = with_record(feed, schemas.REVIEW).where(is_json_object(F.col("variant")))
    return parsed.select("feed_seq", "arrived_at", *typed_fields(schemas.REVIEW, numbers_as_text=True))


def load_business_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed businesses of JSON-lines files; ``path`` names a file or a folder.

    Lines end at a line feed, a carriage return or both. Lines that are not one
    JSON object give no row; repeats stay.
    """
    lines = spark.read.text(path).select(F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return read_businesses(lines).drop("line_no")


def load_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews of JSON-lines files, read as :func:`load_business_files` reads businesses."""
    lines = spark.read.text(path).select(F.lit(0).cast("bigint").alias("feed_seq"),
                                         F.lit(None).cast("timestamp").alias("arrived_at"), F.col("value").alias("line"))
    return read_reviews(lines).drop("feed_seq", "arrived_at")


def mark_redeliveries(feed: DataFrame) -> DataFrame:
    """Adds ``is_redelivery``: an earlier ``feed_seq`` carried exactly the same line.

    The first sequence number of each distinct line is a partial aggregate
    (copies combine map-side); joining it back splits hot lines adaptively.
    """
    first = feed.groupBy("line").agg(F.min("feed_seq").alias("first_seq"))
    return feed.join(first, "line").withColumn("is_redelivery", F.col("feed_seq") > F.col("first_seq")).drop(
        "first_seq"
    )


def review_feed_validation(feed: DataFrame) -> DataFrame:
    """``(feed_seq, arrived_at, review_id, reason, is_redelivery, line)`` for every feed row."""
    checked = mark_redeliveries(decode_review_feed(feed))
    return checked.select("feed_seq", "arrived_at", "review_id", "reason", "is_redelivery", "line")
