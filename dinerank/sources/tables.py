"""Typed scans of the stored Parquet tables.

Each table is read under its declared schema, so only declared columns are
returned (column pruning reaches the Parquet scan), absent columns read as
null and filters on the result are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinerank import schemas


def _select_sql(table: str, schema: StructType) -> str:
    return f"SELECT {', '.join(schema.fieldNames())} FROM {table}"


# Reference SQL (DuckDB, views named after the tables).
READ_USERS_SQL = _select_sql("users", schemas.USER)
READ_TIPS_SQL = _select_sql("tips", schemas.TIP)
READ_CHECKINS_SQL = _select_sql("checkins", schemas.CHECKIN)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _scan(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def load_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business catalogue under the sixteen-field schema."""
    return _scan(spark, tables_dir, "businesses", schemas.BUSINESS)


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review snapshot under the ten-field schema."""
    return _scan(spark, tables_dir, "reviews", schemas.REVIEW)


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer profiles under the 23-field user schema, values unchanged."""
    return _scan(spark, tables_dir, "users", schemas.USER)


def read_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips under the six-field tip schema (likes as int), repeats kept."""
    return _scan(spark, tables_dir, "tips", schemas.TIP)


def read_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins under the three-field check-in schema."""
    return _scan(spark, tables_dir, "checkins", schemas.CHECKIN)


def load_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw business delivery: ``(line_no, line)``."""
    return _scan(spark, tables_dir, "business_lines", schemas.BUSINESS_LINES)


def load_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review feed: ``(feed_seq, arrived_at, line)``."""
    return _scan(spark, tables_dir, "review_feed", schemas.REVIEW_FEED)
