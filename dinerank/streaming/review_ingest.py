"""Review feed ingestion as a restartable stream with upserts.

The feed is read as an unbounded file source. Every micro-batch is decoded
and validated in the JVM; rejected lines are appended to a quarantine
table, and each review id's latest valid line in the batch is appended to
the target table's upsert log. The current table is the log merged on read:
per review_id the row with the latest ``arrived_at`` (then higher
``feed_seq``) wins. That merge is order-free and idempotent, so

* batches may arrive in any order and no line is dropped for lateness (a
  review dated years before its arrival merges like any other);
* identical re-deliveries change nothing;
* a batch replayed after a failure, whose appends may already be in the
  log, yields the same current table.

Progress (source offsets and committed batches) lives in the stream's
checkpoint folder, so a stopped run resumes where it stopped. All folders
are under the session's shared work root.

So that reads do not re-merge the whole history, the current table is
periodically written as a snapshot covering every committed batch; a read
merges the latest snapshot with the log rows of later batches. Snapshots
are only added, never removed or rewritten.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

from dinerank import schemas
from dinerank.functions import is_restaurant, java_string_hash
from dinerank.functions.ids import duckdb_java_hash
from dinerank.operators.sql_parts import IS_RESTAURANT, LATEST_FEED_REVIEWS
from dinerank.operators.upserts import latest_feed_reviews
from dinerank.plans.writes import cached
from dinerank.schemas import struct
from dinerank.session import job_folder, local_path
from dinerank.sources.deliveries import decode_review_feed
from dinerank.sources.tables import load_businesses, table_path

log = logging.getLogger(__name__)

# Reference SQL (DuckDB): the final tables once the whole feed is consumed.
STREAM_REVIEW_INGEST_SQL = LATEST_FEED_REVIEWS
STREAM_RATING_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT {duckdb_java_hash('user_id')}) AS n_users,
       count(DISTINCT {duckdb_java_hash('business_id')}) AS n_items
FROM ({LATEST_FEED_REVIEWS}) c
WHERE stars IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses WHERE {IS_RESTAURANT})
"""

CURRENT_COLUMNS = schemas.REVIEW_COLUMNS + ["arrived_at", "feed_seq"]
LOG_SCHEMA = struct(
    "review_id string, user_id string, business_id string, stars double, date string, text string, "
    "useful bigint, funny bigint, cool bigint, type string, arrived_at timestamp, feed_seq bigint, "
    "batch_id bigint"
)
SNAPSHOT_SCHEMA = struct("upto bigint, path string")
# Logged batches after which a finished run writes a new snapshot.
SNAPSHOT_EVERY = 20
QUARANTINE_SCHEMA = struct(
    "feed_seq bigint, arrived_at timestamp, reason string, line string, batch_id bigint"
)


def batch_writer(folder: str):
    """The foreachBatch function: quarantine rejected lines, append each review's latest valid line."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_review_feed(batch)) as decoded:
            rejected = decoded.where(F.col("reason").isNotNull()).select(
                "feed_seq", "arrived_at", "reason", "line", F.lit(batch_id).cast("bigint").alias("batch_id")
            )
            rejected.write.mode("append").parquet(f"{folder}/quarantine")
            winners = latest_feed_reviews(decoded).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            winners.write.mode("append").parquet(f"{folder}/upserts")
        log.info("review feed batch %d applied", batch_id)

    return apply


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review feed files in ``source``, a folder or a single file, as a stream."""
    # A new file counts however old its timestamp is; by default old ones are passed over in silence.
    reader = spark.readStream.schema(schemas.REVIEW_FEED).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = local_path(source)
    if local is not None and os.path.isfile(local):
        # A single-file table is watched through its folder, filtered to its name.
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(local)
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter, folder: str, timeout_s: float | None = None) -> None:
    """Runs a stream over everything available, with its progress in ``folder``, then stops it."""
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def ingest_review_feed(spark: SparkSession, source: str, folder: str,
                       max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> str:
    """Runs the ingest stream over everything available in ``source``, then stops.

    ``folder`` holds the checkpoint, the upsert log and the quarantine; a
    later call with the same folder resumes after the last committed batch.
    Returns ``folder``.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(batch_writer(folder)), folder, timeout_s)
    compact(spark, folder, min_new_batches=SNAPSHOT_EVERY)
    return folder


def latest_snapshot(spark: SparkSession, folder: str):
    """``(upto, path)`` of the newest snapshot, or None."""
    try:
        markers = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{folder}/snapshots/*/marker")
    except AnalysisException:
        return None
    row = markers.orderBy(F.col("upto").desc(), F.col("path").asc()).first()
    return None if row is None else (row["upto"], row["path"])


def write_snapshot(table: DataFrame, folder: str, upto: int) -> None:
    """Stores ``table`` as the state after batch ``upto``; the marker comes last, so a cut-off snapshot is never read."""
    path = f"{folder}/snapshots/{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/data")
    table.sparkSession.createDataFrame([(int(upto), path)], SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{path}/marker")
    log.info("snapshot up to batch %d written to %s", upto, path)


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted review table: one current row per review_id.

    Merges the latest snapshot with the log rows of later batches.
    """
    try:
        changes = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/upserts")
    except AnalysisException:
        # No batch has produced a valid line yet.
        return spark.createDataFrame([], LOG_SCHEMA).select(*CURRENT_COLUMNS)
    changes = changes.select(*CURRENT_COLUMNS, "batch_id")
    snapshot = latest_snapshot(spark, folder)
    if snapshot is not None:
        upto, path = snapshot
        base = spark.read.parquet(f"{path}/data").select(*CURRENT_COLUMNS)
        changes = base.unionByName(changes.where(F.col("batch_id") > upto).select(*CURRENT_COLUMNS))
    latest = changes.groupBy("review_id").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS), F.struct("arrived_at", "feed_seq")).alias("rec")
    )
    return latest.select("rec.*")


def compact(spark: SparkSession, folder: str, min_new_batches: int = 1) -> bool:
    """Writes the current table as a snapshot covering every logged batch.

    Only when at least ``min_new_batches`` batches were logged since the latest
    snapshot. Returns whether a snapshot was written.
    """
    try:
        logged = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/upserts")
    except AnalysisException:
        return False
    snapshot = latest_snapshot(spark, folder)
    since = -1 if snapshot is None else snapshot[0]
    row = logged.where(F.col("batch_id") > since).agg(
        F.max("batch_id").alias("upto"), F.count_distinct("batch_id").alias("n")
    ).first()
    if row["upto"] is None or row["n"] < min_new_batches:
        return False
    write_snapshot(current_reviews(spark, folder), folder, row["upto"])
    return True


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines, once per feed_seq (a replayed batch may have appended twice)."""
    try:
        rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return rejected.dropDuplicates(["feed_seq"])


# Files per micro-batch when catching up on a backlog: bounds each batch's size.
MAX_FILES_PER_TRIGGER = 1000


def _feed_folder(spark: SparkSession, tables_dir: str) -> str:
    return job_folder(spark, "review_ingest", table_path(tables_dir, "review_feed"))


def stream_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests ``review_feed`` as a stream and returns the current review table."""
    folder = ingest_review_feed(spark, table_path(tables_dir, "review_feed"), _feed_folder(spark, tables_dir),
                                max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    return current_reviews(spark, folder)


def rating_counts(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row: current ratings of catalogue restaurants, distinct hashed users and items."""
    restaurants = businesses.where(is_restaurant("categories")).select("business_id").distinct()
    rated = current.where(F.col("stars").isNotNull()).join(restaurants, "business_id", "left_semi")
    keyed = rated.select(java_string_hash("user_id").alias("user"), java_string_hash("business_id").alias("item"))
    return keyed.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"),
    )


def stream_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating, user and restaurant counts over the upserted stream of the review feed."""
    folder = ingest_review_feed(spark, table_path(tables_dir, "review_feed"), _feed_folder(spark, tables_dir),
                                max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    return rating_counts(current_reviews(spark, folder), load_businesses(spark, tables_dir))
