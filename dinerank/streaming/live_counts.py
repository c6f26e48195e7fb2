"""A scoreboard of restaurants that is kept current while the review feed arrives.

The stream keeps the latest version of every review of the feed as keyed state. A newer
version takes back what the old one added and adds its own, so each micro-batch yields a
few changes per restaurant and user. The first version of a review also replaces the stored
rows of its id: the batch notes the id, and what these rows added is taken back when the
counts are read. Stored reviews therefore never pass through the stream.
The counts are the sum of the stored snapshot and the changes since.

Versions are ordered by arrival, then feed number. The order of lines, their spread
over batches and repeated deliveries therefore change nothing. Changes of a batch
that ran twice, because the first run was cut off, count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.utils import AnalysisException

from dinerank.operators.catalog import filter_by_category
from dinerank.operators.sql_parts import IS_RESTAURANT, LATEST_FEED_REVIEWS
from dinerank.session import job_folder
from dinerank.sources.deliveries import decode_review_feed
from dinerank.sources.tables import load_businesses, load_reviews, table_path
from dinerank.streaming.review_ingest import (
    MAX_FILES_PER_TRIGGER,
    SNAPSHOT_EVERY,
    feed_stream,
    latest_snapshot,
    run_to_end,
    write_snapshot,
)

# Reference SQL (DuckDB): the counts once the whole feed is consumed.
LIVE_RATING_COUNTS_SQL = f"""
WITH w AS ({LATEST_FEED_REVIEWS}), merged AS (
  SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, type FROM w
  UNION
  SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, type FROM reviews
  WHERE review_id IS NULL OR review_id NOT IN (SELECT review_id FROM w))
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars
FROM merged
WHERE user_id IS NOT NULL AND stars IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE {IS_RESTAURANT})
GROUP BY business_id
"""

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# What a review adds for a restaurant and user.
CHANGE = "business_id string, user_id string, n bigint, total double"
# Rows with ``replaced`` add nothing: the feed now has this review, and its stored rows no longer count.
NOTED = f"{CHANGE}, replaced string"
VERSION = "arrived bigint, feed_seq bigint, business_id string, user_id string, stars double"


class ReviewVersions(StatefulProcessor):
    """Keeps the latest version of each review and yields what a newer one changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.version = handle.getValueState("version", VERSION)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = max(rows, key=lambda row: (row.arrived, row.feed_seq))
        old = self.version.get()
        if old is None:
            yield Row(business_id=None, user_id=None, n=0, total=0.0, replaced=key[0])
        if old is None or tuple(old[:2]) < (new.arrived, new.feed_seq):
            self.version.update((new.arrived, new.feed_seq, new.business_id, new.user_id, new.stars))
            if old is not None:
                yield Row(business_id=old[2], user_id=old[3], n=-1, total=-old[4], replaced=None)
            yield Row(business_id=new.business_id, user_id=new.user_id, n=1, total=new.stars, replaced=None)

    def close(self) -> None:
        pass


def add_up(changes: DataFrame, *noted: str) -> DataFrame:
    """One row per restaurant and user whose changes do not cancel out; rows with a value in a ``noted`` column stay."""
    total = changes.groupBy("business_id", "user_id", *noted).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return total.where(" OR ".join(["n != 0", "total != 0", *[f"{c} IS NOT NULL" for c in noted]]))


def counted_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, business_id, user_id, n, total): what stored reviews add; exact repeats count once."""
    rated = reviews.where("user_id IS NOT NULL AND stars IS NOT NULL").withColumn("text", F.sha2("text", 256)).distinct()
    return rated.groupBy("review_id", "business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))


def follow_feed(spark: SparkSession, reviews: DataFrame, source: str, folder: str,
                max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Brings the counts in ``folder`` up to date with the feed files in ``source``, then stops.

    ``reviews`` is the table that the feed continues. Only the first run reads it; a
    later one resumes after the last finished batch.
    """
    start = f"{folder}/start"
    if latest_snapshot(spark, start) is None:
        write_snapshot(counted_reviews(reviews), start, -1)
    lines = decode_review_feed(feed_stream(spark, source, max_files_per_trigger)).where("reason IS NULL")
    changes = lines.select("review_id", "business_id", "user_id", "stars", F.unix_micros("arrived_at").alias("arrived"),
                           "feed_seq").groupBy("review_id").transformWithState(
        ReviewVersions(), NOTED, "Update", "None")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # The batch is evaluated once: a second pass would run the stateful step again.
        add_up(batch, "replaced").withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(uuid.uuid4().hex)}
                                  ).write.mode("append").parquet(f"{folder}/changes")

    # The state of this stream needs its own kind of store; other streams of the session keep theirs.
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        run_to_end(changes.writeStream.outputMode("update").foreachBatch(write_changes), folder, timeout_s)
    finally:
        spark.conf.set(STATE_STORE_KEY, before)
    compact_changes(spark, folder, SNAPSHOT_EVERY)


def changes_since(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The changes of all batches after ``batch_id``; one attempt of each."""
    try:
        changes = spark.read.schema(f"{NOTED}, batch_id bigint, attempt string").parquet(f"{folder}/changes")
    except AnalysisException:
        return spark.createDataFrame([], f"{NOTED}, batch_id bigint, attempt string")
    changes = changes.where(F.col("batch_id") > batch_id)
    return changes.join(changes.groupBy("batch_id").agg(F.min("attempt").alias("attempt")), ["batch_id", "attempt"], "left_semi")


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(business_id, user_id, n, total): the current ratings of each restaurant by each user."""
    start = latest_snapshot(spark, f"{folder}/start")
    upto, path = latest_snapshot(spark, folder) or start
    columns = ["business_id", "user_id", "n", "total"]
    changes = changes_since(spark, folder, upto)
    noted = changes.where("replaced IS NOT NULL").select(F.col("replaced").alias("review_id"))
    replaced = spark.read.parquet(f"{start[1]}/data").join(noted, "review_id", "left_semi").select(
        "business_id", "user_id", (-F.col("n")).alias("n"), (-F.col("total")).alias("total"))
    return add_up(spark.read.parquet(f"{path}/data").select(columns).unionByName(
        changes.where("replaced IS NULL").select(columns)).unionByName(replaced))


def compact_changes(spark: SparkSession, folder: str, min_batches: int = 1) -> None:
    """Stores the current totals if at least ``min_batches`` batches had changes since they were last stored."""
    upto, _ = latest_snapshot(spark, folder) or (-1, None)
    last = changes_since(spark, folder, upto).agg(F.max("batch_id").alias("upto"), F.count_distinct("batch_id").alias("n")).first()
    if last["n"] >= min_batches:
        write_snapshot(current_totals(spark, folder), folder, last["upto"])


def restaurant_counts(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(business_id, n_ratings, n_users, mean_stars) of the restaurants that have ratings."""
    rated = totals.where("n > 0").join(restaurants.select("business_id"), "business_id", "left_semi")
    return rated.groupBy("business_id").agg(F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"),
                                            (F.sum("total") / F.sum("n")).alias("mean_stars"))


def live_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and mean stars of every restaurant, after the whole review feed.

    Progress is kept per content of the stored reviews, so a changed table starts anew.
    """
    reviews = load_reviews(spark, tables_dir)
    seen = reviews.agg(F.count("*"), F.sum(F.xxhash64("review_id", "user_id", "business_id", "stars").cast("decimal(38,0)"))).first()
    source = table_path(tables_dir, "review_feed")
    folder = job_folder(spark, "live_rating_counts", "versions of the feed", source, *map(str, seen))
    follow_feed(spark, reviews, source, folder, MAX_FILES_PER_TRIGGER)
    return restaurant_counts(current_totals(spark, folder), filter_by_category(load_businesses(spark, tables_dir)))
