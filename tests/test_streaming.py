"""The review feed stream: restarts resume without loss or duplicates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dinerank.operators.sql_parts import LATEST_FEED_REVIEWS
from dinerank.sources.tables import load_businesses, load_review_feed
from dinerank.streaming import current_reviews, ingest_review_feed
from dinerank.streaming.review_ingest import (
    STREAM_RATING_SUMMARY_SQL,
    batch_writer,
    compact,
    quarantined_lines,
    rating_counts,
)
from tests.oracle import compare


def _write_slices(feed, folder, first, last, n):
    """Writes feed rows whose feed_seq falls in slices ``first..last`` of ``n``, one file per slice."""
    for k in range(first, last):
        part = feed.where(F.pmod(F.col("feed_seq"), F.lit(n)) == k).coalesce(1)
        part.write.parquet(os.path.join(folder, f"slice-{k}"))


def test_restarted_stream_equals_batch_merge(spark, sf01, scratch_dir):
    feed = load_review_feed(spark, sf01)
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    state = os.path.join(scratch_dir, "state")
    # Slices are written out of arrival order; late slices arrive after restarts.
    _write_slices(feed, source, 0, 2, 5)
    ingest_review_feed(spark, source + "/*", state, max_files_per_trigger=1)
    _write_slices(feed, source, 2, 4, 5)
    ingest_review_feed(spark, source + "/*", state, max_files_per_trigger=1)
    ingest_review_feed(spark, source + "/*", state)          # nothing new: changes nothing
    _write_slices(feed, source, 4, 5, 5)
    ingest_review_feed(spark, source + "/*", state, max_files_per_trigger=2)
    current = current_reviews(spark, state)
    assert current.count() == current.select("review_id").distinct().count()
    problem = compare(current, sf01, LATEST_FEED_REVIEWS)
    assert problem is None, problem
    summary = rating_counts(current, load_businesses(spark, sf01))
    problem = compare(summary, sf01, STREAM_RATING_SUMMARY_SQL)
    assert problem is None, problem
    rejected = quarantined_lines(spark, state)
    assert rejected.count() > 0
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_replayed_batch_changes_nothing(spark, sf001, scratch_dir):
    feed = load_review_feed(spark, sf001)
    apply = batch_writer(os.path.join(scratch_dir, "state"))
    apply(feed, 0)
    once = sorted(map(tuple, current_reviews(spark, os.path.join(scratch_dir, "state")).collect()))
    apply(feed, 0)                       # the same batch again, as after a failure before commit
    twice = sorted(map(tuple, current_reviews(spark, os.path.join(scratch_dir, "state")).collect()))
    assert once == twice
    rejected = quarantined_lines(spark, os.path.join(scratch_dir, "state"))
    assert rejected.count() == rejected.select("feed_seq").distinct().count()


def test_snapshots_keep_the_current_table(spark, sf01, scratch_dir):
    feed = load_review_feed(spark, sf01)
    state = os.path.join(scratch_dir, "state")
    write = batch_writer(state)
    parts = [feed.where(F.pmod(F.col("feed_seq"), F.lit(4)) == k) for k in range(4)]
    write(parts[0], 0)
    write(parts[1], 1)
    assert compact(spark, state, min_new_batches=3) is False
    assert compact(spark, state) is True
    assert compact(spark, state) is False                  # nothing new since the snapshot
    write(parts[2], 2)
    write(parts[3], 3)
    problem = compare(current_reviews(spark, state), sf01, LATEST_FEED_REVIEWS)
    assert problem is None, problem
    assert compact(spark, state) is True
    problem = compare(current_reviews(spark, state), sf01, LATEST_FEED_REVIEWS)
    assert problem is None, problem


def test_files_with_old_timestamps_count(spark, sf001, scratch_dir):
    feed = load_review_feed(spark, sf001)
    source, state = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    os.makedirs(source)
    _write_slices(feed, source, 0, 1, 2)
    ingest_review_feed(spark, source + "/*", state)
    _write_slices(feed, source, 1, 2, 2)
    month_ago = os.path.getmtime(source) - 30 * 86400
    for name in os.listdir(os.path.join(source, "slice-1")):
        os.utime(os.path.join(source, "slice-1", name), (month_ago, month_ago))
    ingest_review_feed(spark, source + "/*", state)
    assert compare(current_reviews(spark, state), sf001, LATEST_FEED_REVIEWS) is None
