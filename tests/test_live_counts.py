"""The live scoreboard: equal to a recount after every batch and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dinerank.operators import filter_by_category
from dinerank.sources.deliveries import decode_review_feed
from dinerank.sources.tables import load_businesses, load_review_feed, load_reviews
from dinerank.operators.upserts import merge_review_feed
from dinerank.streaming import live_counts
from tests.oracle import compare, normalise


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_counts_match_sql(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    for _ in range(2):          # the second run finds nothing new
        problem = compare(live_counts.live_rating_counts(spark, tables_dir), tables_dir, live_counts.LIVE_RATING_COUNTS_SQL)
        assert problem is None, problem


def test_every_batch_and_restart_equals_a_recount(spark, sf001, scratch_dir):
    reviews, feed = load_reviews(spark, sf001), load_review_feed(spark, sf001)
    restaurants = filter_by_category(load_businesses(spark, sf001))
    source, folder = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "state")
    os.makedirs(source)
    delivered = feed.limit(0)
    for k in (2, 0, 1):
        part = feed.where(F.pmod(F.col("feed_seq"), F.lit(3)) == k)
        part.coalesce(1).write.parquet(f"{source}/slice-{k}")
        delivered = delivered.unionByName(part)
        live_counts.follow_feed(spark, reviews, f"{source}/*", folder)
        merged = merge_review_feed(reviews, decode_review_feed(delivered)).drop("origin").distinct().where(
            "user_id IS NOT NULL AND stars IS NOT NULL").join(restaurants.select("business_id"), "business_id", "left_semi")
        recount = merged.groupBy("business_id").agg(F.count("*"), F.count_distinct("user_id"), F.avg("stars"))
        counts = live_counts.restaurant_counts(live_counts.current_totals(spark, folder), restaurants)
        assert normalise(counts.collect()) == normalise(recount.collect())
    # A batch that was written twice, and stored totals, change nothing.
    changes = spark.read.parquet(f"{folder}/changes")
    changes.where("batch_id = 1").withColumn("attempt", F.lit("~")).write.mode("append").parquet(f"{folder}/changes")
    assert normalise(live_counts.restaurant_counts(live_counts.current_totals(spark, folder), restaurants).collect()) == normalise(recount.collect())
    live_counts.compact_changes(spark, folder)
    assert live_counts.latest_snapshot(spark, folder)[0] == 2
    assert normalise(live_counts.restaurant_counts(live_counts.current_totals(spark, folder), restaurants).collect()) == normalise(recount.collect())


def test_stored_reviews_stay_out_of_the_stream(spark, sf001, scratch_dir):
    """Only reviews of the feed are kept as state; each notes once that its stored rows no longer count."""
    folder = os.path.join(scratch_dir, "noted")
    live_counts.follow_feed(spark, load_reviews(spark, sf001), f"{sf001}/review_feed.parquet", folder)
    noted = spark.read.parquet(f"{folder}/changes").where("replaced IS NOT NULL")
    fed = decode_review_feed(load_review_feed(spark, sf001)).where("reason IS NULL").select("review_id").distinct()
    assert sorted(r["replaced"] for r in noted.collect()) == sorted(r["review_id"] for r in fed.collect())
