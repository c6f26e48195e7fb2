"""Physical plan shape: pushdown, pruning, JVM-side expressions, unshuffled candidates."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_region_and_period_filters_reach_the_scan(spark, sf01):
    assert "In(state, [CT,NJ,NY])" in plan_text(jobs.filter_by_region(spark, sf01))
    assert "StringStartsWith(date,2016)" in plan_text(jobs.holdout_reviews(spark, sf01))


def test_catalogue_scan_reads_only_needed_columns(spark, sf01):
    text = plan_text(jobs.catalog_summary(spark, sf01))
    schema = re.search(r"ReadSchema: (struct<[^>]*>+)", text).group(1)
    assert "state" in schema and "categories" in schema
    assert "name" not in schema and "hours" not in schema


def test_no_python_evaluation_in_jobs(spark, sf01):
    for job in (jobs.rating_summary, jobs.returning_users, jobs.review_feed_validation, jobs.exclude_seen,
                jobs.holdout_actuals, jobs.read_reviews, jobs.enrich_reviews):
        text = plan_text(job(spark, sf01))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_uses_group_limit(spark):
    scored = spark.createDataFrame([(1, i, float(i)) for i in range(30)], "user int, item int, prediction double")
    assert "WindowGroupLimit" in plan_text(op.top_n(scored, 10))


def test_recommend_never_shuffles_candidates(spark):
    users = spark.createDataFrame([(f"u{i}",) for i in range(50)], "user_id string")
    keyed = op.cohort_keys(users)
    items = spark.createDataFrame([(i,) for i in range(40)], "item int")
    seen = keyed.select("user", F.lit(3).alias("item"))
    uf = keyed.select(F.col("user").alias("id"), F.array(F.lit(1.0).cast("float")).alias("features"))
    itf = items.select(F.col("item").alias("id"), F.array(F.col("item").cast("float")).alias("features"))
    recs = op.recommend(users, items, seen, uf, itf, n=5, rank=1)
    text = plan_text(recs)
    # Blocks of users and items meet on their numbers; what leaves a meeting is a short list.
    assert "FlatMapCoGroupsInPandas" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert not re.search(r"hashpartitioning\((user|item)#\d+, (user|item)#\d+", text)
    assert recs.count() == 50 * 5


def test_unseen_pairs_are_spread_over_partitions(spark):
    users = spark.createDataFrame([(f"u{i}",) for i in range(50)], "user_id string")
    items = spark.createDataFrame([(i,) for i in range(40)], "item int")
    seen = op.cohort_keys(users).select("user", F.lit(3).alias("item"))
    pairs = op.unseen_candidates(users, items, seen)
    assert pairs.count() == 50 * 39
    assert pairs.select(F.spark_partition_id()).distinct().count() > 1


def test_files_of_pairs_stay_small_with_a_large_catalogue(spark, scratch_dir):
    users = spark.range(100).select(F.sha1(F.col("id").cast("string")).alias("user_id"))
    items = spark.range(20_000).select(F.hash("id").alias("item")).distinct()
    seen = op.cohort_keys(users).select("user", F.hash(F.lit(3).cast("long")).alias("item"))
    for name, pairs in [("all", op.candidate_pairs(users, items)), ("unseen", op.unseen_candidates(users, items, seen))]:
        pairs.write.parquet(f"{scratch_dir}/{name}")
        size = sum(file.stat().st_size for file in Path(scratch_dir, name).glob("*.parquet"))
        rows = spark.read.parquet(f"{scratch_dir}/{name}").distinct().count()
        assert rows == 100 * (items.count() - (name == "unseen"))
        assert size < rows


def test_texts_of_a_dominant_business_are_spread(spark, sf001):
    """With a catalogue too large to broadcast, repeated reviews go before the join, which does not sort."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.enrich_reviews, jobs.enrich_reviews_wide):
            text = plan_text(job(spark, sf001))
            assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
            assert text.index("ShuffledHashJoin") < text.index("Aggregate")    # repeats go before the join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
