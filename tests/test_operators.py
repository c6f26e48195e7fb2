"""Operators on small hand-built tables, including repeats, nulls and ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.functions import java_string_hash
from tests.builders import business, businesses_df, review, reviews_df


@pytest.fixture()
def catalogue(spark):
    return businesses_df(spark, [
        business("b1", "One", "NJ"),
        business("b1", "One", "NJ"),                      # exact catalogue copy
        business("b2", "Two", "NY", categories=["Food"]),
        business("b3", "Three", "AZ"),
        business("b4", "Shop", "NJ", categories=["Shopping"]),
        business("b5", "Lower", "nj"),
        business("b6", None, None),
    ])


def test_enrich_drops_other_businesses_and_exact_repeats(spark, catalogue):
    reviews = reviews_df(spark, [
        review("r1", "u1", "b1"),
        review("r1", "u1", "b1"),                          # exact repeat
        review("r1", "u1", "b1", text="edited"),           # same id, other text
        review("r2", "u1", "b4"),                          # not a restaurant
        review("r3", "u1", "zz"),                          # unknown business
        review("r4", "u1", None),                          # null business
        review("r5", "u2", "b6"),                          # restaurant with null name and state
    ])
    enriched = op.enrich_reviews(reviews, catalogue)
    assert sorted((r["review_id"], r["text"]) for r in enriched.collect()) == [
        ("r1", "edited"), ("r1", "ok"), ("r5", "ok")]
    lean = op.enrich_reviews(reviews, catalogue, ["review_id", "state"])
    assert lean.count() == 3
    wide = op.enrich_reviews_wide(reviews, catalogue)
    assert wide.count() == 3 and "business_stars" in wide.columns and "business_type" in wide.columns


def test_distinct_reviews_compares_every_column(spark):
    reviews = reviews_df(spark, [
        review("r1", "u1", "b1"), review("r1", "u1", "b1"), review("r1", "u1", "b1", text="ok "),
        review("r2", None, None, stars=None, date=None), review("r2", None, None, stars=None, date=None),
    ])
    assert op.distinct_reviews(reviews).count() == 3


def test_returning_users_need_regional_reviews_in_both_periods(spark):
    catalogue = businesses_df(spark, [business("nj", state="NJ"), business("ny", state="NY"),
                                      business("az", state="AZ")])
    reviews = reviews_df(spark, [
        review("a1", "ua", "nj", date="2014-01-01"), review("a2", "ua", "ny", date="2016-02-02"),  # NJ -> NY
        review("b1", "ub", "nj", date="2014-01-01"), review("b2", "ub", "az", date="2016-02-02"),  # NJ -> AZ
        review("c1", "uc", "az", date="2014-01-01"), review("c2", "uc", "nj", date="2017-02-02"),  # AZ -> NJ
        review("d1", "ud", "nj", date="2018-01-01"), review("d2", "ud", "nj", date="2017-02-02"),  # 2018 is history
        review("e1", None, "nj", date="2014-01-01"), review("e2", None, "nj", date="2016-01-01"),
    ])
    enriched = op.enrich_reviews(reviews, catalogue)
    assert sorted(r["user_id"] for r in op.returning_users(enriched).collect()) == ["ua", "ud"]


def test_user_reviews_match_ids_without_case(spark):
    catalogue = businesses_df(spark, [business("nj", state="NJ")])
    reviews = reviews_df(spark, [
        review("h", "abc", "nj", date="2014-01-01"), review("o", "abc", "nj", date="2016-01-01"),
        review("x", "ABC", "nj", date="2016-03-01", stars=2.0),
    ])
    enriched = op.enrich_reviews(reviews, catalogue)
    got = op.user_reviews(enriched, op.returning_users(enriched)).collect()
    assert sorted(r["user_id"] for r in got) == ["ABC", "abc"]


def test_to_ratings_drops_nulls_and_keeps_repeats(spark):
    enriched = reviews_df(spark, [
        review("r1", "u", "b"), review("r2", "u", "b"), review("r3", None, "b"), review("r4", "u", "b", stars=None),
    ])
    ratings = op.to_ratings(enriched)
    assert ratings.count() == 2
    wide = enriched.withColumn("business_stars", F.lit(1.5))
    assert {r["rating"] for r in op.to_ratings(wide, rating_col="business_stars").collect()} == {1.5}


def test_item_dictionary_lowest_business_id_names_the_item(spark):
    rest = businesses_df(spark, [business("Aa", "first"), business("BB", "second"), business("BB", "second")])
    rows = op.item_dictionary(rest).collect()
    assert [(r["item"], r["business_id"], r["name"]) for r in rows] == [(2112, "Aa", "first")]


def test_group_by_initial_keeps_repeats_sorted(spark):
    df = spark.createDataFrame([("Cafe",), ("cafe",), ("Cafe",), ("Cab",), ("Éclair",), (" Pad",), (None,), ("",)],
                               "name string")
    got = {r["initial"]: (r["n_values"], r["values"]) for r in op.group_by_initial(df).collect()}
    assert got["C"] == (3, ["Cab", "Cafe", "Cafe"])
    assert got["c"] == (1, ["cafe"])
    assert got["É"] == (1, ["Éclair"])
    assert got[" "] == (1, [" Pad"])
    assert got[""] == (1, [""])


def _scored(spark, per_user):
    rows = [(u, i, p) for u, items in per_user.items() for i, p in items]
    return spark.createDataFrame(rows, "user int, item int, prediction double")


@pytest.mark.parametrize("m, expect, expect_short", [(0, 0, 0), (1, 1, 0), (9, 9, 8), (10, 10, 10), (11, 10, 10)])
def test_top_n_lengths(spark, m, expect, expect_short):
    scored = _scored(spark, {1: [(i, float(i)) for i in range(m)], 2: [(0, 1.0)]})
    got = op.top_n(scored, 10).where("user = 1")
    assert got.count() == expect
    assert op.top_n(scored, 10, drop_last_when_short=True).where("user = 1").count() == expect_short


def test_top_n_orders_ties_by_item(spark):
    scored = _scored(spark, {1: [(5, 2.0), (3, 2.0), (9, 3.0)]})
    rows = op.top_n(scored, 10).orderBy("position").collect()
    assert [(r["position"], r["item"]) for r in rows] == [(1, 9), (2, 3), (3, 5)]


def test_rmse_weights_repeated_pairs(spark):
    ratings = spark.createDataFrame([(1, 1, 1.0), (1, 1, 5.0), (2, 2, 4.0), (3, 3, 2.0)],
                                    "user int, item int, rating double")
    preds = spark.createDataFrame([(1, 1, 3.0), (2, 2, 4.0)], "user int, item int, prediction double")
    row = op.rmse(ratings, preds).first()
    assert math.isclose(row["rmse"], math.sqrt(16 / 5))
    assert math.isclose(row["rmse_row"], math.sqrt(8 / 3))
    assert (row["n_scored"], row["n_unscored"]) == (3, 1)
    none = op.rmse(ratings, preds.where("false")).first()
    assert none["rmse"] is None and none["rmse_row"] is None and none["n_scored"] == 0


def test_best_trial_ignores_missing_scores(spark):
    trials = spark.createDataFrame(
        [(1, 8, 0.1, 10, float("nan"), 1), (2, 8, 0.1, 20, None, 1), (3, 8, 10.0, 10, 1.0, 1), (4, 8, 10.0, 20, 1.0, 1)],
        "trial int, rank int, reg_param double, max_iter int, rmse double, n_scored bigint")
    assert [r["trial"] for r in op.best_trial(trials).collect()] == [3]
    assert op.best_trial(trials.where("trial < 3")).count() == 0


def test_score_pairs_drops_pairs_without_vectors(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (1, 11)], "user int, item int")
    uf = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(10, [0.5, 0.25])], "id int, features array<float>")
    rows = op.score_pairs(pairs, uf, itf).collect()
    assert [(r["user"], r["item"], r["prediction"]) for r in rows] == [(1, 10, 1.0)]


def test_recommend_skips_seen_and_shares_lists_between_colliding_users(spark):
    users = spark.createDataFrame([("Aa",), ("BB",), ("solo",), ("cold",)], "user_id string")
    hashes = {r["user_id"]: r["h"] for r in users.select("user_id", java_string_hash("user_id").alias("h")).collect()}
    items = spark.createDataFrame([(i,) for i in (1, 2, 3, 3)], "item int")            # item 3 listed twice
    seen = spark.createDataFrame([(hashes["Aa"], 2), (hashes["solo"], 3)], "user int, item int")
    uf = spark.createDataFrame([(hashes["Aa"], [1.0]), (hashes["solo"], [1.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [3.0])], "id int, features array<float>")
    recs = op.recommend(users, items, seen, uf, itf, n=10, rank=1)
    got = {}
    for r in recs.collect():
        got.setdefault(r["user_id"], []).append((r["position"], r["item"]))
    assert sorted(got["Aa"]) == [(1, 3), (2, 1)]
    assert sorted(got["BB"]) == sorted(got["Aa"])          # shares the hash of "Aa"
    assert sorted(got["solo"]) == [(1, 2), (2, 1)]
    assert "cold" not in got
    chunked = op.recommend(users, items, seen, uf, itf, n=10, rank=1, block_items=1)
    assert sorted(map(tuple, chunked.collect())) == sorted(map(tuple, recs.collect()))
    unseen = op.unseen_candidates(users, items, seen, max_broadcast_items=2)
    plain = op.exclude_seen(op.candidate_pairs(users, items.distinct()), seen)
    assert sorted(map(tuple, unseen.collect())) == sorted(map(tuple, plain.collect()))


def test_backtest_keeps_every_recommendation(spark):
    recs = spark.createDataFrame([("u", 1, 1, 10, 2.0), ("u", 1, 2, 11, 1.0)],
                                 "user_id string, user int, position int, item int, prediction double")
    actuals = spark.createDataFrame([(1, 10, 4.0), (9, 11, 1.0)], "user int, item int, actual double")
    rows = op.backtest(recs, actuals).orderBy("position").collect()
    assert [r["actual"] for r in rows] == [4.0, None]


def test_backtest_summary_counts_hits(spark):
    rows = [("a", 1, 1, 10, 4.0, 5.0), ("a", 1, 2, 11, 3.0, None), ("b", 2, 1, 10, 2.0, 4.0), ("b", 2, 2, 12, 1.0, None)]
    bt = spark.createDataFrame(rows, "user_id string, user int, position int, item int, prediction double, actual double")
    row = op.backtest_summary(bt).first()
    assert (row["n_users"], row["n_recommendations"], row["n_hits"]) == (2, 4, 2)
    assert math.isclose(row["hit_rate"], 0.5) and math.isclose(row["mean_actual"], 4.5)
    assert math.isclose(row["hit_rmse"], math.sqrt((1 + 4) / 2))
    empty = op.backtest_summary(bt.where("false")).first()
    assert empty["n_recommendations"] == 0 and empty["hit_rate"] is None and empty["hit_rmse"] is None


def test_catalogue_chunks_are_bounded_and_cover_everything(spark):
    from dinerank.operators.recommendation import checked_chunks

    items = spark.createDataFrame([(i * 7919,) for i in range(-200, 300)], "item int")
    chunks = checked_chunks(items, 40)
    sizes = [c.count() for c in chunks]
    assert max(sizes) <= 40 and sum(sizes) == 500
    assert sorted(r["item"] for c in chunks for r in c.collect()) == sorted(r["item"] for r in items.collect())
    assert len(checked_chunks(items, 500)) == 1


def test_broadcast_bound_from_session_setting(spark):
    from dinerank.operators.recommendation import MAX_BROADCAST_ITEMS_KEY

    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    items = spark.createDataFrame([(i,) for i in range(30)], "item int")
    seen = spark.createDataFrame([], "user int, item int")
    spark.conf.set(MAX_BROADCAST_ITEMS_KEY, "7")
    try:
        chunked = op.unseen_candidates(users, items, seen)
        assert chunked.count() == 60
    finally:
        spark.conf.unset(MAX_BROADCAST_ITEMS_KEY)
