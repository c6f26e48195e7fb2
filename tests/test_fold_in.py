"""New user vectors against fixed restaurant vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.functions import java_string_hash
from dinerank.plans import jobs, production
from dinerank.plans.inputs import ReviewInputs


def test_vectors_solve_the_normal_equations(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).astype(np.float32) for i in range(20)}
    rated = [(u, int(i), float(rng.integers(1, 6))) for u in range(-5, 5) for i in rng.integers(0, 25, 1 + 3 * (u + 5))]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id int, features array<float>")
    found = {r.id: r.features for r in op.fold_in_users(
        spark.createDataFrame(rated, "user int, item int, rating double"), items).collect()}
    known = {u: [(vectors[i], r) for v, i, r in rated if v == u and i in vectors] for u in range(-5, 5)}
    assert found.keys() == {u for u, rows in known.items() if rows}
    for user, features in found.items():
        y, r = np.array([v for v, _ in known[user]], dtype=float), np.array([r for _, r in known[user]])
        assert np.allclose(np.linalg.solve(y.T @ y + 0.1 * len(r) * np.eye(4), y.T @ r), features, rtol=1e-4, atol=1e-5)


def test_everyone_in_the_feed_is_served_without_a_new_fit(spark, sf001):
    factors = production.updated_user_factors(spark, sf001)
    items = factors.where("side = 'item'").select("id")
    inputs = ReviewInputs(spark, sf001)
    merged = jobs.review_feed_merge(spark, sf001)
    inputs.reviews = merged.drop("origin")
    fed = inputs.lean.join(merged.where("origin = 'feed'").select("review_id"), "review_id", "left_semi").where("stars IS NOT NULL")
    hashed = fed.select(java_string_hash("user_id").alias("user"), java_string_hash("business_id").alias("id"))
    expected = hashed.join(items, "id", "left_semi").select("user").distinct()
    assert set(factors.where("side = 'user'").select("id").collect()) == set(expected.collect())

    found = production.recommend_between_fits(spark, sf001)
    assert found.count() > 0
    assert found.select("user_id").distinct().exceptAll(fed.select("user_id").distinct()).isEmpty()
    assert found.join(inputs.lean.where("stars IS NOT NULL"), ["user_id", "business_id"], "left_semi").isEmpty()
    assert found.groupBy("user_id").agg(F.max("position").alias("last"), F.count("*").alias("n")).where("last != n OR n > 10").isEmpty()
