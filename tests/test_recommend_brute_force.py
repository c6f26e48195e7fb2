"""recommend and rmse against brute-force NumPy on random factors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from dinerank import operators as op
from dinerank.functions import java_string_hash
from dinerank.operators.recommendation import BlockScores


@pytest.mark.parametrize("max_items", [1000, 7])
def test_recommend_matches_brute_force(spark, max_items):
    rng = np.random.default_rng(11)
    user_ids = [f"user{i}" for i in range(40)] + ["Aa", "BB"]          # the last two share a hash
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    hashes = {r["user_id"]: r["h"] for r in users.select("user_id", java_string_hash("user_id").alias("h")).collect()}
    items = list(range(-30, 30))
    rank = 3
    uvec = {h: rng.normal(size=rank).astype(np.float32) for h in set(hashes.values()) if rng.random() < 0.9}
    ivec = {i: rng.normal(size=rank).astype(np.float32) for i in items if rng.random() < 0.9}
    seen = {(h, i) for h in set(hashes.values()) for i in items if rng.random() < 0.3}

    recs = op.recommend(
        users,
        spark.createDataFrame([(i,) for i in items + items[:5]], "item int"),
        spark.createDataFrame(sorted(seen), "user int, item int"),
        spark.createDataFrame([(h, v.tolist()) for h, v in uvec.items()], "id int, features array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in ivec.items()], "id int, features array<float>"),
        n=10, rank=rank, block_items=max_items or 20_000,
    )
    got = {}
    for r in recs.collect():
        got.setdefault(r["user_id"], []).append((r["position"], r["item"], r["prediction"]))

    for uid, h in hashes.items():
        if h not in uvec:
            assert uid not in got
            continue
        scored = [(float(np.dot(uvec[h].astype(float), ivec[i].astype(float))), i)
                  for i in ivec if (h, i) not in seen]
        scored.sort(key=lambda t: (-t[0], t[1]))
        want = scored[:10]
        have = sorted(got.get(uid, []))
        assert [i for _, i, _ in have] == [i for _, i in want]
        assert all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) for (_, _, p), (q, _) in zip(have, want))
        assert [pos for pos, _, _ in have] == list(range(1, len(want) + 1))


def test_scoring_a_block_makes_no_pass_over_it_for_each_user():
    """Users are scored together: a thousand of them take a few matrix products."""
    rng = np.random.default_rng(4)
    items = pd.DataFrame({"item": np.arange(2_000), "itf": list(rng.normal(size=(2_000, 8)))})
    users = pd.DataFrame({"user": range(1_000), "uf": list(rng.normal(size=(1_000, 8))), "seen": [None] * 1_000})
    parts = list(BlockScores(users, items, 8).parts(-np.inf))
    assert len(parts) < 10 and sum(len(scores) for _, scores, _ in parts) == 1_000


def test_rmse_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(0, 8)), int(rng.integers(0, 6)), float(rng.integers(1, 6))) for _ in range(200)]
    preds = {(u, i): float(rng.normal(3, 1)) for u in range(8) for i in range(6) if (u + i) % 5}
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    predictions = spark.createDataFrame([(u, i, p) for (u, i), p in preds.items()], "user int, item int, prediction double")
    row = op.rmse(ratings, predictions).first()
    # Brute force: join every rating row with every copy of its pair's prediction row,
    # where a pair rated k times has k prediction rows.
    counts = {}
    for u, i, _ in rows:
        counts[(u, i)] = counts.get((u, i), 0) + 1
    joined = [(r, preds[(u, i)]) for u, i, r in rows if (u, i) in preds for _ in range(counts[(u, i)])]
    assert math.isclose(row["rmse"], math.sqrt(sum((r - p) ** 2 for r, p in joined) / len(joined)))
    scored = [(r, preds[(u, i)]) for u, i, r in rows if (u, i) in preds]
    assert math.isclose(row["rmse_row"], math.sqrt(sum((r - p) ** 2 for r, p in scored) / len(scored)))
    assert row["n_scored"] == len(scored) and row["n_unscored"] == len(rows) - len(scored)
