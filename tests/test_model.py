"""ALS fitting, the grid search and the resumable grid search."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pytest

from dinerank import operators as op
from dinerank.operators.model import blocks_for

RANK = 3


@pytest.fixture(scope="module")
def planted(spark):
    """A rank-2 rating matrix (60 users x 40 items, values 1..5), 70% observed, split 80/20."""
    rng = np.random.default_rng(7)
    u = rng.normal(size=(60, 2))
    v = rng.normal(size=(40, 2))
    full = u @ v.T
    full = 1 + 4 * (full - full.min()) / (full.max() - full.min())
    rows, held = [], []
    for i in range(60):
        for j in range(40):
            if rng.random() < 0.7:
                (held if rng.random() < 0.2 else rows).append((i - 30, j - 20, float(full[i, j])))
    schema = "user int, item int, rating double"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(held, schema)


def _factors(df):
    return {r["id"]: np.array(r["features"], dtype=float) for r in df.collect()}


def test_user_factors_solve_regularised_normal_equations(spark, planted):
    train, _ = planted
    lam = 0.1
    model = op.fit_als(train, rank=RANK, reg_param=lam, max_iter=10)
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    by_user = {}
    for r in train.collect():
        by_user.setdefault(r["user"], []).append((r["item"], r["rating"]))
    for uid, rated in by_user.items():
        y = np.stack([items[i] for i, _ in rated])
        r = np.array([x for _, x in rated])
        lhs = (y.T @ y + lam * len(rated) * np.eye(RANK)) @ users[uid]
        rhs = y.T @ r
        assert np.linalg.norm(lhs - rhs) <= 1e-4 * max(1.0, np.linalg.norm(rhs))


def test_refit_with_same_seed_is_repeatable(spark, planted):
    train, _ = planted
    a = _factors(op.fit_als(train, rank=RANK, reg_param=0.1, max_iter=5).userFactors)
    b = _factors(op.fit_als(train, rank=RANK, reg_param=0.1, max_iter=5).userFactors)
    assert a.keys() == b.keys()
    assert max(np.max(np.abs(a[k] - b[k])) for k in a) < 1e-5


def test_low_regularisation_recovers_planted_matrix(spark, planted):
    train, held = planted
    errors = {}
    for lam in (0.1, 10.0):
        model = op.fit_als(train, rank=2, reg_param=lam, max_iter=15)
        preds = op.score_pairs(held, model.userFactors, model.itemFactors, 2)
        errors[lam] = op.rmse(held, preds).first()["rmse_row"]
    mean = train.agg({"rating": "avg"}).first()[0]
    baseline = math.sqrt(np.mean([(r["rating"] - mean) ** 2 for r in held.collect()]))
    assert errors[0.1] < errors[10.0]
    assert errors[0.1] < baseline


def test_grid_search_trials_and_winner(spark, planted):
    train, held = planted
    trials, best = op.grid_search(train, held, ranks=(2, 3), reg_params=(0.1, 10.0), max_iters=(5, 10))
    rows = trials.orderBy("trial").collect()
    assert [(r["trial"], r["rank"], r["reg_param"], r["max_iter"]) for r in rows] == [
        (t, r, lam, it) for t, r, lam, it in op.grid((2, 3), (0.1, 10.0), (5, 10))]
    assert len({r["n_scored"] for r in rows}) == 1
    winner = min(rows, key=lambda r: (r["rmse"], r["trial"]))
    assert best.trial == winner["trial"]
    assert op.best_trial(trials).first()["trial"] == winner["trial"]
    test_row = op.evaluate_best(best, held).first()
    assert test_row["trial"] == best.trial and test_row["n_scored"] == held.count()


def test_grid_search_fails_clearly(spark, planted):
    train, held = planted
    with pytest.raises(ValueError, match="train split is empty"):
        op.grid_search(train.where("false"), held, ranks=(2,), reg_params=(0.1,), max_iters=(2,))
    with pytest.raises(ValueError, match="no trial could be scored"):
        op.grid_search(train, held.where("false"), ranks=(2,), reg_params=(0.1,), max_iters=(2,))


def test_resumed_grid_search_equals_uninterrupted(spark, planted, scratch_dir):
    train, held = planted
    grid = dict(ranks=(2, 3), reg_params=(0.1, 10.0), max_iters=(3,))
    store = os.path.join(scratch_dir, "store")
    partial, best = op.resume_grid_search(train, held, store, stop_after=1, **grid)
    assert partial.count() == 1 and best is None
    partial, best = op.resume_grid_search(train, held, store, stop_after=2, parallelism=2, **grid)
    assert partial.count() == 3 and best is None
    final, best = op.resume_grid_search(train, held, store, parallelism=2, **grid)
    again, _ = op.resume_grid_search(train, held, store, **grid)
    full, full_best = op.grid_search(train, held, **grid)
    got = {r["trial"]: r["rmse"] for r in final.collect()}
    want = {r["trial"]: r["rmse"] for r in full.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-4 for k in got)
    assert best.trial == full_best.trial
    assert again.count() == 4
    for trial in range(1, 5):
        assert len(glob.glob(os.path.join(store, f"trial-{trial}", "attempt-*"))) == 1


def test_fingerprint_ignores_order_and_sees_changes(spark, planted):
    train, held = planted
    base = op.ratings_fingerprint(train, held)
    assert op.ratings_fingerprint(train.repartition(7).orderBy("rating"), held.repartition(3)) == base
    changed = train.withColumn("rating", train["rating"] + 0.5)
    assert op.ratings_fingerprint(changed, held) != base
    assert op.ratings_fingerprint(train.limit(10), held) != base


def test_stored_trials_are_reused_not_refitted(spark, planted, scratch_dir):
    train, held = planted
    grid = dict(ranks=(2,), reg_params=(0.1, 10.0), max_iters=(2,))
    store = os.path.join(scratch_dir, "reuse")
    first, best = op.resume_grid_search(train, held, store, parallelism=2, **grid)
    second, again = op.resume_grid_search(train, held, store, **grid)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert best.trial == again.trial
    assert len(glob.glob(os.path.join(store, "trial-*", "attempt-*"))) == 2


def test_stored_fit_fits_once(spark, planted, scratch_dir):
    train, _ = planted
    store = os.path.join(scratch_dir, "fit")
    uf1, if1 = op.stored_fit(train, store, rank=2, reg_param=0.1, max_iter=3)
    uf2, if2 = op.stored_fit(train, store, rank=2, reg_param=0.1, max_iter=3)
    assert sorted(map(tuple, uf1.collect())) == sorted(map(tuple, uf2.collect()))
    assert if1.count() == if2.count() > 0
    assert len(glob.glob(os.path.join(store, "attempt-*"))) == 1


def test_large_fits_keep_few_blocks():
    """Each iteration sends a vector to every block with ratings of it, so blocks must not multiply with the rows."""
    assert blocks_for(None, rows=1_000) == blocks_for(None, rows=40_000_000) == 4
    assert blocks_for(None, rows=400_000_000) == 40


def test_vectors_are_sent_to_few_blocks(spark, planted):
    """A user's vector goes to each block of items with ratings of it, an item's to each block of users."""
    model = op.fit_als(planted[0], rank=2, max_iter=1, num_blocks=4)
    assert model.userFactors.rdd.getNumPartitions() == 2
    assert model.itemFactors.rdd.getNumPartitions() == 1
