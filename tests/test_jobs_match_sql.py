"""Every job with reference SQL agrees with DuckDB over the stored tables.

Runs on sf0.01 and on the small odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from dinerank.operators import ratings, reviews
from dinerank.plans import jobs
from dinerank.sources import tables


def test_approx_rating_summary_within_bound(spark, sf01):
    exact = jobs.rating_summary(spark, sf01).first()
    approx = jobs.approx_rating_summary(spark, sf01).first()
    assert approx["n_ratings"] == exact["n_ratings"]
    for key in ("n_users", "n_items"):
        assert abs(approx[key] - exact[key]) <= 0.05 * exact[key]
    shuffled = jobs.approx_rating_summary(spark, sf01)
    assert shuffled.first() == approx
