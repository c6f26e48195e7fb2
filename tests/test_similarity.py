"""Restaurants with common raters."""

from __future__ import annotations

import random

import pytest

from dinerank import operators as op
from dinerank.operators import similarity
from dinerank.plans import production
from dinerank.plans.inputs import ReviewInputs
from tests.oracle import compare


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_similar_restaurants_match_sql(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    problem = compare(production.similar_restaurants(spark, tables_dir), tables_dir, similarity.SIMILAR_RESTAURANTS_SQL)
    assert problem is None, problem


def test_blocks_of_very_active_users_change_nothing(spark, sf01):
    inputs = ReviewInputs(spark, sf01)
    found = op.similar_restaurants(inputs.reviews, inputs.regional_restaurants, active_places=3, block_places=9)
    problem = compare(found, sf01, similarity.SIMILAR_RESTAURANTS_SQL)
    assert problem is None, problem


@pytest.mark.parametrize("active_places, block_places", [(1000, 2048), (4, 2048), (4, 5), (0, 7)])
def test_overlaps_equal_all_pairs(spark, active_places, block_places):
    rng = random.Random(4)
    places = [f"p{i:02}" for i in range(25)]
    raters = {p: {f"u{rng.randrange(40)}" for _ in range(rng.randint(0, 12))} | {"all"} for p in places[:-2]}
    raters |= {places[-2]: {"alone"}, places[-1]: set()}
    rows = [(u, p, 3.0) for p, users in raters.items() for u in users] * 2 + [(None, "p01", 1.0), ("alone", "p01", None)]
    found = op.similar_restaurants(
        spark.createDataFrame(rows, "user_id string, business_id string, stars double").repartition(3),
        spark.createDataFrame([(p, None if p == "p03" else p.upper()) for p in places] * 2, "business_id string, name string"),
        active_places=active_places, block_places=block_places).collect()
    expected = []
    for p in places:
        scored = sorted((-len(raters[p] & raters[q]) / len(raters[p] | raters[q]), -len(raters[p] & raters[q]), q)
                        for q in places if p != q and raters[p] & raters[q])
        expected += [(p, i + 1, q, None if q == "p03" else q.upper(), -n, -s) for i, (s, n, q) in enumerate(scored[:10])]
    assert sorted(map(tuple, found)) == expected
