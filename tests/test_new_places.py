"""New places for people who like places of the same kind."""

from __future__ import annotations

import random

import pytest

from dinerank import operators as op
from dinerank.operators import new_places
from dinerank.plans import production
from tests.oracle import compare


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_new_places_match_sql(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    problem = compare(production.recommend_new_places(spark, tables_dir), tables_dir, new_places.RECOMMEND_NEW_PLACES_SQL)
    assert problem is None, problem


@pytest.mark.parametrize("block_sets", [5_000, 4])
def test_places_equal_a_plain_count(spark, block_sets):
    rng = random.Random(7)
    kinds = ["Food", "Thai", "thai", "Bar", "Cafe", None, " Bar"]
    places = {f"p{i:02}": [rng.choice(kinds) for _ in range(rng.randint(0, 4))] for i in range(60)}
    places["p59"] = None
    sets = {p: {c.lower() for c in found or [] if c} for p, found in places.items()}
    rated = [(f"u{rng.randrange(6)}", f"p{rng.randrange(30):02}", float(rng.randint(1, 5))) for _ in range(80)]
    table = spark.createDataFrame([(p, p.upper(), found) for p, found in places.items()], "business_id string, name string, categories array<string>")
    found = op.recommend_new_places(spark.createDataFrame(rated, "user_id string, business_id string, stars double"), table,
                                    table.where("business_id >= 'p30'"), block_sets=block_sets).collect()
    expected = []
    for user in sorted({u for u, *_ in rated}):
        scored = []
        for p in sorted(places)[30:]:
            weights = [(len(sets[q] & sets[p]), stars) for u, q, stars in rated if u == user]
            if n := sum(w for w, _ in weights):
                scored.append((-sum(w * s for w, s in weights) / n, -n, p))
        expected += [(user, i + 1, p, p.upper(), -m, -n) for i, (m, n, p) in enumerate(sorted(scored)[:10])]
    assert sorted(map(tuple, found)) == expected
