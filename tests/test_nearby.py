"""The nearest places on the sphere."""

from __future__ import annotations

import math
import random

import pytest

from dinerank import operators as op
from dinerank.operators import nearby
from dinerank.plans import production
from tests.oracle import compare


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_nearby_restaurants_match_sql(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    problem = compare(production.nearby_restaurants(spark, tables_dir), tables_dir, nearby.NEARBY_RESTAURANTS_SQL)
    assert problem is None, problem


@pytest.mark.parametrize("crowd", [500, 3])
def test_neighbours_equal_all_pairs(spark, crowd):
    rng = random.Random(9)
    at = [(40 + rng.gauss(0, 0.01), -74 + rng.gauss(0, 0.01)) for _ in range(60)]          # a town
    at += [(40.0, -74.0)] * 15 + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)]
    at += [(10.0, 180.0), (10.0, -180.0), (10.0, -179.999), (90.0, 5.0), (90.0, 120.0), (-90.0, 0.0), (0.0, 0.0), (-0.0, 0.0)]
    places = [(f"p{i:03}", f"name {i}", *p) for i, p in enumerate(at)]
    odd = [("n1", "x", None, 1.0), ("n2", "x", 91.0, 0.0), ("n3", "x", 0.0, float("nan")), (None, "x", 0.0, 0.0), places[0]]
    df = spark.createDataFrame(places + odd, "business_id string, name string, latitude double, longitude double")

    def distance(a, b):
        (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
        h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
        return round(2 * 6371000 * math.asin(math.sqrt(min(h, 1))))

    expected = []
    for a in places:
        near = sorted((distance(a, b), b[0], b[1]) for b in places if b is not a)[:10]
        expected += [(a[0], k + 1, i, name, d) for k, (d, i, name) in enumerate(near)]
    assert sorted(map(tuple, op.nearby_places(df, crowd=crowd).collect())) == expected


def test_few_places_get_few_neighbours(spark):
    df = spark.createDataFrame([("a", "A", 0.0, 0.0), ("b", None, 0.0, 180.0)], "business_id string, name string, latitude double, longitude double")
    assert sorted(map(tuple, op.nearby_places(df).collect())) == [("a", 1, "b", None, 20015087), ("b", 1, "a", "A", 20015087)]
    assert op.nearby_places(df.limit(0)).count() == 0


def test_pairs_are_spread_over_partitions(spark, monkeypatch):
    """A few small rows make many pairs, so their partitions must not be merged by size."""
    plans, write = [], nearby.write_table
    monkeypatch.setattr(nearby, "write_table", lambda df, path: (
        plans.append((path, df._jdf.queryExecution().executedPlan().toString())), write(df, path))[1])
    places = spark.range(60).selectExpr("cast(id as string) business_id", "'x' name", "40 + id / 100 latitude", "-74 + id / 90 longitude")
    assert nearby.nearby_places(places).count() == 600
    searches = [plan for path, plan in plans if "/side-" in path]
    assert searches and all("REPARTITION_BY_NUM" in plan for plan in searches)
