"""Versions of businesses over made-up deliveries."""

from __future__ import annotations

import datetime as dt

from dinerank import operators as op
from tests.builders import business, businesses_df

DAY = [dt.datetime(2018, 7, d) for d in range(1, 10)]


def test_reviews_find_the_version_valid_on_arrival(spark):
    catalogue = businesses_df(spark, [business("a", "Old"), business("a", "Old"), business("quiet", None)])
    delivered = spark.createDataFrame(
        [(1, DAY[2], "a", "Lost", 1.0, 1, 1), (2, DAY[2], "a", "New", 2.0, 1, 1), (3, DAY[5], "a", "New", 2.0, 1, 1),
         (4, DAY[0], "b", "B", 3.0, 1, 0), (5, DAY[0], None, "no id", 3.0, 1, 0)],
        "line_no long, delivered_at timestamp, business_id string, name string, stars double, review_count long, is_open long")
    arrivals = spark.createDataFrame(
        [("a", "r1", DAY[0]), ("a", "r1", DAY[1]), ("a", "r1", DAY[2]), ("a", "r2", DAY[8]), ("other", "r3", DAY[1])],
        "business_id string, review_id string, arrived_at timestamp")
    found = op.catalogue_history(catalogue, delivered, arrivals).select("business_id", "version", "valid_from", "valid_to", "name", "n_reviews")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("a", 1, None, DAY[2], "Old", 1), ("a", 2, DAY[2], DAY[5], "New", 1), ("a", 3, DAY[5], None, "New", 1),
        ("b", 1, DAY[0], None, "B", 0), ("quiet", 1, None, None, None, 0)]
