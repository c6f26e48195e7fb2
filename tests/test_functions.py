"""Column functions: id hashes, signed buckets and row predicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerank.functions import in_history, in_holdout, in_region, is_restaurant, java_string_hash, signed_bucket

# Known Java String.hashCode values, with the bucket of each (remainder by 10 keeping the sign).
HASH_VECTORS = [
    ("", 0, 0),
    ("a", 97, 7),
    ("Aa", 2112, 2),
    ("BB", 2112, 2),
    ("hello", 99162322, 2),
    ("polygenelubricants", -2147483648, -8),
    ("café", 3045921, 1),
    ("\U0001F600", 1772899, 9),
]


@pytest.mark.parametrize("method", ["reflect", "sql"])
def test_java_string_hash_vectors(spark, method):
    df = spark.createDataFrame([(s,) for s, _, _ in HASH_VECTORS] + [(None,)], "s string")
    rows = df.select("s", java_string_hash("s", method).alias("h")).collect()
    got = {r["s"]: r["h"] for r in rows}
    for s, h, _ in HASH_VECTORS:
        assert got[s] == h, s
    assert got[None] is None


def test_hash_methods_agree_on_tables(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet").select("user_id", "text")
    both = reviews.select(
        java_string_hash("user_id", "reflect").alias("a"), java_string_hash("user_id", "sql").alias("b"),
        java_string_hash("text", "reflect").alias("c"), java_string_hash("text", "sql").alias("d"),
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b")) | ~F.col("c").eqNullSafe(F.col("d"))).count() == 0


def test_signed_bucket_keeps_sign(spark):
    df = spark.createDataFrame([(h,) for _, h, _ in HASH_VECTORS] + [(-100,), (None,)], "h int")
    got = [r["b"] for r in df.select(signed_bucket("h", 10).alias("b")).collect()]
    assert got == [b for _, _, b in HASH_VECTORS] + [0, None]
    raw = [r["b"] for r in df.select(signed_bucket("h", None).alias("b")).collect()]
    assert raw[-2] == -100


def test_is_restaurant_whole_lowercased_elements(spark):
    cases = [
        (None, False), ([], False), (["Fast Food"], False), (["FOOD"], True), ([None], False),
        ([None, "Restaurants"], True), ([" Restaurants"], False), (["Restaurant"], False),
        (["restaurants "], False), (["Food Trucks", "Bars"], False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "categories array<string>")
    got = [r["r"] for r in df.select(is_restaurant("categories").alias("r")).collect()]
    assert got == [e for _, e in cases]


def test_in_region_is_exact(spark):
    df = spark.createDataFrame([("NJ",), ("nj",), ("NJ ",), ("PA",), (None,)], "state string")
    got = [r["r"] for r in df.select(in_region("state").alias("r")).collect()]
    assert got == [True, False, False, False, None]
    assert [r["state"] for r in df.where(in_region("state")).collect()] == ["NJ"]


def test_periods(spark):
    dates = ["2015-12-31", "2016-01-01", "2017-12-31", "2018-01-01", "2016/05/01", "2015/03/01", "20", None]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    rows = df.select(in_history("date").alias("h"), in_holdout("date").alias("o")).collect()
    assert [bool(r["h"]) for r in rows] == [True, False, False, True, False, True, False, False]
    assert [bool(r["o"]) for r in rows] == [False, True, True, False, True, False, False, False]
    assert rows[-1]["h"] is None and rows[-1]["o"] is None


def test_deterministic_hash_works_inside_aggregates(spark):
    df = spark.createDataFrame([("Aa",), ("BB",), ("aa",), (None,)], "s string")
    row = df.agg(F.count_distinct(java_string_hash("s", "sql")).alias("n"),
                 F.max(java_string_hash(F.upper("s"), "sql")).alias("m")).first()
    assert row["n"] == 2
    assert row["m"] == 2112
