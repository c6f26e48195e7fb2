"""The id hash equals a brute-force Java String.hashCode on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from dinerank.functions import java_string_hash, signed_bucket


def java_hash(s: str) -> int:
    """Brute force: h = 31*h + unit over UTF-16 code units, wrapped to signed 32 bits."""
    data = s.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_remainder(h: int, m: int) -> int:
    r = abs(h) % m
    return -r if h < 0 else r


TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=40)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_hash_and_bucket_match_brute_force(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select(
        "s",
        java_string_hash("s", "reflect").alias("a"),
        java_string_hash("s", "sql").alias("b"),
        signed_bucket(java_string_hash("s"), 10).alias("bucket"),
    ).collect()
    for r in rows:
        expected = java_hash(r["s"])
        assert r["a"] == expected and r["b"] == expected, r["s"]
        assert r["bucket"] == java_remainder(expected, 10)
