"""Connected components by alternating star contractions, as DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component): the smallest id that each id of an edge can reach.

    Each pass first ties the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until all edges point at the smallest id
    of their component; the number of passes grows with the logarithm of the
    component's size. Hubs cost one minimum each, which is aggregated before the
    shuffle. Every pass is checkpointed. Edges with a null end, loops and
    repeated edges are ignored; ids without edges do not appear.
    """
    ends = [F.col(left).alias("a"), F.col(right).alias("b")]
    links = _edges(edges.select(*ends).where(F.col("a") != F.col("b"))).checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges from the larger id a to the smaller id b."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    return _edges(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _edges(moved.unionByName(lowest.withColumnRenamed("low", "b")))
