"""Circles of friends: people linked by friendships that common friends confirm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.operators.components import connected_components
from dinerank.plans.writes import run_folder, write_table

# Reference SQL (DuckDB, views named after the tables).
FRIEND_COMMUNITIES_SQL = """
WITH RECURSIVE lists AS (SELECT user_id AS a, unnest(friends) AS b FROM users),
friends AS (SELECT a, b FROM lists WHERE a <> b UNION SELECT b, a FROM lists WHERE a <> b),
close AS (
  SELECT f.a, f.b FROM friends f JOIN friends g ON g.a = f.a JOIN friends h ON h.a = f.b AND h.b = g.b
  GROUP BY f.a, f.b HAVING count(*) >= 2),
everyone AS (SELECT user_id FROM users UNION SELECT b FROM lists WHERE b IS NOT NULL),
reached AS (SELECT user_id, user_id AS other FROM everyone UNION SELECT r.user_id, c.b FROM reached r JOIN close c ON c.a = r.other),
circles AS (SELECT user_id, min(other) AS community FROM reached GROUP BY user_id)
SELECT user_id, community, count(*) OVER (PARTITION BY community) AS n_members FROM circles
"""


def common_friends(friends: DataFrame) -> DataFrame:
    """(a, b, n): how many friends the two ends of each friendship share, where there are any.

    ``friends`` has each pair once. Triangles are found from their end with the fewest
    friends: each person then points at few others, even one whom everybody knows.
    """
    ends = friends.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    rank_a, rank_b = (ends.select(F.col("id").alias(c), F.struct("n", "id").alias(f"rank_{c}")) for c in "ab")
    ranked = friends.join(rank_a, "a").join(rank_b, "b")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    pointed = write_table(ranked.select(low.alias("low"), high.alias("high")), f"{run_folder(friends.sparkSession, 'friends')}/pointed")
    corners = pointed.withColumnRenamed("high", "middle").join(pointed, "low").where("middle < high")
    sides = pointed.select(F.col("low").alias("middle"), "high")
    triangles = corners.join(sides, ["middle", "high"]).select(F.explode(F.array(
        *[F.struct(F.least(f"{p}.id", f"{q}.id").alias("a"), F.greatest(f"{p}.id", f"{q}.id").alias("b"))
          for p, q in (("low", "middle"), ("low", "high"), ("middle", "high"))])).alias("side"))
    return triangles.groupBy("side.a", "side.b").agg(F.count("*").alias("n"))


def friend_communities(users: DataFrame, min_common: int = 2) -> DataFrame:
    """(user_id, community, n_members) of everyone in ``users`` (user_id, friends) or in a list of friends.

    Two people are friends if either lists the other, and close if they share
    ``min_common`` friends. A circle holds all who are linked by close friendships;
    ``community`` is its lowest user_id. Others are a circle of their own. Nulls,
    repeats and people's own ids in the lists add nothing.
    """
    listed = users.select("user_id", F.explode("friends").alias("friend")).where("friend IS NOT NULL")
    friends = listed.where("user_id != friend").select(F.least("user_id", "friend").alias("a"), F.greatest("user_id", "friend").alias("b"))
    close = common_friends(friends.distinct()).where(F.col("n") >= min_common)
    circles = connected_components(close, "a", "b").select(F.col("id").alias("user_id"), "component")
    everyone = users.select("user_id").where("user_id IS NOT NULL").union(listed.select("friend")).distinct()
    found = everyone.join(circles, "user_id", "left").withColumn("community", F.coalesce("component", "user_id"))
    sizes = found.groupBy("community").agg(F.count("*").alias("n_members"))
    return found.join(sizes, "community").select("user_id", "community", "n_members")
