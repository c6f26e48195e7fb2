"""Restaurants that the same people rate.

The number of common raters of all pairs is a sparse product. Most users rated few
places and are paired place by place, with partial sums before the shuffle. A very
active user would give the square of all their places; such users are left out there
and become columns of 0/1 matrices, which blocks of restaurants multiply in numpy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.operators.sql_parts import IS_REGIONAL, IS_RESTAURANT
from dinerank.plans.writes import run_folder, write_table

# Reference SQL (DuckDB, views named after the tables).
SIMILAR_RESTAURANTS_SQL = f"""
WITH places AS (
  SELECT business_id, min(name) AS name FROM businesses WHERE {IS_RESTAURANT} AND {IS_REGIONAL} GROUP BY business_id),
raters AS (
  SELECT DISTINCT user_id, business_id FROM reviews
  WHERE user_id IS NOT NULL AND stars IS NOT NULL AND business_id IN (SELECT business_id FROM places)),
sizes AS (SELECT business_id, count(*) AS n FROM raters GROUP BY business_id),
pairs AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS n_shared
  FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY a.business_id, b.business_id),
scored AS (
  SELECT p.*, n_shared / (s.n + t.n - n_shared) AS similarity
  FROM pairs p JOIN sizes s ON s.business_id = p.business_id JOIN sizes t ON t.business_id = p.similar_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_shared DESC, similar_id) AS position
  FROM scored)
SELECT r.business_id, CAST(position AS INT) AS position, similar_id, name AS similar_name, n_shared, similarity
FROM ranked r JOIN places p ON p.business_id = r.similar_id WHERE position <= 10
"""

# Users with more places than this are very active.
ACTIVE_PLACES = 1_000
# Restaurants in a block, and very active users in a matrix, so that a product takes some 50 MB.
BLOCK_PLACES = 2_048
MATRIX_USERS = 2_048


def similar_restaurants(ratings: DataFrame, places: DataFrame, n: int = 10, active_places: int = ACTIVE_PLACES,
                        block_places: int = BLOCK_PLACES) -> DataFrame:
    """The ``n`` places whose raters overlap most with those of each place.

    ``ratings`` holds (user_id, business_id, stars), ``places`` (business_id, name).
    Similarity is the number of common raters divided by the number of people who
    rated at least one of the two. Returns (business_id, position, similar_id,
    similar_name, n_shared, similarity); ties go to more common raters, then the
    lower similar_id. Places without a common rater get no rows. Repeated rows
    change nothing; ratings without user or stars do not count.
    """
    folder = run_folder(places.sparkSession, "similar_restaurants")
    # Numbers in the order of the ids, written once, so that they stay the same.
    numbered = write_table(
        places.where("business_id IS NOT NULL").groupBy("business_id").agg(F.min("name").alias("name"))
        .orderBy("business_id").withColumn("place", F.monotonically_increasing_id()), f"{folder}/places")
    raters = ratings.where("user_id IS NOT NULL AND stars IS NOT NULL").join(
        numbered.select("business_id", "place"), "business_id").select("user_id", "place").distinct()
    raters = write_table(raters, f"{folder}/raters")
    active = raters.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > active_places)
    active = write_table(active.select("user_id", F.monotonically_increasing_id().alias("column")), f"{folder}/active")

    rated_by_active = raters.join(active, "user_id").groupBy("place").agg(F.collect_list("column").alias("columns"))
    sizes = raters.groupBy("place").agg(F.count("*").alias("raters"))
    dense = write_table(rated_by_active.join(sizes, "place"), f"{folder}/dense")
    blocks = max(1, math.ceil(dense.count() / block_places))

    known = sizes.join(dense.select("place", F.lit(True).alias("dense")), "place", "left")
    others = raters.join(active, "user_id", "left_anti").join(known, "place").select(
        "user_id", F.struct("place", "raters", F.coalesce("dense", F.lit(False)).alias("dense")).alias("p"))
    pairs = (
        others.withColumnRenamed("p", "a").join(others.withColumnRenamed("p", "b"), "user_id").where("a.place < b.place")
        .groupBy("a", "b").agg(F.count("*").alias("n_shared"))
    )
    # Where very active users rated both places, the blocks add their share.
    both = F.col("a.dense") & F.col("b.dense")
    some_active = not active.isEmpty()
    if some_active:
        pairs = write_table(pairs, f"{folder}/pairs")
    found = pairs.where(~both).select(F.explode(F.array(_pair("a", "b"), _pair("b", "a"))).alias("pair")).select("pair.*")
    if some_active:
        found = found.unionByName(_best_of_blocks(pairs.where(both), dense, blocks, n))

    order = Window.partitionBy("place").orderBy(F.desc("similarity"), F.desc("n_shared"), "similar")
    best = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    names = numbered.select(F.col("place").alias("similar"), F.col("business_id").alias("similar_id"),
                            F.col("name").alias("similar_name"))
    return best.join(numbered.select("place", "business_id"), "place").join(names, "similar").select(
        "business_id", "position", "similar_id", "similar_name", "n_shared", "similarity")


def _pair(one: str, other: str) -> Column:
    either = F.col(f"{one}.raters") + F.col(f"{other}.raters") - F.col("n_shared")
    return F.struct(F.col(f"{one}.place").alias("place"), F.col(f"{other}.place").alias("similar"), "n_shared",
                    (F.col("n_shared") / either).alias("similarity"))


def _best_of_blocks(pairs: DataFrame, dense: DataFrame, blocks: int, n: int) -> DataFrame:
    """(place, similar, n_shared, similarity): each place's best ``n`` in every block of places.

    ``pairs`` has the common raters who are not very active. Every two blocks meet once.
    """

    def block(place: str) -> Column:
        return F.pmod(F.hash(place), F.lit(blocks))

    key = ["first", "second"]
    own = dense.withColumn("own", block("place"))
    members = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "place", "raters", "columns")
    counted = pairs.select(F.least(block("a.place"), block("b.place")).alias("first"),
                           F.greatest(block("a.place"), block("b.place")).alias("second"),
                           F.col("a.place").alias("a"), F.col("b.place").alias("b"), "n_shared")

    def best(places: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        return best_of_meeting(places.sort_values("place"), counts, n)

    return members.groupBy(*key).cogroup(counted.groupBy(*key)).applyInPandas(
        best, "place long, similar long, n_shared long, similarity double")


def best_of_meeting(places: pd.DataFrame, counts: pd.DataFrame, n: int) -> pd.DataFrame:
    """The best partners of all places across two blocks, or within one; ``places`` come in ascending order."""
    first = (places["own"] == places["first"]).to_numpy()
    sides = [places[first], places[~first]] if (places["first"] != places["second"]).any() else [places, places]
    ids = [side["place"].to_numpy() for side in sides]
    raters = [side["raters"].to_numpy() for side in sides]
    columns = [np.concatenate(side["columns"].to_numpy()) if len(side) else np.empty(0, np.int64) for side in sides]
    rows = [np.repeat(np.arange(len(side)), side["columns"].map(len)) for side in sides]
    users = np.intersect1d(*columns)
    shared = np.zeros((len(ids[0]), len(ids[1])))
    for low in range(0, len(users), MATRIX_USERS):
        part = users[low : low + MATRIX_USERS]
        rated = []
        for side in (0, 1):
            at = np.minimum(np.searchsorted(part, columns[side]), len(part) - 1)
            inside = part[at] == columns[side]
            rated.append(np.zeros((len(ids[side]), len(part)), dtype=np.float32))
            rated[side][rows[side][inside], at[inside]] = 1
        shared += rated[0] @ rated[1].T
    for one, other in (("a", "b"), ("b", "a")):
        # Each pair lies one way round across two blocks, and both ways within one.
        if len(ids[0]) and len(ids[1]):
            left, right = (np.minimum(np.searchsorted(ids[s], counts[c]), len(ids[s]) - 1) for s, c in ((0, one), (1, other)))
            fits = (ids[0][left] == counts[one].to_numpy()) & (ids[1][right] == counts[other].to_numpy())
            shared[left[fits], right[fits]] += counts["n_shared"].to_numpy()[fits]
    found = []
    for (own, others), (n_own, n_others), table in zip((ids, ids[::-1]), (raters, raters[::-1]), (shared, shared.T)):
        for i, place in enumerate(own):
            at = np.flatnonzero((table[i] > 0) & (others != place))
            common = table[i, at]
            similarity = common / (n_own[i] + n_others[at] - common)
            if len(at) > n:
                near = similarity >= np.partition(similarity, len(at) - n)[len(at) - n]
                at, common, similarity = at[near], common[near], similarity[near]
            top = np.lexsort((others[at], -common, -similarity))[:n]
            found.append(pd.DataFrame({"place": place, "similar": others[at[top]], "n_shared": common[top].astype(np.int64),
                                       "similarity": similarity[top]}))
        if sides[0] is sides[1]:
            break
    return pd.concat(found) if found else pd.DataFrame({"place": [], "similar": [], "n_shared": [], "similarity": []})
