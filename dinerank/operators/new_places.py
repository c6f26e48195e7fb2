"""Places that nobody has rated yet, for people who like places of the same kind.

Places with the same categories suit a user equally well, so users are compared with
sets of categories. Blocks of users meet blocks of sets as matrices in numpy, since
nearly all restaurants share a category and joining on it would pair everything.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.operators.sql_parts import IS_HISTORY, IS_HOLDOUT, IS_REGIONAL, IS_RESTAURANT
from dinerank.operators.upserts import CATALOGUE_REFRESH_SQL

# Reference SQL (DuckDB, views named after the tables).
RECOMMEND_NEW_PLACES_SQL = f"""
WITH catalogue AS ({CATALOGUE_REFRESH_SQL}),
places AS (SELECT *, {IS_REGIONAL} AS regional FROM catalogue WHERE {IS_RESTAURANT}),
rated AS (SELECT r.*, p.regional FROM (SELECT DISTINCT * FROM reviews) r JOIN places p USING (business_id) WHERE user_id IS NOT NULL),
cohort AS (SELECT DISTINCT user_id FROM rated WHERE regional AND {IS_HISTORY}
           AND user_id IN (SELECT user_id FROM rated WHERE regional AND {IS_HOLDOUT})),
ratings AS (SELECT * FROM rated WHERE stars IS NOT NULL),
kinds AS (SELECT DISTINCT business_id, lower(c) AS category FROM (SELECT business_id, unnest(categories) AS c FROM places) k WHERE c IS NOT NULL),
fresh AS (SELECT business_id, name FROM places WHERE regional AND is_open = 1 AND business_id NOT IN (SELECT business_id FROM ratings)),
profiles AS (SELECT user_id, category, count(*) AS n, sum(stars) AS total
             FROM ratings JOIN kinds USING (business_id) WHERE user_id IN (SELECT user_id FROM cohort) GROUP BY user_id, category),
scored AS (SELECT user_id, f.business_id, f.name, sum(total) / sum(n) AS prediction, CAST(sum(n) AS BIGINT) AS n_shared
           FROM fresh f JOIN kinds USING (business_id) JOIN profiles USING (category) GROUP BY user_id, f.business_id, f.name)
SELECT user_id, CAST(position AS INT) AS position, business_id, name, prediction, n_shared
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, n_shared DESC, business_id) AS position FROM scored) s
WHERE position <= 10
"""

# Sets and users that one task compares at a time, and users in a matrix.
BLOCK_SETS, BLOCK_USERS, MATRIX_USERS = 5_000, 50_000, 500


def recommend_new_places(ratings: DataFrame, catalogue: DataFrame, fresh: DataFrame, n: int = 10, block_sets: int = BLOCK_SETS,
                         block_users: int = BLOCK_USERS) -> DataFrame:
    """The ``n`` places of ``fresh`` that suit each user in ``ratings`` best.

    ``ratings`` holds (user_id, business_id, stars), the other two (business_id, name,
    categories) with one row per place. A rating weighs as much as the rated and the
    new place share categories, lower-cased and without nulls; ``prediction`` is the
    weighted mean of the user's stars and ``n_shared`` the sum of the weights. Returns
    (user_id, position, business_id, name, prediction, n_shared); ties go to
    more shared categories, then the lower business_id.
    """
    kinds = F.array_sort(F.array_distinct(F.filter(F.transform("categories", F.lower), lambda c: c.isNotNull())))
    profiles = (
        ratings.join(catalogue.select("business_id", F.explode(kinds).alias("category")), "business_id")
        .groupBy("user_id", "category").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
        .groupBy("user_id").agg(F.collect_list("category").alias("categories"), F.collect_list("n").alias("n"),
                                F.collect_list("total").alias("total"))
    )
    # Of places with the same categories only the first ones can be among the best.
    lowest = Window.partitionBy("kinds").orderBy("business_id")
    sets = fresh.select("business_id", kinds.alias("kinds")).where(F.size("kinds") > 0).withColumn(
        "k", F.row_number().over(lowest)).where(F.col("k") <= n).groupBy("kinds").agg(F.collect_list("business_id").alias("ids"))
    set_blocks = max(1, math.ceil(sets.count() / block_sets))
    user_blocks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(profiles.count() / block_users))
    key = ["user_block", "set_block"]

    def every(blocks: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    asking = profiles.select("*", F.pmod(F.hash("user_id"), F.lit(user_blocks)).alias("user_block"), every(set_blocks, "set_block"))
    offered = sets.select("*", F.pmod(F.hash("kinds"), F.lit(set_blocks)).alias("set_block"), every(user_blocks, "user_block"))

    def best(users: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        return best_of_sets(users, offers, n)

    found = asking.groupBy(*key).cogroup(offered.groupBy(*key)).applyInPandas(
        best, "user_id string, business_id string, prediction double, n_shared long")
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.desc("n_shared"), "business_id")
    top = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return top.join(fresh.select("business_id", "name"), "business_id").select(
        "user_id", "position", "business_id", "name", "prediction", "n_shared")


def best_of_sets(users: pd.DataFrame, offers: pd.DataFrame, n: int) -> pd.DataFrame:
    """Each user's best places among those of some sets of categories."""
    rows = []
    if len(users) and len(offers):
        numbers = {c: i for i, c in enumerate(sorted({c for kinds in offers["kinds"] for c in kinds}))}
        member = np.zeros((len(numbers), len(offers)))
        for j, kinds in enumerate(offers["kinds"]):
            member[[numbers[c] for c in kinds], j] = 1
        ids = [list(found) for found in offers["ids"]]
        for low in range(0, len(users), MATRIX_USERS):
            part = users.iloc[low : low + MATRIX_USERS]
            counts, totals = np.zeros((2, len(part), len(numbers)))
            for i, profile in enumerate(part.itertuples()):
                for category, count, total in zip(profile.categories, profile.n, profile.total):
                    if category in numbers:
                        counts[i, numbers[category]], totals[i, numbers[category]] = count, total
            shared, weighted = counts @ member, totals @ member
            for user, number, total in zip(part["user_id"], shared, weighted):
                at = np.flatnonzero(number)
                mean = total[at] / number[at]
                order = np.lexsort((-number[at], -mean))
                # Sets as good as the last one that fits compete by the ids of their places.
                last = order[min(n, len(order)) - 1] if len(order) else 0
                good = [k for k in order if (mean[k], number[at[k]]) >= (mean[last], number[at[last]])]
                places = sorted((-mean[k], -number[at[k]], i) for k in good for i in ids[at[k]])[:n]
                rows += [(user, i, -m, -int(c)) for m, c, i in places]
    return pd.DataFrame(rows, columns=["user_id", "business_id", "prediction", "n_shared"])
