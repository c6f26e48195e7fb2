"""Top-n unseen restaurants for every cohort user in one distributed plan.

* :func:`recommend` scores blocks of users against blocks of items and keeps
  only each user's best in every meeting of two blocks, so neither side is
  broadcast and the candidates are never sorted or shuffled.
* :func:`candidate_pairs` and :func:`unseen_candidates` return the products
  themselves. They broadcast the catalogue's items after a check of their
  number; a larger catalogue is paired chunk by chunk.
* Ranking runs once per distinct hashed user; user id strings join back
  afterwards, so strings sharing a hash share the list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.functions import java_string_hash
from dinerank.operators.scoring import factor_rank, top_n
from dinerank.operators.sql_parts import COHORT, REGIONAL_ITEMS, USER_HISTORY

# Reference SQL (DuckDB, views named after the tables).
CANDIDATE_PAIRS_SQL = f"""
SELECT c.user_id, c."user", i.item FROM ({COHORT}) c CROSS JOIN ({REGIONAL_ITEMS}) i
"""
EXCLUDE_SEEN_SQL = f"""
SELECT c.user_id, c."user", i.item FROM ({COHORT}) c CROSS JOIN ({REGIONAL_ITEMS}) i
WHERE NOT EXISTS (SELECT 1 FROM ({USER_HISTORY}) h WHERE h."user" = c."user" AND h.item = i.item)
"""

# Largest catalogue broadcast whole: about 8 MB of rank-12 float vectors. The session
# setting below overrides it when no bound is passed explicitly.
DEFAULT_MAX_BROADCAST_ITEMS = 100_000
MAX_BROADCAST_ITEMS_KEY = "spark.dinerank.recommend.maxBroadcastItems"
# Products go through the catalogue in lists of so many items, each for a block of so many users.
LIST_ITEMS = 256
BLOCK_USERS = 100
# Scores that a task works on at a time: 4 MB, which stay close to the processor.
SCORES_AT_ONCE = 1 << 20


def _bound(df: DataFrame, max_items: int | None) -> int:
    if max_items is not None:
        return max_items
    return int(df.sparkSession.conf.get(MAX_BROADCAST_ITEMS_KEY, str(DEFAULT_MAX_BROADCAST_ITEMS)))


def cohort_keys(users: DataFrame) -> DataFrame:
    """``(user_id, user)`` for distinct non-null user id strings."""
    return (
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .withColumn("user", java_string_hash("user_id"))
    )


def catalogue_items(restaurants: DataFrame) -> DataFrame:
    """Distinct hashed items ``(item)`` of a restaurant table."""
    return restaurants.select(java_string_hash("business_id").alias("item")).where(
        F.col("item").isNotNull()
    ).distinct()


def checked_chunks(items: DataFrame, max_items: int) -> list[DataFrame]:
    """The catalogue split into broadcastable chunks that together cover every item.

    The row count is checked first; a catalogue over ``max_items`` rows is cut
    by the item hash into chunks, and the largest chunk is counted too, adding
    chunks until every one holds at most ``max_items`` rows. Each chunk is then
    broadcast on its own.
    """
    n = items.count()
    if n <= max_items:
        return [items]
    chunks = math.ceil(n / max_items)
    while True:
        largest = (
            items.groupBy(F.pmod(F.col("item"), F.lit(chunks)).alias("chunk")).count()
            .agg(F.max("count").alias("largest")).first()["largest"]
        )
        if largest <= max_items:
            break
        chunks = math.ceil(chunks * 1.25) + 1
    return [items.where(F.pmod(F.col("item"), F.lit(chunks)) == c) for c in range(chunks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def candidate_pairs(users: DataFrame, items: DataFrame,
                    max_broadcast_items: int | None = None) -> DataFrame:
    """``(user_id, user, item)``: every cohort user with every distinct catalogue item.

    The result is the full product by definition (users times items rows).
    The item side is broadcast only after its size is checked; a larger
    catalogue is paired chunk by chunk.
    """
    cohort = cohort_keys(users)
    blocks = _user_blocks(cohort)
    parts = [_pairs_by_lists(cohort.withColumn("seen", _none_seen()), chunk, blocks)
             for chunk in checked_chunks(items.select("item").distinct(), _bound(items, max_broadcast_items))]
    return _union(parts)


def _none_seen() -> Column:
    return F.array().cast("array<int>")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _user_blocks(cohort: DataFrame) -> int:
    """Blocks of about ``BLOCK_USERS`` users, but several for each partition."""
    return max(4 * _partitions(cohort), math.ceil(cohort.count() / BLOCK_USERS))


def _pairs_by_lists(users: DataFrame, items: DataFrame, blocks: int) -> DataFrame:
    """``(user_id, user, item)``: ``users`` with all ``items`` that are not in their array ``seen``.

    The users of a block take turns at one short list of items after the other.
    Files find such a list again within a page and store it once; the whole of a large
    catalogue is longer than a page, so that every row would take up space.
    """
    partitions = _partitions(users)
    # Cut from one array, since pages only repeat byte by byte if all lists have the same, even length.
    every = items.agg(F.collect_list(F.struct("item")).alias("every")).where(F.size("every") > 0)
    listed = every.select("every.item", F.explode(F.sequence(F.lit(1), F.size("every"), F.lit(LIST_ITEMS))).alias("start")).select(
        F.slice("item", F.col("start"), LIST_ITEMS).alias("items"))
    blocked = users.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(blocks))).agg(
        F.collect_list(F.struct("user_id", "user", "seen")).alias("block")).select("block").repartition(partitions)
    # Steps that Spark runs as one hold all rows made from a row in memory. ``coalesce`` to the
    # same number of partitions moves nothing, but parts them, so only one list is held at a time.
    turns = blocked.crossJoin(F.broadcast(listed)).coalesce(partitions).select(F.explode("block").alias("u"), "items")
    left = turns.select("u.user_id", "u.user", F.array_except("items", "u.seen").alias("items")).coalesce(partitions)
    return left.select("user_id", "user", F.explode("items").alias("item"))


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidate rows whose hashed ``(user, item)`` is not among ``seen`` pairs."""
    return candidates.join(seen.select("user", "item").distinct(), ["user", "item"], "left_anti").select(
        *candidates.columns
    )


def _users_with_seen(users: DataFrame, seen: DataFrame, chunk: DataFrame) -> DataFrame:
    """Hashed cohort users (with any extra columns) and the chunk's items each has seen.

    A seen set holds items of one broadcast chunk only, so its size is bounded
    by the checked chunk size however active the user is.
    """
    seen_sets = (
        seen.select("user", "item").join(chunk.select("item"), "item", "left_semi")
        .join(users.select("user"), "user", "left_semi")
        .groupBy("user").agg(F.collect_set("item").alias("seen"))
    )
    return users.join(seen_sets, "user", "left").withColumn("seen", F.coalesce("seen", _none_seen()))


def unseen_candidates(users: DataFrame, items: DataFrame, seen: DataFrame,
                      max_broadcast_items: int | None = None) -> DataFrame:
    """``(user_id, user, item)``: candidate pairs minus the pairs in ``seen``.

    Equal to ``exclude_seen(candidate_pairs(users, items), seen)`` but the
    products are built inside user partitions, so they are never shuffled.
    """
    cohort = cohort_keys(users)
    blocks = _user_blocks(cohort)
    parts = [_pairs_by_lists(_users_with_seen(cohort, seen, chunk), chunk, blocks)
             for chunk in checked_chunks(items.select("item").distinct(), _bound(items, max_broadcast_items))]
    return _union(parts)


def recommend(users: DataFrame, items: DataFrame, seen: DataFrame, user_factors: DataFrame,
              item_factors: DataFrame, n: int = 10, rank: int | None = None,
              block_items: int = 20_000, block_users: int = 200_000) -> DataFrame:
    """``(user_id, user, position, item, prediction)``: top ``n`` unseen catalogue items per cohort user.

    ``users`` holds cohort user id strings, ``items`` the catalogue's hashed
    items, ``seen`` hashed ``(user, item)`` pairs to skip. Users or items
    without vectors get no rows; each user gets ``min(n, m)`` rows for ``m``
    scorable unseen items, ties by lower item.

    Blocks of users meet blocks of items, and each meeting keeps the best
    ``n`` of every user; only these short lists are sorted and merged. The
    catalogue is copied once for each block of users, so blocks are as large as a
    task can hold: 200,000 users take some 100 MB.
    """
    rank = rank or factor_rank(item_factors) or 1
    offered = items.select("item").distinct().join(
        item_factors.select(F.col("id").alias("item"), F.col("features").alias("itf")), "item"
    )
    asking = cohort_keys(users).select("user").distinct().join(
        user_factors.select(F.col("id").alias("user"), F.col("features").alias("uf")), "user"
    )

    def best(us: pd.DataFrame, its: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(us, its, n, rank)

    tops = meet_in_blocks(asking, offered, seen, best, "user int, item int, prediction double", block_items, block_users)
    return cohort_keys(users).join(top_n(tops, n), "user").select("user_id", "user", "position", "item", "prediction")


def meet_in_blocks(asking: DataFrame, offered: DataFrame, seen: DataFrame,
                   meet: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                   block_items: int = 20_000, block_users: int = 200_000) -> DataFrame:
    """What ``meet`` returns for every block of users with every block of items.

    ``asking`` has one row per user with its vector ``uf``, ``offered`` one per item
    with its vector ``itf``. The users that ``meet`` gets also have ``seen``: those
    of the block's items that the pairs in ``seen`` name for them, or null.
    """
    partitions = _partitions(asking)
    item_blocks = max(1, math.ceil(offered.count() / block_items))
    # Small cohorts are cut up as well, so that every partition has work.
    user_blocks = max(partitions, math.ceil(asking.count() / block_users))
    item_block = F.pmod(F.hash("item"), F.lit(item_blocks)).alias("item_block")
    user_block = F.pmod(F.hash("user"), F.lit(user_blocks)).alias("user_block")
    skipped = seen.select("user", "item", item_block).groupBy("user", "item_block").agg(
        F.collect_set("item").alias("seen"))
    key = ["user_block", "item_block"]
    # A given number of partitions keeps adaptive execution from merging them.
    asking = (
        asking.select("*", user_block, F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("item_block"))
        .join(skipped, ["user", "item_block"], "left").repartition(partitions, *key)
    )
    offered = offered.select(
        F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("user_block"), item_block, "item", "itf"
    ).repartition(partitions, *key)
    return asking.groupBy(*key).cogroup(offered.groupBy(*key)).applyInPandas(meet, schema)


class BlockScores:
    """Scores of a block of users with a block of items.

    The matrix product of a few users at a time is fast, but rounded. Every score is off by
    less than ``margin`` of its user, so only scores that close to a limit have to be summed exactly.
    """

    def __init__(self, users: pd.DataFrame, items: pd.DataFrame, rank: int):
        items = items.sort_values("item")
        self.ids = items["item"].to_numpy()
        self.items = np.stack(items["itf"].to_numpy()).astype(np.float64)[:, :rank]
        self.users = np.stack(users["uf"].to_numpy()).astype(np.float64)[:, :rank]
        self.seen = users["seen"].to_numpy()
        lengths = np.sqrt((self.items**2).sum(axis=1).max() * (self.users**2).sum(axis=1))
        self.margin = (rank + 4) * float(np.finfo(np.float32).eps) * lengths + float(np.finfo(np.float32).tiny)

    def exact(self, users: np.ndarray | int, items: np.ndarray) -> np.ndarray:
        """The scores of pairs of places, summed in the order of ``dot``, so that both give the same doubles."""
        return np.cumsum(self.users[users] * self.items[items], axis=1)[:, -1]

    def parts(self, skipped: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first user, rounded scores, number of items left) for some users at a time; items seen score ``skipped``."""
        items = self.items.T.astype(np.float32)
        step = max(1, SCORES_AT_ONCE // len(self.ids))
        for first in range(0, len(self.users), step):
            scores = self.users[first : first + step].astype(np.float32) @ items
            seen = [np.empty(0, dtype=self.ids.dtype) if s is None else np.asarray(s) for s in self.seen[first : first + step]]
            rows, seen = np.repeat(np.arange(len(seen)), [len(s) for s in seen]), np.concatenate(seen)
            at = np.minimum(np.searchsorted(self.ids, seen), len(self.ids) - 1)
            known = self.ids[at] == seen
            scores[rows[known], at[known]] = skipped
            yield first, scores, len(self.ids) - np.bincount(rows[known], minlength=len(scores))


def best_of_block(users: pd.DataFrame, items: pd.DataFrame, n: int, rank: int) -> pd.DataFrame:
    """The ``n`` best unseen items of each user, ties by lower item."""
    found = [pd.DataFrame({"user": [], "item": [], "prediction": []})]
    if len(users) and len(items):
        block, names = BlockScores(users, items, rank), users["user"].to_numpy()
        for first, scores, _ in block.parts(-np.inf):
            limit = np.full(len(scores), -np.inf)
            if scores.shape[1] > n:
                limit = np.partition(scores, -n, axis=1)[:, -n] - 2 * block.margin[first : first + len(scores)]
            rows, at = np.nonzero((scores >= limit[:, None].astype(np.float32)) & (scores > -np.inf))
            exact = block.exact(first + rows, at)
            order = np.lexsort((at, -exact, rows))
            starts = np.searchsorted(rows, rows)
            best = order[np.arange(len(rows)) - starts < n]
            found.append(pd.DataFrame({"user": names[first + rows[best]], "item": block.ids[at[best]], "prediction": exact[best]}))
    return pd.concat(found[1:] or found)


def attach_item_names(recs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``business_id`` and ``name`` from the item dictionary to each recommendation."""
    return recs.join(dictionary.select("item", "business_id", "name"), "item")


def backtest(recs: DataFrame, actuals: DataFrame) -> DataFrame:
    """Adds ``actual``: the stars the user later gave the item, else null.

    Every recommendation row stays exactly once (``actuals`` has one row per
    hashed pair).
    """
    return recs.join(actuals.select("user", "item", "actual"), ["user", "item"], "left")


def backtest_summary(backtested: DataFrame) -> DataFrame:
    """One row summarising a backtest: how many recommendations were later rated.

    ``n_users`` distinct users with recommendations, ``n_recommendations``
    rows, ``n_hits`` rows with a later rating, ``hit_rate`` their share,
    ``mean_actual`` the mean later rating of hits and ``hit_rmse`` the root
    mean squared error of predictions on hits (null without hits).
    """
    hit = F.col("actual").isNotNull()
    err2 = F.pow(F.col("prediction") - F.col("actual"), 2)
    totals = backtested.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_recommendations"),
        F.count_if(hit).alias("n_hits"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.when(hit, err2)).alias("mse"),
    )
    return totals.select(
        "n_users",
        "n_recommendations",
        "n_hits",
        F.when(F.col("n_recommendations") > 0, F.col("n_hits") / F.col("n_recommendations")).alias("hit_rate"),
        "mean_actual",
        F.sqrt("mse").alias("hit_rmse"),
    )
