"""Scoring with factor tables: predictions, errors and per-user top-n.

Scoring takes factor *tables* ``(id int, features array<float>)`` rather
than a fitted model, so trained and externally supplied factors share one
code path. Predictions are plain dot products, never clipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The user and item factor tables of a fitted model."""
    return model.userFactors, model.itemFactors


def factors_long(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(side, id, features)``: both factor tables in one."""
    return user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors.select(F.lit("item").alias("side"), "id", "features")
    )


def factor_rank(factors: DataFrame) -> int | None:
    """Vector length of a factor table (read from one row); None when empty."""
    row = factors.select(F.size("features").alias("k")).first()
    return None if row is None else int(row["k"])


def dot(u: Column | str, v: Column | str, rank: int) -> Column:
    """Unrolled dot product of two float arrays of length ``rank``, in double.

    Unrolling keeps the expression inside whole-stage code generation,
    unlike a higher-order ``aggregate``.
    """
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    terms = [u[k].cast("double") * v[k].cast("double") for k in range(rank)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                rank: int | None = None) -> DataFrame:
    """``(user, item, prediction)`` for each distinct pair whose user and item have vectors.

    Pairs lacking either vector drop. Pairs are deduplicated map-side first,
    so a pair rated many times is scored once.
    """
    rank = rank or factor_rank(item_factors) or 1
    distinct_pairs = pairs.select("user", "item").distinct()
    uf = user_factors.select(F.col("id").alias("user"), F.col("features").alias("uf"))
    itf = item_factors.select(F.col("id").alias("item"), F.col("features").alias("itf"))
    scored = distinct_pairs.join(uf, "user").join(itf, "item")
    return scored.select("user", "item", dot("uf", "itf", rank).alias("prediction"))


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """``(user, item, rating, prediction)``: each rating row beside its pair's prediction.

    A pair rated several times gives one row per rating; rows without a
    prediction drop.
    """
    return ratings.select("user", "item", "rating").join(predictions, ["user", "item"]).select(
        "user", "item", "rating", "prediction"
    )


def rmse(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: ``rmse``, ``rmse_row``, ``n_scored`` and ``n_unscored``.

    ``rmse`` weights each pair's errors by its rating count ``k``:
    ``sqrt(sum(k * sum(err^2)) / sum(k^2))``, which equals the mean over the
    ``k^2`` rows a pair gets when every rating row is joined with every copy
    of its prediction. ``rmse_row`` is the plain root mean over rating rows.
    Both are null when nothing is scored. Per-pair partial sums are
    aggregated map-side; only one row per pair is shuffled.
    """
    tagged = ratings.select("user", "item", "rating").join(predictions, ["user", "item"], "left")
    err2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    per_pair = tagged.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("k"),
        F.count("prediction").alias("k_scored"),
        F.sum(err2).alias("sse"),
    )
    totals = per_pair.agg(
        F.sum(F.when(F.col("k_scored") > 0, F.col("k") * F.col("sse"))).alias("wsse"),
        F.sum(F.when(F.col("k_scored") > 0, F.col("k") * F.col("k"))).alias("wk"),
        F.sum("sse").alias("sse"),
        F.sum("k_scored").alias("n_scored"),
        F.sum(F.col("k") - F.col("k_scored")).alias("n_unscored"),
    )
    return totals.select(
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("wsse") / F.col("wk"))).alias("rmse"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse_row"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce(F.col("n_unscored"), F.lit(0)).cast("bigint").alias("n_unscored"),
    )


def add_mean_ratings(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Adds ``overall``, ``user_mean`` and ``item_mean``, the mean training ratings; pairs new to training drop."""
    users = train.groupBy("user").agg(F.avg("rating").alias("user_mean"))
    items = train.groupBy("item").agg(F.avg("rating").alias("item_mean"))
    overall = train.agg(F.avg("rating").alias("overall"))
    return pairs.join(users, "user").join(items, "item").join(F.broadcast(overall))


def compare_errors(ratings: DataFrame, predictions: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """One row: the error of every predictor column, weighted as in :func:`rmse`, and ``n_scored``.

    ``predictions`` has one row per (user, item); other ratings are not scored.
    Errors are null when nothing is scored.
    """
    errors = [F.sum(F.pow(F.col("rating") - F.col(p), 2)).alias(p) for p in predictors]
    per_pair = ratings.join(predictions, ["user", "item"]).groupBy("user", "item").agg(F.count("*").alias("k"), *errors)
    weighted = [F.sqrt(F.sum(F.col("k") * F.col(p)) / F.sum(F.col("k") * F.col("k"))).alias(p) for p in predictors]
    return per_pair.agg(*weighted, F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_scored"))


def top_n(scored: DataFrame, n: int = 10, drop_last_when_short: bool = False,
          key: str = "user") -> DataFrame:
    """Each key's ``n`` highest predictions, ``position`` from 1.

    Equal predictions order by lower item. With ``m < n`` scored items a key
    keeps all ``m``; ``drop_last_when_short`` instead keeps ``m - 1``. The
    rank filter plans as a per-partition group limit ahead of the final
    window, so only the top rows of each key travel.
    """
    w = Window.partitionBy(key).orderBy(F.col("prediction").desc(), F.col("item").asc())
    ranked = scored.withColumn("position", F.row_number().over(w))
    if drop_last_when_short:
        m = F.count(F.lit(1)).over(Window.partitionBy(key))
        ranked = ranked.withColumn("_m", m).where(
            (F.col("position") <= n) & ((F.col("_m") >= n) | (F.col("position") < F.col("_m")))
        ).drop("_m")
    else:
        ranked = ranked.where(F.col("position") <= n)
    return ranked.select(key, F.col("position").cast("int").alias("position"), "item", "prediction")
