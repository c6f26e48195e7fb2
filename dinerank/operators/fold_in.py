"""Vectors for users between two fits of the model, against restaurant vectors that stay as fitted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.operators.scoring import factor_rank


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg_param: float = 0.1,
                  rank: int | None = None) -> DataFrame:
    """(id, features) of every user in ``ratings`` (user, item, rating) with a rated item in ``item_factors``.

    With r the user's n ratings of such items and Y the items' vectors, the
    features solve (Y'Y + reg_param n I) x = Y'r, as in a step of the fit. Repeated
    ratings count each. The sums are added up before the shuffle, so a user with
    very many ratings costs one row per task.
    """
    rank = rank or factor_rank(item_factors) or 1
    vector = item_factors.select(F.col("id").alias("item"), *[F.col("features")[k].cast("double").alias(f"y{k}") for k in range(rank)])
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = ratings.join(vector, "item").groupBy("user").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col(f"y{i}") * F.col(f"y{j}")) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col(f"y{i}") * F.col("rating")) for i in range(rank)]).alias("weighted"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(upper).T
        for batch in batches:
            if len(batch):
                squares = np.zeros((len(batch), rank, rank))
                squares[:, rows, columns] = squares[:, columns, rows] = np.stack(batch["products"])
                squares += reg_param * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
                found = np.linalg.solve(squares, np.stack(batch["weighted"])[..., None])[..., 0]
                yield pd.DataFrame({"id": batch["user"], "features": list(found.astype(np.float32))})

    return sums.mapInPandas(solve, "id int, features array<float>")
