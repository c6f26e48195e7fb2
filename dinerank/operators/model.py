"""Matrix factorisation with Spark ML's ALS.

Raw stars are factorised with no centring, bias terms or non-negativity;
regularisation scales with each user's or item's rating count. The seed and
block counts are fixed so that refitting the same data gives the same
factors. Long fits checkpoint to the session's checkpoint directory.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame

from dinerank.session import work_root

DEFAULT_SEED = 42
# Training rows per ALS block, and the fewest blocks, so that small fits run in parallel too. Every
# iteration sends each vector to all blocks that hold ratings of it, so more blocks shuffle more. A
# rating takes 8 bytes of a block, and some 40 while the block is built.
ROWS_PER_BLOCK = 10_000_000
LEAST_BLOCKS = 4
# A block of ratings by user takes the ratings of this many blocks, one by item those of twice as many: there
# are more users than items, so sending the users' vectors to several blocks costs most.
BLOCKS_JOINED = 2


def blocks_for(df: DataFrame, rows: int | None = None) -> int:
    """ALS block count for a training set: one per ``ROWS_PER_BLOCK`` rows, but some at least.

    A function of the row count only: the same data gives the same blocks, and
    so the same factors, in every session.
    """
    rows = df.count() if rows is None else rows
    return max(LEAST_BLOCKS, math.ceil(rows / ROWS_PER_BLOCK))


def fit_als(train: DataFrame, rank: int = 8, reg_param: float = 0.1, max_iter: int = 10,
            seed: int = DEFAULT_SEED, num_blocks: int | None = None,
            checkpoint_interval: int = 10, confidence: float | None = None) -> ALSModel:
    """Fits ALS on ``(user, item, rating)`` rows; a pair rated k times weighs k rows.

    With ``confidence`` the fit learns who rates what: pairs in ``train`` should
    score 1, all others 0, and the former weigh more by that factor of their rating.

    Ids absent from ``train`` get no factors (cold start: they are dropped
    when scoring).
    """
    work_root(train.sparkSession)
    blocks = num_blocks or blocks_for(train)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=confidence is not None,
        alpha=confidence or 1.0,
        nonnegative=False,
        coldStartStrategy="drop",
        numUserBlocks=math.ceil(blocks / BLOCKS_JOINED),
        numItemBlocks=math.ceil(blocks / (2 * BLOCKS_JOINED)),
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(train.select("user", "item", "rating"))
