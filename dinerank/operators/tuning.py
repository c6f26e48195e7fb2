"""Grid search over ALS settings, the winning trial and its test error.

Each trial fits on the train split and is scored by the pair-count-weighted
RMSE on validation. The winner is kept as fitted, never refitted on more
data. Only trial metrics reach the driver; ratings and factors stay in
DataFrames. The resumable variant stores every finished trial and its
factors in a durable folder so a restarted search skips them.
"""

from __future__ import annotations

import itertools
import logging
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from dinerank.operators.model import DEFAULT_SEED, blocks_for, fit_als
from dinerank.operators.scoring import dot, rmse, score_pairs
from dinerank.plans.writes import cached
from dinerank.schemas import struct

log = logging.getLogger(__name__)

# The search grid: ranks (outermost), regularisation, iterations (innermost).
DEFAULT_RANKS = (8, 12)
DEFAULT_REG_PARAMS = (0.1, 10.0)
DEFAULT_MAX_ITERS = (10, 20)

TRIALS_SCHEMA = struct(
    "trial int, rank int, reg_param double, max_iter int, rmse double, n_scored bigint"
)
# Stored trials also record the folder holding their factor tables.
STORED_TRIALS_SCHEMA = struct(
    "trial int, rank int, reg_param double, max_iter int, rmse double, n_scored bigint, factors string"
)
TRIAL_COLUMNS = TRIALS_SCHEMA.fieldNames()


@dataclass
class Trial:
    """One fitted trial: its settings, validation score and factor tables."""

    trial: int
    rank: int
    reg_param: float
    max_iter: int
    rmse: float | None
    n_scored: int
    user_factors: DataFrame
    item_factors: DataFrame

    def row(self) -> tuple:
        return (self.trial, self.rank, self.reg_param, self.max_iter, self.rmse, self.n_scored)


def grid(ranks: Sequence[int] = DEFAULT_RANKS, reg_params: Sequence[float] = DEFAULT_REG_PARAMS,
         max_iters: Sequence[int] = DEFAULT_MAX_ITERS) -> list[tuple[int, int, float, int]]:
    """``(trial, rank, reg_param, max_iter)`` numbered from 1, rank outermost."""
    combos = itertools.product(ranks, reg_params, max_iters)
    return [(i + 1, int(r), float(lam), int(it)) for i, (r, lam, it) in enumerate(combos)]


def evaluate_factors(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                     rank: int) -> DataFrame:
    """One-row error table (see :func:`rmse`) of factor tables on rating rows."""
    preds = score_pairs(ratings, user_factors, item_factors, rank)
    return rmse(ratings, preds)


def pair_stats(ratings: DataFrame) -> DataFrame:
    """Per rated pair: count ``k`` and sums of ratings and squared ratings.

    Squared errors of a prediction ``p`` follow as ``s2 - 2*p*s1 + k*p^2``,
    so each trial scores one row per pair instead of re-joining every rating.
    """
    r = F.col("rating")
    return ratings.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("k"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2")
    )


def _score(stats: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int):
    """``(rmse, n_scored)`` of factor tables from :func:`pair_stats`, as :func:`rmse` weights them."""
    uf = user_factors.select(F.col("id").alias("user"), F.col("features").alias("uf"))
    itf = item_factors.select(F.col("id").alias("item"), F.col("features").alias("itf"))
    p = dot("uf", "itf", rank)
    scored = stats.join(uf, "user").join(itf, "item").select(
        "k", (F.col("s2") - 2 * p * F.col("s1") + F.col("k") * p * p).alias("sse")
    )
    row = scored.agg(
        F.sum(F.col("k") * F.col("sse")).alias("wsse"),
        F.sum(F.col("k") * F.col("k")).alias("wk"),
        F.sum("k").alias("n"),
    ).first()
    n = int(row["n"] or 0)
    if n == 0:
        return None, 0
    return math.sqrt(max(row["wsse"], 0.0) / row["wk"]), n


def _check_train(train: DataFrame) -> None:
    if train.isEmpty():
        raise ValueError("grid search needs training rows, but the train split is empty")


def _check_scored(trials: list[Trial]) -> None:
    if not any(t.rmse is not None and t.rmse == t.rmse for t in trials):
        raise ValueError(
            "no trial could be scored: no validation row has a user and an item seen in training"
        )


def _trials_frame(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    return spark.createDataFrame([t.row() for t in trials], TRIALS_SCHEMA)


def grid_search(train: DataFrame, validation: DataFrame, ranks: Sequence[int] = DEFAULT_RANKS,
                reg_params: Sequence[float] = DEFAULT_REG_PARAMS,
                max_iters: Sequence[int] = DEFAULT_MAX_ITERS, seed: int = DEFAULT_SEED,
                num_blocks: int | None = None, parallelism: int = 1) -> tuple[DataFrame, Trial]:
    """Fits every grid setting on ``train`` and scores it on ``validation``.

    Returns the trials table ``(trial, rank, reg_param, max_iter, rmse,
    n_scored)`` and the winning :class:`Trial` with its factors. Raises a
    clear error when train is empty or no trial can be scored; the second
    check runs before any fit, since which validation rows can be scored
    depends only on the ids present in train. ``parallelism`` trials are
    fitted at once as concurrent Spark jobs; each fit is seeded, so the
    result does not depend on it.
    """
    spark = train.sparkSession
    with cached(train.select("user", "item", "rating")) as train, cached(pair_stats(validation)) as stats:
        _check_train(train)
        _check_scorable(train, stats)
        blocks = num_blocks or blocks_for(train)

        def run(setting) -> Trial:
            trial, rank, lam, iters = setting
            model = fit_als(train, rank, lam, iters, seed, blocks)
            uf, itf = model.userFactors, model.itemFactors
            score, n_scored = _score(stats, uf, itf, rank)
            log.info("trial %d rank=%d reg_param=%s max_iter=%d validation rmse=%s n_scored=%d",
                     trial, rank, lam, iters, score, n_scored)
            return Trial(trial, rank, lam, iters, score, n_scored, uf, itf)

        settings = grid(ranks, reg_params, max_iters)
        if parallelism > 1:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                trials = list(pool.map(run, settings))
        else:
            trials = [run(s) for s in settings]
    _check_scored(trials)
    best = min((t for t in trials if t.rmse is not None and t.rmse == t.rmse), key=lambda t: (t.rmse, t.trial))
    return _trials_frame(spark, trials), best


def has_scorable(train: DataFrame, validation: DataFrame) -> bool:
    """Whether some validation row has a user and an item seen in training."""
    users = train.select("user").distinct()
    items = train.select("item").distinct()
    return not validation.join(users, "user", "left_semi").join(items, "item", "left_semi").isEmpty()


def _check_scorable(train: DataFrame, validation: DataFrame) -> None:
    if not has_scorable(train, validation):
        raise ValueError(
            "no trial could be scored: no validation row has a user and an item seen in training"
        )


def best_trial(trials: DataFrame) -> DataFrame:
    """The trial with the lowest rmse; the lower trial number wins a tie.

    Null or NaN scores never win; no scorable trial gives no row.
    """
    scored = trials.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    return scored.orderBy(F.col("rmse").asc(), F.col("trial").asc()).limit(1)


def evaluate_best(best: Trial, test: DataFrame) -> DataFrame:
    """One row: the winner's settings, ``test_rmse`` and ``n_scored`` on ``test``."""
    err = evaluate_factors(test, best.user_factors, best.item_factors, best.rank)
    return err.select(
        F.lit(best.trial).cast("int").alias("trial"),
        F.lit(best.rank).cast("int").alias("rank"),
        F.lit(best.reg_param).cast("double").alias("reg_param"),
        F.lit(best.max_iter).cast("int").alias("max_iter"),
        F.col("rmse").alias("test_rmse"),
        "n_scored",
    )


def _read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def resume_grid_search(train: DataFrame, validation: DataFrame, store: str,
                       ranks: Sequence[int] = DEFAULT_RANKS,
                       reg_params: Sequence[float] = DEFAULT_REG_PARAMS,
                       max_iters: Sequence[int] = DEFAULT_MAX_ITERS, seed: int = DEFAULT_SEED,
                       num_blocks: int | None = None, stop_after: int | None = None,
                       parallelism: int = 1) -> tuple[DataFrame, Trial | None]:
    """Grid search that stores each finished trial durably and skips stored trials.

    ``store`` is a folder on shared storage. Every attempt at a trial writes
    into its own fresh folder: the factor tables first, then a one-row
    metrics table, whose presence marks the trial finished. Nothing is ever
    overwritten, concurrent trials never share a write target, and an
    attempt cut off before its metrics were written is simply ignored.
    ``stop_after`` ends the run after that many newly fitted trials (as an
    interruption would). Returns the trials table with every stored trial
    and, when all are done, the winner.
    """
    spark = train.sparkSession
    with cached(train.select("user", "item", "rating")) as train, cached(pair_stats(validation)) as stats:
        _check_train(train)
        _check_scorable(train, stats)
        blocks = num_blocks or blocks_for(train)
        settings = grid(ranks, reg_params, max_iters)
        done = {r["trial"] for r in _stored_trials(spark, store)}
        todo = [s for s in settings if s[0] not in done]
        if stop_after is not None:
            todo = todo[:stop_after]

        def run(setting) -> None:
            trial, rank, lam, iters = setting
            model = fit_als(train, rank, lam, iters, seed, blocks)
            folder = f"{store}/trial-{trial}/attempt-{uuid.uuid4().hex}"
            model.userFactors.write.parquet(f"{folder}/user_factors")
            model.itemFactors.write.parquet(f"{folder}/item_factors")
            uf = spark.read.parquet(f"{folder}/user_factors")
            itf = spark.read.parquet(f"{folder}/item_factors")
            score, n_scored = _score(stats, uf, itf, rank)
            spark.createDataFrame([(trial, rank, lam, iters, score, n_scored, folder)], STORED_TRIALS_SCHEMA) \
                .coalesce(1).write.parquet(f"{folder}/metrics")
            log.info("stored trial %d rank=%d reg_param=%s max_iter=%d validation rmse=%s",
                     trial, rank, lam, iters, score)

        if parallelism > 1 and len(todo) > 1:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(run, todo))
        else:
            for setting in todo:
                run(setting)
    rows = sorted(_stored_trials(spark, store), key=lambda r: r["trial"])
    table = spark.createDataFrame([tuple(r[c] for c in TRIAL_COLUMNS) for r in rows], TRIALS_SCHEMA)
    if len(rows) < len(settings):
        return table, None
    trials = [
        Trial(r["trial"], r["rank"], r["reg_param"], r["max_iter"], r["rmse"], r["n_scored"],
              spark.read.parquet(f"{r['factors']}/user_factors"),
              spark.read.parquet(f"{r['factors']}/item_factors"))
        for r in rows
    ]
    _check_scored(trials)
    best = min((t for t in trials if t.rmse is not None and t.rmse == t.rmse), key=lambda t: (t.rmse, t.trial))
    return table, best


def ratings_fingerprint(*frames: DataFrame) -> str:
    """Content fingerprint of rating tables: row count and order-free hash sums.

    Equal inputs give equal fingerprints whatever their order or
    partitioning, so a store keyed by it is reused only for the same rows.
    """
    parts = []
    for df in frames:
        row_hash = F.xxhash64("user", "item", "rating")
        low = row_hash % F.lit(1000003)
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(row_hash.cast("decimal(38,0)")).alias("h"),
            F.sum((low * low).cast("decimal(38,0)")).alias("h2"),
        ).first()
        parts.append(f"{row['n']}:{row['h']}:{row['h2']}")
    return "|".join(parts)


FIT_SCHEMA = struct("factors string")


def stored_fit(train: DataFrame, store: str, rank: int = 8, reg_param: float = 0.1, max_iter: int = 10,
               seed: int = DEFAULT_SEED, num_blocks: int | None = None,
               confidence: float | None = None) -> tuple[DataFrame, DataFrame]:
    """``(user_factors, item_factors)`` of one ALS fit, fitted once per ``store``.

    ``store`` should be keyed by the training rows and settings (see
    :func:`ratings_fingerprint`). The first call fits and writes the factor
    tables into a fresh attempt folder, then a marker; later calls read the
    factors of the first finished attempt.
    """
    spark = train.sparkSession
    markers = _read_or_none(spark, f"{store}/attempt-*/marker", FIT_SCHEMA)
    rows = [] if markers is None else sorted(r["factors"] for r in markers.collect())
    if not rows:
        model = fit_als(train, rank, reg_param, max_iter, seed, num_blocks, confidence=confidence)
        folder = f"{store}/attempt-{uuid.uuid4().hex}"
        model.userFactors.write.parquet(f"{folder}/user_factors")
        model.itemFactors.write.parquet(f"{folder}/item_factors")
        spark.createDataFrame([(folder,)], FIT_SCHEMA).coalesce(1).write.parquet(f"{folder}/marker")
        rows = [folder]
    return spark.read.parquet(f"{rows[0]}/user_factors"), spark.read.parquet(f"{rows[0]}/item_factors")


def _stored_trials(spark: SparkSession, store: str) -> list:
    """Metrics rows of finished trials, one per trial (the first attempt by folder name)."""
    stored = _read_or_none(spark, f"{store}/trial-*/attempt-*/metrics", STORED_TRIALS_SCHEMA)
    if stored is None:
        return []
    first: dict[int, object] = {}
    for r in sorted(stored.collect(), key=lambda r: (r["trial"], r["factors"])):
        first.setdefault(r["trial"], r)
    return list(first.values())
