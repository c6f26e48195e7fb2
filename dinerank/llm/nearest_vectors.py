"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is hashed in a few tables. A table cuts a handful of Gaussian
projections into cells of equal width; the cells of all projections together
name a bucket. The difference of two vectors' projections is normal with their
distance as its deviation, so the chance that a neighbour at a given distance
lies in a bucket is a product of normal probabilities. A query visits buckets in
order of that chance until the tables together reach the wanted recall, and the
vectors found are ranked by their exact distance. The number of projections and the
width of the cells are those that leave the least work on a sample: the more
clustered the vectors and the larger the table, the finer the buckets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.plans.writes import run_folder, write_table

# Rows of one bucket, and queries, that a task compares at a time.
BLOCK_ROWS = 20_000
# Settings to choose from: projections of a table, and widths of a cell in distances to the neighbours sought.
PROJECTIONS = (2, 4, 6, 8)
WIDTHS = (2.5, 4.0)
# Sending a query to a bucket takes about as long as comparing it with so many vectors.
VISIT_ROWS = 500
TRIED_QUERIES = 48
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HashTables:
    """Projections of all tables, cell width, and the fitted sample.

    The neighbours sought lie about as far away as the ``place``-th neighbour in the sample.
    """

    directions: np.ndarray  # tables x dimensions x projections
    offsets: np.ndarray  # tables x projections
    width: float
    sample: np.ndarray
    recall: float
    place: int

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections of the vectors in units of the cell width."""
        return vectors @ self.directions[table] / self.width + self.offsets[table]


def usable(vector: str) -> F.Column:
    """True for vectors with only finite components, not all of them zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def fit_tables(vectors: DataFrame, n: int, k: int, tables: int, recall: float, sample_rows: int,
               seed: int) -> HashTables | None:
    """Draws the projections that leave the least work for ``n`` vectors, judged by a bounded sample.

    The sample holds the ``sample_rows`` rows with the lowest hashed ids. The
    dimension is the one most of them have. None without vectors.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    if not rows:
        return None
    sizes = [len(r.vector) for r in rows]
    dimension = max(set(sizes), key=lambda size: (sizes.count(size), size))
    return best_tables(np.array([r.vector for r in rows if len(r.vector) == dimension], dtype=np.float64),
                       n, k, tables, recall, seed)


def best_tables(sample: np.ndarray, n: int, k: int, tables: int, recall: float, seed: int) -> HashTables:
    """Of all settings, the one with the fewest expected comparisons and visits of a query."""
    # The sample is thinner than the table, so fewer of its vectors are as near; two more allow for chance.
    place = min(k, math.ceil(k * len(sample) / max(n, 1)) + 2)
    tried = sample[:TRIED_QUERIES]
    near = neighbour_distance(tried, sample, place)
    unit = float(np.median(near)) or float(np.linalg.norm(sample, axis=1).mean())
    found = []
    for projections, width in itertools.product(PROJECTIONS, WIDTHS):
        random = np.random.default_rng(seed)
        hashes = HashTables(random.normal(size=(tables, sample.shape[1], projections)),
                            random.uniform(size=(tables, projections)), unit * width, sample, recall, place)
        share, visits = expected_work(hashes, tried, near)
        found.append((share * n + visits * VISIT_ROWS, hashes))
    return min(found, key=lambda work: work[0])[1]


def expected_work(hashes: HashTables, queries: np.ndarray, near: np.ndarray) -> tuple[float, float]:
    """The share of all vectors that a query is compared with, all tables added up, and the buckets it visits."""
    met = visits = 0
    for table in range(len(hashes.directions)):
        keys = np.sort(bucket_keys(np.floor(hashes.cells(hashes.sample, table))))
        for query, distance in zip(queries, near):
            visited = probes(hashes, query, distance, table)
            visits += len(visited)
            met += int((np.searchsorted(keys, visited, "right") - np.searchsorted(keys, visited, "left")).sum())
    return met / len(queries) / len(hashes.sample), visits / len(queries)


def neighbour_distance(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Distance from each query to its k-th nearest other vector, or the farthest if fewer."""
    squares = squared_distances(queries, vectors)
    place = min(k, squares.shape[1] - 1)
    return np.sqrt(np.partition(squares, place, axis=1)[:, place])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def bucket_keys(cells: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of cell numbers."""
    key = np.full(cells.shape[:-1], 1469598103934665603, dtype=np.uint64)
    for i in range(cells.shape[-1]):
        key = (key ^ cells[..., i].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


_erf = np.frompyfunc(math.erf, 1, 1)


def probes(hashes: HashTables, query: np.ndarray, distance: float, table: int) -> np.ndarray:
    """Keys of the buckets to visit for a query, likeliest first.

    ``distance`` is how far its neighbours are expected to be. Buckets are taken
    until a neighbour is missed by all tables with a chance of at most one minus
    the wanted recall.
    """
    place = hashes.cells(query[None, :], table)[0]
    spread = max(distance / hashes.width, 1e-9)
    reach = math.ceil(3.5 * spread)
    steps = np.arange(-reach, reach + 2)
    edges = np.floor(place)[:, None] + steps - place[:, None]
    chance = np.diff(0.5 * (1 + _erf(edges / (spread * math.sqrt(2))).astype(float)), axis=1)
    total, cells = np.ones(1), np.zeros((1, 0), dtype=np.int64)
    for i in range(len(place)):
        numbers = int(np.floor(place[i])) + steps[:-1]
        cells = np.column_stack([np.repeat(cells, len(numbers), axis=0), np.tile(numbers, len(cells))])
        total = np.outer(total, chance[i]).ravel()
        keep = total > 1e-7
        total, cells = total[keep], cells[keep]
    order = np.argsort(-total, kind="stable")
    wanted = 1 - (1 - hashes.recall) ** (1 / len(hashes.directions))
    return bucket_keys(cells[order[: np.searchsorted(np.cumsum(total[order]), wanted) + 1]])


def nearest_vectors(df: DataFrame, queries: F.Column, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding", tables: int = 2,
                    recall: float = 0.97, sample_rows: int = 4096, seed: int = 7) -> DataFrame:
    """The k nearest rows found for every row of ``df`` that meets ``queries``.

    Returns (query_id, rank, vec_id, score): score is the Euclidean distance of
    the original vectors in double precision, ranks start at 1, ties go to the
    smaller id, and a row is never its own neighbour. Repeated ids count as one
    row. Vectors that are null, empty, all zero, hold a null or non-finite
    component, or differ in length from most take no part. A query for which the
    buckets hold fewer than k vectors is compared with every row, so it gets k
    neighbours wherever that many exist. An empty table gives no rows.
    """
    spark = df.sparkSession
    rows = df.where(F.col(id_column).isNotNull() & usable(vector_column)).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
    ).dropDuplicates(["vec_id"])
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    hashes = fit_tables(rows, counts.n, k, tables, recall, sample_rows, seed)
    if hashes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == hashes.sample.shape[1])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy())
                for table in range(tables):
                    keys = bucket_keys(np.floor(hashes.cells(vectors, table)))
                    yield pd.DataFrame({"part": table, "bucket": keys, "vec_id": batch["vec_id"],
                                        "vector": batch["vector"]})

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, vector in zip(batch["vec_id"], batch["vector"]):
                near = neighbour_distance(vector[None, :], hashes.sample, hashes.place)[0]
                for table in range(tables):
                    keys = probes(hashes, vector, near, table)
                    yield pd.DataFrame({"part": table, "bucket": keys, "query_id": query_id})

    indexed = rows.select("vec_id", "vector").mapInPandas(
        index, "part int, bucket long, vec_id long, vector array<double>")
    visited = write_table(rows.where("is_query").select("vec_id", "vector").mapInPandas(
        visits, "part int, bucket long, query_id long"), f"{run_folder(spark, 'nearest_vectors')}/visits")
    # Large buckets are cut into blocks of vectors and, where many queries visit them, of queries.
    sizes = _blocks(indexed, "blocks").join(_blocks(visited, "query_blocks"), ["part", "bucket"])
    asking = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    found = _compare(indexed.join(sizes, ["part", "bucket"]),
                     visited.join(sizes, ["part", "bucket"]).join(asking, "query_id"), k)
    found = _nearest(found, k).checkpoint()

    enough = min(k, counts.n - 1)
    served = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    short = rows.where("is_query").join(served, rows.vec_id == served.query_id, "left_anti")
    if enough > 0 and not short.isEmpty():
        blocks = math.ceil(counts.n / BLOCK_ROWS)
        one_block, query_blocks = F.lit(1).alias("blocks"), F.lit(math.ceil(counts.q / BLOCK_ROWS)).alias("query_blocks")
        everywhere = rows.select(F.lit(0).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("bucket"),
                                 "vec_id", "vector", one_block, query_blocks)
        asked = short.select(F.lit(0).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).cast("long")
                             .alias("bucket"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                             one_block, query_blocks)
        rest = _nearest(_compare(everywhere, asked, k), k)
        found = found.join(rest.select("query_id").distinct(), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """How many blocks of bounded size the rows of each bucket make."""
    return rows.groupBy("part", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))


def _compare(indexed: DataFrame, visited: DataFrame, k: int) -> DataFrame:
    """Exact distances of queries and vectors that meet in a bucket: the k best of each block."""

    def rank(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, matrix = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy())
        out = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            asked = np.stack(part["query"].to_numpy())
            squares = squared_distances(asked, matrix)
            place = min(k, len(ids) - 1)
            limits = np.partition(squares, place, axis=1)[:, place] * (1 + 1e-9) + 1e-9
            for i, query_id in enumerate(part["query_id"]):
                near = np.flatnonzero((squares[i] <= limits[i]) & (ids != query_id))
                exact = np.sqrt(((matrix[near] - asked[i]) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(out)

    salted = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).withColumn(
        "asked", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    spread = visited.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "asked", F.pmod(F.hash("query_id"), "query_blocks"))
    key = ["part", "bucket", "block", "asked"]
    return salted.drop("blocks", "query_blocks").groupBy(key).cogroup(
        spread.drop("blocks", "query_blocks").groupBy(key)).applyInPandas(rank, FOUND)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """Merges what tables and blocks found; a vector met more than once counts once."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
