"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function gives every shingle a value; a document's sketch holds its k
smallest values. Documents that retain a common value share an inverted list,
from which candidates are taken. The k smallest values of two sketches together
estimate the similarity of their documents; pairs that may reach the threshold
are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.shingles import shingle_sets
from dinerank.operators.components import connected_components
from dinerank.plans.writes import run_folder, write_table

# Shingles of a group of candidates that one task compares at a time.
BLOCK_SHINGLES = 150_000


def estimate_margin(k: int, similarity: float) -> float:
    """How far a sketch of k values may fall below the similarity: four standard errors."""
    return 4 * math.sqrt(similarity * (1 - similarity) / k)


def near_duplicates(docs: DataFrame, similarity: float = 0.75, words: int = 5, sketch_size: int = 64,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per row of ``docs``: (doc_id, n_shingles, component_id,
    kept). component_id is the smallest id reachable over links; kept is true
    for the document that bears it. Null and blank texts have no shingles and
    are linked with nothing, not even each other. Texts with the same shingle
    set form a class that is compared through its smallest id. An empty table
    gives no rows. Ids are expected to be unique and not null.

    A value's inverted list matters only if a linked pair could have no rarer
    value in common: a document looks for partners through its rarest retained
    values, so widespread passages draw no lists of unrelated documents. Lists
    with the same first document are compared as one group, in blocks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], shingle_sets(batch["text"], words)):
                mark = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), mark, found[:sketch_size].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark", "sketch"])

    signatures = write_table(
        texts.mapInPandas(sketch, "doc_id long, n_shingles long, mark binary, sketch array<long>"),
        f"{run_folder(spark, 'near_duplicates')}/signatures")
    classes = signatures.where("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("class_id"))
    firsts = signatures.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    members = _candidate_groups(firsts, similarity, sketch_size)
    links = _links(members, texts, similarity, words, sketch_size)
    components = connected_components(links, "a", "b")
    return (
        signatures.join(classes, "mark", "left")
        .withColumn("class_id", F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")))
        .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
        .withColumn("component_id", F.coalesce("component", "class_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _candidate_groups(signatures: DataFrame, similarity: float, k: int) -> DataFrame:
    """(hub, doc_id, n_shingles): every pair that may be linked shares a hub.

    Two documents with s of their retained values in common share at least one
    of the (retained - s + 1) values that are rarest over all documents.
    """
    values = signatures.select("doc_id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    retained = F.least("n_shingles", F.lit(k))
    # A partner can be longer by 1 / similarity; only if its sketch is whole too is the number of common values exact.
    common = F.when(F.col("n_shingles") <= k * similarity + 1e-9, F.ceil(F.col("n_shingles") * similarity - 1e-9)).otherwise(
        F.floor(F.lit(k * (similarity - estimate_margin(k, similarity)))))
    lists = (
        values.join(shared, "value").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("lists"))
        .join(signatures.select("doc_id", "n_shingles"), "doc_id")
        # Values that no other document retains are the rarest of all.
        .withColumn("places", F.size("lists") - common + 1)
        .where("places > 0")
        .select("doc_id", "n_shingles", F.explode(F.slice("lists", F.lit(1), F.col("places").cast("int"))).alias("l"))
        .select("doc_id", "n_shingles", F.col("l.value").alias("value"))
    )
    hubs = lists.groupBy("value").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return lists.join(hubs, "value").groupBy("hub", "doc_id").agg(F.first("n_shingles").alias("n_shingles"))


def _links(members: DataFrame, texts: DataFrame, similarity: float, words: int, k: int) -> DataFrame:
    """Confirmed links (a, b) that connect all linked documents of each group."""
    sizes = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    # Each pair of blocks meets once; a block meets itself where both numbers agree.
    blocked = members.join(sizes, "hub").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.select("hub", "doc_id", F.least("own", "other").alias("first"),
                             F.greatest("own", "other").alias("second"), "own")
    key = ["hub", "first", "second"]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, key):
            if len(group) > 1:
                pairs = linked_pairs(group["doc_id"].to_numpy(), list(shingle_sets(group["text"], words)),
                                     similarity, k, group["own"].to_numpy())
                if pairs:
                    yield pd.DataFrame(pairs, columns=["a", "b"])

    return (blocked.join(texts, "doc_id").repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(confirm, "a long, b long"))


def _groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with the same key, from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, group in batch.groupby(key, sort=False):
            if held and tuple(held[0][key].iloc[0]) != tuple(group[key].iloc[0]):
                yield pd.concat(held)
                held = []
            held.append(group)
    if held:
        yield pd.concat(held)


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], similarity: float, k: int,
                 blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links that join everything linked among the documents of two blocks.

    Documents already joined are not compared again. If there are two blocks,
    only pairs across them are looked at.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, blocks, sets = ids[order], blocks[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    across = len(set(blocks.tolist())) > 1
    sketches = np.full((len(sets), k), np.iinfo(np.uint64).max, dtype=np.uint64)
    for row, found in zip(sketches, sets):
        row[: len(found[:k])] = found[:k]
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    joined = np.arange(len(sets))
    marked = np.zeros(len(values), dtype=bool)
    pairs = []
    for i in range(len(sets)):
        last = np.searchsorted(sizes, sizes[i] / similarity + 1e-6, side="right")
        others = np.arange(i + 1, last)
        others = others[joined[others] != joined[i]]
        if across:
            others = others[blocks[others] != blocks[i]]
        if not len(others):
            continue
        others = others[_may_reach(sketches, sizes, i, others, similarity, k)]
        if not len(others):
            continue
        mine = numbers[starts[i] : starts[i + 1]]
        marked[mine] = True
        for j in others:
            if joined[j] == joined[i]:
                continue
            common = int(np.count_nonzero(marked[numbers[starts[j] : starts[j + 1]]]))
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                pairs.append((int(ids[i]), int(ids[j])))
                joined[joined == joined[j]] = joined[i]
        marked[mine] = False
    return pairs


def _may_reach(sketches: np.ndarray, sizes: np.ndarray, i: int, others: np.ndarray, similarity: float,
               k: int) -> np.ndarray:
    """Whether the union sketch leaves room for the similarity.

    The k smallest values of both documents are a random sample of their union;
    the share of it that both hold estimates their similarity.
    """
    mine = sketches[i][: min(k, sizes[i])]
    theirs = sketches[others]
    places = np.searchsorted(mine, theirs)
    both = mine[np.minimum(places, len(mine) - 1)] == theirs
    both &= np.arange(k) < sizes[others][:, None]
    place_in_union = places + np.arange(k) - (np.cumsum(both, axis=1) - both)
    common = (both & (place_in_union < k)).sum(1)
    union = np.minimum(k, len(mine) + np.minimum(k, sizes[others]) - both.sum(1))
    return common >= (similarity - estimate_margin(k, similarity)) * union
