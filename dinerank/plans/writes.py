"""Written result tables under the session's shared work folder.

Every run writes into a fresh folder, so no earlier output is ever
overwritten or removed. Reading a written table back also cuts the lineage
of what follows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dinerank.session import work_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keeps ``df`` for the block and releases it afterwards, also after an error, so that no later job reads old rows."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()
