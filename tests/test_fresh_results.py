"""Jobs see rows added to a table between two runs of one session."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from dinerank.plans import jobs


def test_counts_follow_the_table(spark, sf001, scratch_dir):
    for name in ("reviews", "businesses"):
        os.makedirs(f"{scratch_dir}/{name}.parquet")
    table = pq.read_table(f"{sf001}/reviews.parquet")
    pq.write_table(pq.read_table(f"{sf001}/businesses.parquet"), f"{scratch_dir}/businesses.parquet/a.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{scratch_dir}/reviews.parquet/a.parquet")
    before = jobs.rating_summary(spark, scratch_dir).first()["n_ratings"]
    pq.write_table(table.slice(half), f"{scratch_dir}/reviews.parquet/b.parquet")
    assert jobs.rating_summary(spark, scratch_dir).first()["n_ratings"] > before
