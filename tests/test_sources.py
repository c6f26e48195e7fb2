"""Typed scans bind stored files to the declared schemas."""

from __future__ import annotations

import os

from dinerank import schemas
from dinerank.sources import tables


def test_missing_columns_read_null_and_extra_columns_drop(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("nice", "2017-01-01", 3, "b1", None, "tip", "extra")],
        "text string, date string, likes int, business_id string, user_id string, type string, photo string",
    ).drop("date")
    stored.write.parquet(os.path.join(scratch_dir, "tips.parquet"))
    tips = tables.read_tips(spark, scratch_dir)
    assert tips.schema == schemas.TIP
    row = tips.first()
    assert row["date"] is None and row["likes"] == 3 and row["user_id"] is None


def test_scans_keep_values_and_order(spark, sf001):
    users = tables.read_users(spark, sf001)
    assert users.columns == schemas.USER.fieldNames()
    stored = spark.read.parquet(f"{sf001}/users.parquet").select(*schemas.USER.fieldNames())
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, stored.collect()))
    checkins = tables.read_checkins(spark, sf001)
    assert checkins.columns == ["time", "business_id", "type"]
    assert checkins.count() == spark.read.parquet(f"{sf001}/checkins.parquet").count()
