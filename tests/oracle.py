"""Comparing a Spark result with a DuckDB evaluation of reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

# Tables of the review site registered as DuckDB views.
TABLES = ("businesses", "reviews", "users", "tips", "checkins", "business_lines", "review_feed")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, digits: int = 6) -> str | None:
    """None when the multisets of rows agree, else a short description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != [c for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return None
    missing = list((b - a).elements())[:3]
    extra = list((a - b).elements())[:3]
    return f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
