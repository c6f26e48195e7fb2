"""Catalogue operators: restaurants, the region and per-catalogue summaries.

The catalogue is the small side of every join, but it grows with the data,
so nothing here assumes it fits in one task or can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.functions import (
    DEFAULT_CATEGORIES,
    DEFAULT_STATES,
    in_region,
    is_restaurant,
    java_string_hash,
)
from dinerank.operators.sql_parts import IS_REGIONAL, IS_RESTAURANT, ITEM_DICTIONARY, RESTAURANTS

# Reference SQL (DuckDB, views named after the tables) for each operator.
FILTER_BY_CATEGORY_SQL = RESTAURANTS
FILTER_BY_REGION_SQL = f"SELECT * FROM businesses WHERE {IS_RESTAURANT} AND {IS_REGIONAL}"
CATALOG_SUMMARY_SQL = f"""
SELECT count(*) AS n_restaurants, count(*) FILTER (WHERE {IS_REGIONAL}) AS n_regional
FROM businesses WHERE {IS_RESTAURANT}
"""
ITEM_DICTIONARY_SQL = ITEM_DICTIONARY
GROUP_BY_INITIAL_SQL = """
SELECT initial, count(*) AS n_values, list_sort(list(name)) AS "values"
FROM (SELECT substr(name, 1, 1) AS initial, name FROM businesses WHERE name IS NOT NULL) n
GROUP BY initial
"""


def filter_by_category(businesses: DataFrame, wanted: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Catalogue rows with a whole category, lower-cased, in ``wanted``.

    Every column is returned unchanged and exact repeats stay repeated.
    """
    return businesses.where(is_restaurant("categories", wanted))


def filter_by_region(df: DataFrame, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Rows whose ``state`` is exactly one of ``states`` (case and spaces count)."""
    return df.where(in_region("state", states))


def regional_restaurants(businesses: DataFrame, wanted: Sequence[str] = DEFAULT_CATEGORIES,
                         states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Restaurants of the region, every column unchanged."""
    return filter_by_region(filter_by_category(businesses, wanted), states)


def catalog_summary(businesses: DataFrame, wanted: Sequence[str] = DEFAULT_CATEGORIES,
                    states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """One row: restaurant rows overall and in the region, reviewed or not.

    Rows count as stored, so an exact repeat counts twice. One pass with
    map-side partial counts.
    """
    return filter_by_category(businesses.select("categories", "state"), wanted).agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.count_if(in_region("state", states)).alias("n_regional"),
    )


def item_dictionary(restaurants: DataFrame) -> DataFrame:
    """One ``(item, business_id, name)`` per hashed restaurant id.

    For ids sharing a hash the lowest business_id names the item. Repeated
    catalogue rows change nothing. ``min`` over a struct is a partial
    aggregate, so the catalogue is combined map-side before the shuffle.
    """
    keyed = restaurants.select(
        java_string_hash("business_id").alias("item"),
        F.struct("business_id", "name").alias("entry"),
    ).where(F.col("item").isNotNull())
    return keyed.groupBy("item").agg(F.min("entry").alias("entry")).select(
        "item", "entry.business_id", "entry.name"
    )


def group_by_initial(df: DataFrame, column: str = "name") -> DataFrame:
    """Values of ``column`` grouped by their first code point, repeats kept.

    One row per initial with ``n_values`` and ``values`` sorted in binary
    order. Repeats are first counted per distinct value (partial aggregation),
    so each initial's list is built from distinct values and their counts.
    Null values are skipped; an empty value has initial ''.
    """
    counted = (
        df.select(F.col(column).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("initial", F.substring("value", 1, 1))
    )
    grouped = counted.groupBy("initial").agg(
        F.sum("n").alias("n_values"),
        F.sort_array(F.collect_list(F.struct("value", "n"))).alias("entries"),
    )
    return grouped.select(
        "initial",
        F.col("n_values").cast("bigint").alias("n_values"),
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["value"], e["n"].cast("int")))).alias("values"),
    )
