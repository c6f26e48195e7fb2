"""How businesses changed over successive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["name", "stars", "review_count", "is_open"]


def catalogue_history(businesses: DataFrame, delivered: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each business, and how many reviews arrived while it was valid.

    ``businesses`` is the catalogue before the deliveries, ``delivered`` has a
    row (line_no, delivered_at, business_id, name, stars, review_count, is_open) per
    delivered record, ``arrivals`` (business_id, review_id, arrived_at) per review line.
    The catalogue's row is valid from the beginning (``valid_from`` null), a record
    from its delivery; of several at one moment the highest line_no counts. A version
    ends where the next begins. Returns (business_id, version, valid_from, valid_to,
    name, stars, review_count, is_open, n_reviews) with versions from 1.
    """
    first = businesses.where("business_id IS NOT NULL").select(
        "business_id", F.lit(None).cast("timestamp").alias("valid_from"), *VERSION_COLUMNS).distinct()
    later = delivered.where("business_id IS NOT NULL").groupBy("business_id", F.col("delivered_at").alias("valid_from")).agg(
        F.max_by(F.struct(*VERSION_COLUMNS), "line_no").alias("record")).select("business_id", "valid_from", "record.*")
    in_time = Window.partitionBy("business_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = first.unionByName(later).withColumns({
        "version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    # Reviews meet the few versions of their business; adaptive execution splits a dominant one.
    period = (F.coalesce(F.col("valid_from") <= F.col("arrived_at"), F.col("valid_from").isNull())
              & F.coalesce(F.col("arrived_at") < F.col("valid_to"), F.col("valid_to").isNull()))
    periods = versions.select(F.col("business_id").alias("id"), "version", "valid_from", "valid_to")
    counts = arrivals.join(periods, (F.col("business_id") == F.col("id")) & period).groupBy("business_id", "version").agg(
        F.count_distinct("review_id").alias("n_reviews"))
    return versions.join(counts, ["business_id", "version"], "left").select(
        "business_id", "version", "valid_from", "valid_to", *VERSION_COLUMNS, F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"))
