"""Shared inputs of the jobs, built once per job from the stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dinerank.functions import in_history
from dinerank.operators import (
    catalogue_items,
    enrich_reviews,
    returning_users,
    filter_by_category,
    filter_by_region,
    split_ratings,
    to_ratings,
)
from dinerank.plans.writes import run_folder, write_table
from dinerank.sources.tables import load_businesses, load_reviews

# Columns the rating, cohort and backtest steps read from enriched reviews.
LEAN_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "name", "state"]


@dataclass
class ReviewInputs:
    """Catalogue and review DataFrames of one tables folder, derived lazily.

    With ``durable`` the deduplicated review table reused by several steps is
    written to the shared work folder and read back, so a lost executor costs
    a re-read rather than a recomputation from the raw reviews. Otherwise it is
    planned anew for each use. Nothing is cached: a cache would outlive the job
    and answer later ones with old rows after a table has grown.
    """

    spark: SparkSession
    tables_dir: str
    durable: bool = False

    @cached_property
    def businesses(self) -> DataFrame:
        return load_businesses(self.spark, self.tables_dir)

    @cached_property
    def reviews(self) -> DataFrame:
        return load_reviews(self.spark, self.tables_dir)

    @cached_property
    def restaurants(self) -> DataFrame:
        return filter_by_category(self.businesses)

    @cached_property
    def regional_restaurants(self) -> DataFrame:
        return filter_by_region(self.restaurants)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched reviews with every column."""
        return enrich_reviews(self.reviews, self.businesses)

    @cached_property
    def lean(self) -> DataFrame:
        """Enriched reviews without text (same rows), kept for reuse across steps."""
        lean = enrich_reviews(self.reviews, self.businesses, LEAN_COLUMNS)
        if self.durable:
            return write_table(lean, f"{run_folder(self.spark, 'enriched_reviews')}/lean")
        return lean

    @cached_property
    def ratings(self) -> DataFrame:
        return to_ratings(self.lean)

    @cached_property
    def history_ratings(self) -> DataFrame:
        return to_ratings(self.lean.where(in_history("date")))

    @cached_property
    def splits(self) -> DataFrame:
        return split_ratings(self.ratings)

    @cached_property
    def cohort(self) -> DataFrame:
        """Returning users (distinct user ids), written with ``durable``: several steps read them."""
        users = returning_users(self.lean)
        if self.durable:
            return write_table(users, f"{run_folder(self.spark, 'returning_users')}/users")
        return users

    @cached_property
    def regional_items(self) -> DataFrame:
        return catalogue_items(self.regional_restaurants)
