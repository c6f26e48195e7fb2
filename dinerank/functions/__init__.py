"""Column expressions shared by the operators."""

from dinerank.functions.ids import java_string_hash, signed_bucket
from dinerank.functions.predicates import (
    DEFAULT_CATEGORIES,
    DEFAULT_HOLDOUT_YEARS,
    DEFAULT_STATES,
    in_history,
    in_holdout,
    in_region,
    is_restaurant,
)

__all__ = [
    "java_string_hash",
    "signed_bucket",
    "is_restaurant",
    "in_region",
    "in_history",
    "in_holdout",
    "DEFAULT_CATEGORIES",
    "DEFAULT_STATES",
    "DEFAULT_HOLDOUT_YEARS",
]
