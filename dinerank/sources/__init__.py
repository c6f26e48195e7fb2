"""Readers for stored tables and raw JSON-lines deliveries."""

from dinerank.sources.tables import (
    load_business_lines,
    load_businesses,
    load_review_feed,
    load_reviews,
    read_checkins,
    read_tips,
    read_users,
    table_path,
)
from dinerank.sources.deliveries import (
    audit_businesses,
    decode_business_lines,
    decode_review_feed,
    mark_redeliveries,
    read_businesses,
    read_reviews,
    review_feed_validation,
)

__all__ = [
    "table_path",
    "load_businesses",
    "load_reviews",
    "load_business_lines",
    "load_review_feed",
    "read_users",
    "read_tips",
    "read_checkins",
    "decode_business_lines",
    "decode_review_feed",
    "read_businesses",
    "read_reviews",
    "audit_businesses",
    "mark_redeliveries",
    "review_feed_validation",
]
