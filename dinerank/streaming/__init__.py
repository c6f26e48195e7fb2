"""Structured Streaming ingestion of the review feed."""

from dinerank.streaming.review_ingest import (
    batch_writer,
    compact,
    current_reviews,
    ingest_review_feed,
    quarantined_lines,
    rating_counts,
    stream_rating_summary,
    stream_review_ingest,
)

__all__ = [
    "ingest_review_feed",
    "batch_writer",
    "current_reviews",
    "compact",
    "quarantined_lines",
    "rating_counts",
    "stream_review_ingest",
    "stream_rating_summary",
]
