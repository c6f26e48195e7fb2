"""Small hand-built tables for operator tests."""

from __future__ import annotations

from dinerank import schemas


def business(business_id, name="Place", state="NJ", categories=("Restaurants",), stars=4.0, **extra):
    row = dict.fromkeys(schemas.BUSINESS_COLUMNS)
    row.update(business_id=business_id, name=name, state=state,
               categories=None if categories is None else list(categories), stars=stars,
               review_count=1, is_open=1, type="business")
    row.update(extra)
    return tuple(row[c] for c in schemas.BUSINESS_COLUMNS)


def review(review_id, user_id, business_id, stars=4.0, date="2015-01-01", text="ok", **extra):
    row = dict.fromkeys(schemas.REVIEW_COLUMNS)
    row.update(review_id=review_id, user_id=user_id, business_id=business_id, stars=stars, date=date,
               text=text, useful=0, funny=0, cool=0, type="review")
    row.update(extra)
    return tuple(row[c] for c in schemas.REVIEW_COLUMNS)


def businesses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BUSINESS)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEW)
