"""JSON-line deliveries: decode checks, validation and upserts on made-up lines."""

from __future__ import annotations

import datetime as dt

from dinerank import operators as op
from dinerank.sources import deliveries
from tests.builders import business, businesses_df, review, reviews_df

# Made-up delivery lines for the test, including deliberately broken ones.
BUSINESS_LINES = [
    (1, '{"business_id":"b1","name":"A \\/ B","stars":4,"categories":["FOOD"],"photo_count":3}'),
    (2, '{"business_id":"b1","name":"A2","stars":3.5,"categories":[" Restaurants"]}'),
    (3, '{"business_id":"b2","name":"Cut'),
    (4, ''),
    (5, '{business_id:"b3"}'),
    (6, '{"name":"no id","categories":["Restaurants",null]}'),
    (7, '{"business_id":null,"name":"null id"}'),
    (8, '{"business_id":"b4","name":12,"review_count":4.0,"is_open":"1","latitude":"40.1"}'),
]


def _lines(spark):
    return spark.createDataFrame(BUSINESS_LINES, "line_no bigint, line string")


def test_audit_counts_every_line(spark):
    rows = {r["line_no"]: r for r in deliveries.audit_businesses(_lines(spark)).collect()}
    assert len(rows) == len(BUSINESS_LINES)
    assert [n for n, r in rows.items() if r["is_corrupt"]] == [3, 4, 5]
    assert rows[1]["name"] == "A / B" and rows[1]["is_restaurant"] is True
    assert rows[2]["is_restaurant"] is False
    assert rows[6]["business_id"] is None and rows[6]["is_restaurant"] is True
    assert rows[3]["business_id"] is None and rows[3]["is_restaurant"] is False


def test_read_businesses_keeps_valid_objects_only(spark):
    rows = {r["line_no"]: r for r in deliveries.read_businesses(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 6, 7, 8]
    assert rows[1]["stars"] == 4.0 and rows[1]["hours"] is None
    assert rows[6]["categories"] == ["Restaurants", None]
    mistyped = rows[8]
    assert mistyped["business_id"] == "b4"
    assert (mistyped["name"], mistyped["review_count"], mistyped["is_open"], mistyped["latitude"]) == (
        None, None, None, None)


def test_catalogue_refresh_latest_valid_line_wins(spark):
    catalogue = businesses_df(spark, [business("b1", "Old"), business("b9", "Kept"), business("b9", "Kept")])
    decoded = deliveries.decode_business_lines(_lines(spark))
    rows = {r["business_id"]: r for r in op.refresh_catalogue(catalogue, decoded).collect()}
    assert sorted(rows) == ["b1", "b4", "b9"]
    assert rows["b1"]["name"] == "A2" and rows["b1"]["origin"] == "delivery"
    assert rows["b1"]["categories"] == [" Restaurants"]
    assert rows["b9"]["origin"] == "catalogue"
    bad = sorted(r["line_no"] for r in op.invalid_business_lines(_lines(spark), decoded).collect())
    assert bad == [3, 4, 5, 6, 7]


T0 = dt.datetime(2018, 7, 1, 12, 0, 0)
# Made-up review feed lines for the test: re-sends, re-deliveries and broken lines.
FEED = [
    (1, T0, '{"review_id":"r1","user_id":"u","business_id":"b","stars":4,"date":"2018-07-01","text":"a\\nb"}'),
    (2, T0 + dt.timedelta(hours=2), '{"review_id":"r1","user_id":"u","business_id":"b","stars":2.0,"date":"2018-07-01","text":"v2"}'),
    (3, T0 + dt.timedelta(hours=1), '{"review_id":"r1","user_id":"u","business_id":"b","stars":5,"date":"2018-07-01","text":"late"}'),
    (4, T0, '{"review_id":"r2","uid":"u","business_id":"b","stars":3}'),
    (5, T0, '{"review_id":"r3","user_id":"u","business_id":"b","stars":"4"}'),
    (6, T0, '{"review_id":"r4","user_id":"u","business_id":"b","stars":7}'),
    (7, T0, '{"review_id":"r5","user_id":"u","bus'),
    (8, T0, '{"review_id":"r1","user_id":"u","business_id":"b","stars":4,"date":"2018-07-01","text":"a\\nb"}'),
    (9, T0, '{"review_id":"r6","user_id":"u","business_id":"b","stars":null,"date":"2009-01-01"}'),
    (10, T0, '{"review_id":"r7","user_id":"u","business_id":"b","stars":1,"date":"2009-01-01","extra":1}'),
    (11, T0, '{"review_id":77,"user_id":"u","business_id":"b","stars":3}'),
]


def _feed(spark):
    return spark.createDataFrame(FEED, "feed_seq bigint, arrived_at timestamp, line string")


def test_feed_validation_reasons_and_redeliveries(spark):
    rows = {r["feed_seq"]: r for r in deliveries.review_feed_validation(_feed(spark)).collect()}
    reasons = {k: r["reason"] for k, r in rows.items()}
    assert reasons == {1: None, 2: None, 3: None, 4: "missing_id", 5: "bad_stars", 6: "bad_stars",
                       7: "malformed", 8: None, 9: "bad_stars", 10: None, 11: "missing_id"}
    assert [k for k, r in rows.items() if r["is_redelivery"]] == [8]
    assert rows[7]["review_id"] is None and rows[4]["review_id"] == "r2"
    assert rows[11]["review_id"] == "77"


def test_read_reviews_nulls_wrong_types_only(spark):
    rows = {r["feed_seq"]: r for r in deliveries.read_reviews(_feed(spark)).collect()}
    assert 7 not in rows
    assert rows[5]["stars"] is None and rows[5]["review_id"] == "r3"
    assert rows[4]["user_id"] is None
    assert rows[1]["text"] == "a\nb"
    assert rows[11]["review_id"] == "77"


def test_numbers_in_text_columns_become_text(spark):
    # Made-up lines.
    lines = ['{"review_id":123,"user_id":9007199254740993,"business_id":"b","stars":4,"text":4,"date":true,"type":["x"]}',
             '{"review_id":"r","review_id":"last","stars":1,"stars":5,"text":null}']
    feed = spark.createDataFrame([(i, T0, line) for i, line in enumerate(lines)], "feed_seq bigint, arrived_at timestamp, line string")
    first, second = sorted(deliveries.read_reviews(feed).collect(), key=lambda r: r["feed_seq"])
    assert (first["review_id"], first["user_id"], first["text"], first["date"], first["type"]) == (
        "123", "9007199254740993", "4", None, None)
    assert (second["review_id"], second["stars"], second["text"]) == ("last", 5.0, None)


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made-up lines.
    lines = ['{"business_id":"b1","name":"First","name":"Last","categories":[],"categories":["Food"]}', '{"name":"a","name":"b"']
    rows = deliveries.audit_businesses(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")).collect()
    assert sorted(map(tuple, rows)) == [(0, "b1", "Last", True, False), (1, None, None, False, True)]


def test_feed_merge_latest_arrival_wins(spark):
    snapshot = reviews_df(spark, [review("r1", "u", "b", text="old"), review("r1", "u", "b", text="old"),
                                  review("r8", "u", "b"), review(None, "u", "b")])
    decoded = deliveries.decode_review_feed(_feed(spark))
    merged = op.merge_review_feed(snapshot, decoded).collect()
    by_id = {}
    for r in merged:
        by_id.setdefault(r["review_id"], []).append(r)
    assert [(r["text"], r["stars"], r["origin"]) for r in by_id["r1"]] == [("v2", 2.0, "feed")]
    assert len(by_id["r8"]) == 1 and by_id["r8"][0]["origin"] == "snapshot"
    assert len(by_id[None]) == 1
    assert "r7" in by_id and "r3" not in by_id
