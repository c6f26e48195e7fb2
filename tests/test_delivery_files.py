"""JSON-lines files and lines that hold more than one value; all records are made up for the test."""

from __future__ import annotations

import pytest

from dinerank.sources import deliveries

GOOD = '{"business_id":"b1","name":"Corner\u2028Diner","stars":4}'
BAD = [GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "}", GOOD + "]", GOOD + ',"x":' + GOOD, "", "[1]", GOOD[:-4]]


@pytest.mark.parametrize("line", BAD)
def test_line_must_be_one_object(spark, line):
    lines = spark.createDataFrame([(1, line), (2, GOOD)], "line_no bigint, line string")
    assert [r["line_no"] for r in deliveries.read_businesses(lines).collect()] == [2]
    assert {r["line_no"]: r["is_corrupt"] for r in deliveries.audit_businesses(lines).collect()} == {1: True, 2: False}


def test_files_of_json_lines(spark, scratch_dir):
    review = '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":5,"text":"a\\nb"}'
    with open(f"{scratch_dir}/part.json", "w", encoding="utf-8", newline="") as out:
        out.write(f"{GOOD}\r\n\n{GOOD}\rnot json\n")
    rows = deliveries.load_business_files(spark, scratch_dir).collect()
    assert [(r["business_id"], r["name"], r["stars"]) for r in rows] == [("b1", "Corner\u2028Diner", 4.0)] * 2
    with open(f"{scratch_dir}/reviews.json", "w", encoding="utf-8") as out:
        out.write(review + "\n" + review + " more\n")
    rows = deliveries.load_review_files(spark, f"{scratch_dir}/reviews.json").collect()
    assert [(r["review_id"], r["stars"], r["text"]) for r in rows] == [("r1", 5.0, "a\nb")]


def test_parsed_once(spark):
    lines = spark.createDataFrame([(1, GOOD)], "line_no bigint, line string")
    plan = deliveries.read_businesses(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
