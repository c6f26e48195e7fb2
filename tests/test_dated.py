"""Ratings by day: as-of values, bursts and active raters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerank import operators as op
from dinerank.operators import dated
from dinerank.plans import production
from tests.oracle import compare, duckdb_rows

SCHEMA = "review_id string, user_id string, business_id string, stars double, date string, state string"


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [(production.rating_as_of, dated.RATING_AS_OF_SQL),
                                      (production.rating_bursts, dated.RATING_BURSTS_SQL)])
def test_jobs_match_sql(spark, request, tables_name, job, sql):
    tables_dir = request.getfixturevalue(tables_name)
    problem = compare(job(spark, tables_dir), tables_dir, sql)
    assert problem is None, problem


@pytest.mark.parametrize("tables_name", ["sf01", "odd"])
def test_active_raters_are_close(spark, request, tables_name):
    tables_dir = request.getfixturevalue(tables_name)
    exact = {row[0]: row[1:] for row in duckdb_rows(tables_dir, dated.ACTIVE_RATERS_SQL)[1]}
    found = {row[0]: row[1:] for row in production.active_raters(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    for day, (n_ratings, *people) in exact.items():
        assert found[day][0] == n_ratings
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[day][1:], people))


def test_only_calendar_days_count(spark):
    texts = ["2016-05-01", "2016/05/01", "2016-05/01", "2016-5-1", "2016-02-30", "2016-05-01\n", "20", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "date string").select(dated.calendar_day("date").cast("string")).collect()
    assert [d[0] for d in days] == ["2016-05-01"] * 2 + [None] * 7


def test_a_planted_burst_is_found_and_growth_is_none(spark):
    rows = []
    for day in range(1, 29):
        for place in ("burst", *(f"even{i}" for i in range(10))):
            rows += [(None, f"u{k}", place, 4.0, f"2016-05-{day:02}", "NJ") for k in range(day)]
        rows += [(None, f"new{k}", "burst", 1.0, f"2016-05-{day:02}", "NJ") for k in range(60) if day in (10, 11)]
    found = op.rating_bursts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.business_id, r.first_day, r.last_day, r.n_ratings) for r in found] == [("burst", "2016-05-10", "2016-05-11", 141)]


def test_any_period_is_answered_from_daily_summaries(spark):
    rows = [(None, f"u{k % 7}", "b", 4.0, f"2016-05-{k % 20 + 1:02}", "NJ" if k % 2 else "PA") for k in range(100)]
    days = op.daily_raters(spark.createDataFrame(rows, SCHEMA))
    periods = spark.sql("SELECT date'2016-05-01' AS first_day, date'2016-05-03' AS last_day UNION SELECT date'2017-01-01', date'2017-02-01'")
    found = op.raters_in_periods(days, periods).select(F.col("last_day").cast("string"), "n_ratings", "n_users", "n_regional_users").collect()
    inside = [k for k in range(100) if k % 20 < 3]
    assert list(map(tuple, found)) == [("2016-05-03", len(inside), len({k % 7 for k in inside}), len({k % 7 for k in inside if k % 2}))]
