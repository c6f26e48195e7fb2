"""What was known about restaurants and users on a given day.

Ratings are first added up per day. A restaurant or user then has one row a day at
most, so running sums stay small even for one that holds a tenth of all ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.functions import in_region
from dinerank.operators.sql_parts import ENRICHED, IS_REGIONAL

# Reference SQL (DuckDB, views named after the tables).
DATED_RATINGS = f"""
SELECT *, TRY_CAST(replace(date, '/', '-') AS DATE) AS day FROM ({ENRICHED}) e
WHERE user_id IS NOT NULL AND stars IS NOT NULL AND TRY_CAST(replace(date, '/', '-') AS DATE) IS NOT NULL
  AND (regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'))
"""
RATING_AS_OF_SQL = f"""
WITH d AS ({DATED_RATINGS})
SELECT review_id, user_id, business_id, stars, date,
       count(*) OVER i AS item_n, avg(stars) OVER i AS item_mean, count(*) OVER u AS user_n, avg(stars) OVER u AS user_mean
FROM d
WINDOW i AS (PARTITION BY business_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       u AS (PARTITION BY user_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
RATING_BURSTS_SQL = f"""
WITH d AS ({DATED_RATINGS}),
site AS (SELECT day, sum(count(*)) OVER (ORDER BY day) AS upto, count(*) AS here FROM d GROUP BY day),
days AS (
  SELECT business_id, day, upto, upto - here AS before, sum(count(*)) OVER w AS n_upto, count(*) AS n_here,
         sum(sum(stars)) OVER w AS total_upto, sum(stars) AS total_here
  FROM d JOIN site USING (day) GROUP BY business_id, day, upto, here WINDOW w AS (PARTITION BY business_id ORDER BY day)),
sizes AS (SELECT business_id, count(*) AS n, (SELECT count(*) FROM d) AS everyone FROM d GROUP BY business_id),
periods AS (
  SELECT a.business_id, a.day AS first_day, b.day AS last_day, b.n_upto - a.n_upto + a.n_here AS c, n,
         n * (b.upto - a.before) / everyone AS e, b.total_upto - a.total_upto + a.total_here AS total
  FROM days a JOIN days b ON a.business_id = b.business_id AND a.day <= b.day JOIN sizes s ON s.business_id = a.business_id),
scored AS (
  SELECT *, c * ln(c / e) + CASE WHEN c = n THEN 0 ELSE (n - c) * ln((n - c) / (n - e)) END AS score
  FROM periods WHERE c >= 5 AND c > e),
best AS (SELECT *, max(score) OVER (PARTITION BY business_id) AS highest FROM scored)
SELECT business_id, strftime(first_day, '%Y-%m-%d') AS first_day, strftime(last_day, '%Y-%m-%d') AS last_day,
       CAST(c AS BIGINT) AS n_ratings, e AS n_expected, total / c AS mean_stars, score
FROM best WHERE highest >= 5 AND score >= highest - 1e-9
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY first_day, last_day) = 1
"""
# Exact counts; the job's numbers of users are estimates.
ACTIVE_RATERS_SQL = f"""
WITH d AS (SELECT day, user_id, {IS_REGIONAL} AS regional FROM ({DATED_RATINGS}) x)
SELECT strftime(t.day, '%Y-%m-%d') AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT CASE WHEN regional THEN user_id END) AS n_regional_users
FROM (SELECT DISTINCT day FROM d) t JOIN d ON d.day BETWEEN t.day - INTERVAL 29 DAY AND t.day
GROUP BY t.day
"""

# Size of the distinct-count sketches: 2**14 registers, a standard error of 0.8%.
SKETCH_SIZE = 14


def calendar_day(date: Column | str) -> Column:
    """The day of a text ``yyyy-MM-dd`` or ``yyyy/MM/dd``; null for any other text."""
    date = F.col(date) if isinstance(date, str) else date
    written = date.rlike(r"\A\d{4}(-\d{2}-|/\d{2}/)\d{2}\z")
    return F.when(written, F.translate(date, "/", "-").try_cast("date"))


def dated_ratings(enriched: DataFrame) -> DataFrame:
    """Ratings with a user, stars and a calendar ``day``."""
    return enriched.where("user_id IS NOT NULL AND stars IS NOT NULL").withColumn("day", calendar_day("date")).where("day IS NOT NULL")


def _before(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """(key, day, name_n, name_total): the ratings of a key on earlier days."""
    daily = ratings.groupBy(key, "day").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{name}_n"),
                        F.sum("total").over(earlier).alias(f"{name}_total"))


def rating_as_of(enriched: DataFrame) -> DataFrame:
    """Each dated rating beside the number and mean of ratings on earlier days.

    ``item_n`` and ``item_mean`` are of the same restaurant, ``user_n`` and
    ``user_mean`` of the same user; without any the mean is null. Rows join
    the daily sums by restaurant and day, so a dominant restaurant is spread by day.
    """
    ratings = dated_ratings(enriched)
    known = ratings.join(_before(ratings, "business_id", "item"), ["business_id", "day"]).join(
        _before(ratings, "user_id", "user"), ["user_id", "day"])
    return known.select("review_id", "user_id", "business_id", "stars", "date",
                        "item_n", (F.col("item_total") / F.nullif("item_n", F.lit(0))).alias("item_mean"),
                        "user_n", (F.col("user_total") / F.nullif("user_n", F.lit(0))).alias("user_mean"))


def rating_bursts(enriched: DataFrame, min_score: float = 5.0, min_ratings: int = 5) -> DataFrame:
    """The period in which each restaurant drew most more ratings than its usual share.

    A period with c of a restaurant's n ratings, where the share of all ratings
    in it would give e, scores c ln(c/e) + (n-c) ln((n-c)/(n-e)) if c > e and c is
    ``min_ratings`` or more. Returns (business_id, first_day, last_day, n_ratings,
    n_expected, mean_stars, score) of the best period, the earliest of equal ones,
    where it scores ``min_score``. A restaurant's days are compared in one task;
    there are as many as the calendar has.
    """
    daily = dated_ratings(enriched).groupBy("business_id", "day").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    # One row a day for the whole site.
    site = daily.groupBy("day").agg(F.sum("n").alias("here"))
    site = site.select("day", "here", F.sum("here").over(Window.orderBy("day")).alias("upto"),
                       F.sum("here").over(Window.partitionBy()).alias("everyone"))

    def best_period(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        return best_burst(days, min_score, min_ratings)

    columns = ("business_id string, first_day string, last_day string, n_ratings long, n_expected double, "
               "mean_stars double, score double")
    enough = daily.groupBy("business_id").agg(F.sum("n").alias("all")).where(F.col("all") >= min_ratings)
    return daily.join(enough, "business_id", "left_semi").join(site, "day").withColumn(
        "day", F.col("day").cast("string")).groupBy("business_id").applyInPandas(best_period, columns)


def best_burst(days: pd.DataFrame, min_score: float, min_ratings: int) -> pd.DataFrame:
    """One row for the best period of one restaurant, or none; ``days`` are in order."""
    n_upto, total_upto = days["n"].cumsum().to_numpy(), days["total"].cumsum().to_numpy()
    n, everyone, upto = n_upto[-1], days["everyone"].iloc[0], days["upto"].to_numpy()
    before = upto - days["here"].to_numpy()
    best, found = min_score, []
    for i in range(len(days)):
        c = n_upto[i:] - n_upto[i] + days["n"].iat[i]
        e = n * (upto[i:] - before[i]) / everyone
        at = np.flatnonzero((c >= min_ratings) & (c > e))
        if len(at):
            c, e = c[at], e[at]
            rest = np.where(c == n, 0.0, (n - c) * np.log(np.where(c == n, 1.0, (n - c) / np.where(c == n, 1.0, n - e))))
            score = c * np.log(c / e) + rest
            good = score >= best - 1e-9
            best = max(best, score.max())
            found += [(s, i, i + j, k, x) for s, j, k, x in zip(score[good], at[good], c[good], e[good])]
    # The lowest period among the best ones; ``min_score`` itself leaves no room.
    top = max((s for s, *_ in found), default=-np.inf)
    rows = [f for f in found if f[0] >= top - 1e-9] if top >= min_score else []
    rows = [(days["business_id"].iat[0], days["day"].iat[i], days["day"].iat[j], int(c), float(e),
             (total_upto[j] - total_upto[i] + days["total"].iat[i]) / c, float(s)) for s, i, j, c, e in rows[:1]]
    return pd.DataFrame(rows, columns=["business_id", "first_day", "last_day", "n_ratings", "n_expected", "mean_stars", "score"])


def daily_raters(enriched: DataFrame) -> DataFrame:
    """(day, n_ratings, users, regional_users): one row a day, with sketches of the people who rated.

    Sketches of several days merge, so the people of any period can be counted
    from these rows alone.
    """
    ratings = dated_ratings(enriched)
    regional = F.when(in_region("state"), F.col("user_id"))
    return ratings.groupBy("day").agg(
        F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"),
        F.hll_sketch_agg(regional, F.lit(SKETCH_SIZE)).alias("regional_users"))


def raters_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Adds n_ratings, n_users and n_regional_users to ``periods`` (first_day, last_day), from :func:`daily_raters`.

    Periods without ratings drop.
    """
    return periods.join(summaries, F.col("day").between(F.col("first_day"), F.col("last_day"))).groupBy(
        "first_day", "last_day").agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("regional_users")).alias("n_regional_users"))


def active_raters(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, n_ratings, n_users, n_regional_users) over the ``days`` days up to each day with ratings."""
    periods = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return raters_in_periods(summaries, periods).select(
        F.col("last_day").cast("string").alias("day"), "n_ratings", "n_users", "n_regional_users")
