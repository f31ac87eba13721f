"""Gold: the calendar and community dimensions and the daily activity fact.

All three read the current-posts table. `date_day` is the UTC creation day
(the session runs in UTC), so a post's day follows its creation clock while
the version that counts follows the ingest clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.calendar import calendar_attributes
from feedmart.operators import spine
from feedmart.operators.trends import add_previous_row_change, add_trailing_mean
from feedmart.plans.staging import POSTS_CLEAN_CTE

# Trailing window of the fact's moving average, in active-day rows.
TREND_ROWS = 7


def with_creation_day(posts: DataFrame) -> DataFrame:
    return posts.withColumn("date_day", F.to_date("created_ts"))


def date_bounds(posts: DataFrame) -> DataFrame:
    """One row: first and last UTC creation date of the current posts."""
    return spine.date_bounds(with_creation_day(posts), "date_day")


def date_spine(posts: DataFrame) -> DataFrame:
    """Every calendar day between the first and last creation date."""
    return spine.date_spine(date_bounds(posts))


def dim_date(posts: DataFrame) -> DataFrame:
    """Dense calendar over the span of post dates, with nine attributes."""
    d = date_spine(posts)
    return d.select("date_day", *calendar_attributes(F.col("date_day")))


def dim_community(posts: DataFrame) -> DataFrame:
    """All-time profile per community: seen dates (by creation), count and means."""
    p = with_creation_day(posts)
    return p.groupBy("community").agg(
        F.min("date_day").alias("first_seen_date"),
        F.max("date_day").alias("last_seen_date"),
        F.count(F.lit(1)).alias("posts_total"),
        F.avg("score").alias("avg_score_all_time"),
        F.avg("num_comments").alias("avg_comments_all_time"),
    )


def daily_activity(posts: DataFrame) -> DataFrame:
    """Posts, and sums and means of score and comments, per creation day and community.

    `count` includes posts whose score is NULL while `avg` skips them, so
    `avg_score` need not equal `total_score / posts_count`.
    """
    p = with_creation_day(posts)
    return p.groupBy("date_day", "community").agg(
        F.count(F.lit(1)).alias("posts_count"),
        F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
    )


def with_trends(daily: DataFrame) -> DataFrame:
    """Adds day-over-day change and the trailing seven-row mean and deviation.

    The series holds active days only; a gap is skipped, not counted as a
    zero day. The three columns share one window specification, so Spark
    sorts once and evaluates them in a single `Window` operator.
    """
    d = add_previous_row_change(daily, "posts_count", "community", "date_day",
                                "posts_dod_change")
    return add_trailing_mean(d, "posts_count", "community", "date_day", TREND_ROWS,
                             "posts_7d_avg", "posts_vs_7d_avg")


def fct_daily_activity(posts: DataFrame) -> DataFrame:
    """The gold fact: daily activity per community with its trends (sparse)."""
    return with_trends(daily_activity(posts))


def dod_change(posts: DataFrame) -> DataFrame:
    d = add_previous_row_change(daily_activity(posts), "posts_count", "community",
                                "date_day", "posts_dod_change")
    return d.select("date_day", "community", "posts_count", "posts_dod_change")


def moving_avg(posts: DataFrame) -> DataFrame:
    d = add_trailing_mean(daily_activity(posts), "posts_count", "community", "date_day",
                          TREND_ROWS, "posts_7d_avg")
    return d.select("date_day", "community", "posts_count", "posts_7d_avg")


def vs_moving_avg(posts: DataFrame) -> DataFrame:
    d = add_trailing_mean(daily_activity(posts), "posts_count", "community", "date_day",
                          TREND_ROWS, "_mean", "posts_vs_7d_avg")
    return d.select("date_day", "community", "posts_count", "posts_vs_7d_avg")


def order_dim_date(df: DataFrame) -> DataFrame:
    return df.orderBy("date_day")


def order_dim_community(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("posts_total").desc(), F.col("community").asc())


def order_fact(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date_day").desc(), F.col("posts_count").desc(),
                      F.col("community").asc())


# Reference SQL (DuckDB) for the gold models, used by tests.

DAILY_CTE = POSTS_CLEAN_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', created_ts) AS DATE) AS date_day, community,
         count(*) AS posts_count,
         CAST(sum(score) AS BIGINT) AS total_score,
         CAST(sum(num_comments) AS BIGINT) AS total_comments,
         avg(score) AS avg_score, avg(num_comments) AS avg_comments
  FROM posts_clean GROUP BY 1, 2
),
bounds AS (
  SELECT min(CAST(timezone('UTC', created_ts) AS DATE)) AS min_date,
         max(CAST(timezone('UTC', created_ts) AS DATE)) AS max_date
  FROM posts_clean
),
spine AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM bounds, generate_series(CAST(min_date AS TIMESTAMP), CAST(max_date AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
  WHERE min_date IS NOT NULL
)
"""

DAILY_ACTIVITY_SQL = "WITH " + DAILY_CTE + "SELECT * FROM daily"

FCT_DAILY_ACTIVITY_SQL = "WITH " + DAILY_CTE + """
SELECT *,
  posts_count - lag(posts_count) OVER w AS posts_dod_change,
  avg(posts_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS posts_7d_avg,
  posts_count - avg(posts_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS posts_vs_7d_avg
FROM daily
WINDOW w AS (PARTITION BY community ORDER BY date_day ASC NULLS FIRST)
"""

DOD_CHANGE_SQL = ("SELECT date_day, community, posts_count, posts_dod_change FROM ("
                  + FCT_DAILY_ACTIVITY_SQL + ")")
MOVING_AVG_SQL = ("SELECT date_day, community, posts_count, posts_7d_avg FROM ("
                  + FCT_DAILY_ACTIVITY_SQL + ")")
VS_MOVING_AVG_SQL = ("SELECT date_day, community, posts_count, posts_vs_7d_avg FROM ("
                     + FCT_DAILY_ACTIVITY_SQL + ")")

DATE_BOUNDS_SQL = "WITH " + DAILY_CTE + "SELECT min_date, max_date FROM bounds"
DATE_SPINE_SQL = "WITH " + DAILY_CTE + "SELECT date_day FROM spine"

DIM_DATE_SQL = "WITH " + DAILY_CTE + """
SELECT date_day,
  CAST(year(date_day) AS BIGINT) AS year, CAST(month(date_day) AS BIGINT) AS month,
  CAST(day(date_day) AS BIGINT) AS day,
  CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week,
  dayname(date_day) AS day_name,
  CAST(weekofyear(date_day) AS BIGINT) AS iso_week,
  CAST(isoyear(date_day) AS BIGINT) AS iso_year,
  strftime(date_day, '%Y-%m') AS year_month,
  dayofweek(date_day) IN (0, 6) AS is_weekend
FROM spine
"""

DIM_COMMUNITY_SQL = "WITH " + DAILY_CTE + """
SELECT community,
  min(CAST(timezone('UTC', created_ts) AS DATE)) AS first_seen_date,
  max(CAST(timezone('UTC', created_ts) AS DATE)) AS last_seen_date,
  count(*) AS posts_total,
  avg(score) AS avg_score_all_time, avg(num_comments) AS avg_comments_all_time
FROM posts_clean GROUP BY community
"""

# The four models as CTEs (posts_clean, dim_date, dim_community, fct), for checks.
MODELS_CTE = DAILY_CTE + """,
dim_date AS (""" + DIM_DATE_SQL.split("WITH " + DAILY_CTE, 1)[1] + """),
dim_community AS (""" + DIM_COMMUNITY_SQL.split("WITH " + DAILY_CTE, 1)[1] + """),
fct AS (""" + FCT_DAILY_ACTIVITY_SQL.split("WITH " + DAILY_CTE, 1)[1] + """)
"""
