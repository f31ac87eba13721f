"""Terms that rise in post titles from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.calendar import iso_week, iso_year
from feedmart.plans.staging import POSTS_CLEAN_CTE

# Letters, combining marks and decimal digits of any script.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
# Calendar weeks that a week is compared with.
PRIOR_WEEKS = 4


def weekly_terms(posts: DataFrame) -> DataFrame:
    """week (its Monday), term and the number of posts whose title holds it, in any case."""
    titled = posts.where(F.col("title").isNotNull() & F.col("created_ts").isNotNull())
    terms = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(TERM), F.lit(0)))
    return (titled.select(F.to_date(F.date_trunc("week", "created_ts")).alias("week"), F.explode(terms).alias("term"))
                  .groupBy("week", "term").agg(F.count(F.lit(1)).alias("posts")))


def trending_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` terms of each week that rose most against the four calendar weeks before.

    Posts are counted by week and term first, so the windows see one row for
    each of a term's weeks, and only the best rows of each task are ranked together.
    """
    day = F.unix_date("week")
    prior = Window.partitionBy("term").orderBy(day).rangeBetween(-7 * PRIOR_WEEKS, -1)
    counts = weekly_terms(posts).withColumn("prior_posts", F.coalesce(F.sum("posts").over(prior), F.lit(0)))
    growth = counts.withColumn("growth", F.col("posts") / (F.col("prior_posts") + 1))
    best = Window.partitionBy("week").orderBy(F.desc("growth"), F.desc("posts"), "term")
    return growth.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        iso_year(F.col("week")).alias("iso_year"), iso_week(F.col("week")).alias("iso_week"),
        "rank", "term", "posts", "prior_posts", "growth")


# The same in SQL (DuckDB), adding up the earlier weeks of each term by a join.
TRENDING_TERMS_SQL = "WITH " + POSTS_CLEAN_CTE + r""",
found AS (
  SELECT CAST(date_trunc('week', timezone('UTC', created_ts)) AS DATE) AS week,
         unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))) AS term
  FROM posts_clean WHERE title IS NOT NULL AND created_ts IS NOT NULL),
weekly AS (SELECT week, term, count(*) AS posts FROM found GROUP BY ALL),
compared AS (
  SELECT w.week, w.term, w.posts, CAST(coalesce(sum(p.posts), 0) AS BIGINT) AS prior_posts
  FROM weekly w LEFT JOIN weekly p ON p.term = w.term AND p.week < w.week AND p.week >= w.week - 28
  GROUP BY ALL),
ranked AS (
  SELECT *, posts / (prior_posts + 1) AS growth,
         row_number() OVER (PARTITION BY week ORDER BY posts / (prior_posts + 1) DESC, posts DESC, term) AS rank
  FROM compared)
SELECT isoyear(week) AS iso_year, week(week) AS iso_week, rank, term, posts, prior_posts, growth
FROM ranked WHERE rank <= 10
"""
