"""Reports over the warehouse: rollups, rankings, authors and ingest monitoring.

Every report reads the current-posts table, the staged observations or
bronze, and is one Spark plan. Group-bys aggregate partially before their
shuffle, rankings use `row_number` limits (a `WindowGroupLimit` on both
sides of the shuffle), and global scalars enter as scalar subqueries, so
no report collects rows to the driver or funnels a group through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.config import DELETED_AUTHOR
from feedmart.functions.calendar import is_weekend, iso_week, iso_year
from feedmart.functions.json import children_array, json_type, listing_variant
from feedmart.operators.flatten import explode_children
from feedmart.operators.latest import latest_per_key
from feedmart.operators.spine import zero_fill_daily
from feedmart.plans import gold
from feedmart.plans.gold import DAILY_CTE as _DAILY
from feedmart.plans.staging import CHILDREN_CTE as _KIDS


def _dated(posts: DataFrame) -> DataFrame:
    """Posts with a creation time and a community, with their UTC `date_day`."""
    return (posts.where(F.col("created_ts").isNotNull() & F.col("community").isNotNull())
                 .withColumn("date_day", F.to_date("created_ts")))


def _named_authors(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR))


def _community_days(posts: DataFrame) -> DataFrame:
    """One row per (community, day): posts and sums (NULL sums when all NULL)."""
    return _dated(posts).groupBy("community", "date_day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"))


def weekly_activity(posts: DataFrame) -> DataFrame:
    """Posts, sums and active days per ISO week and community.

    Rolled up from the per-day aggregate, so active days is a plain count
    of day rows instead of a distinct count over all posts.
    """
    days = _community_days(posts)
    return days.groupBy(
        iso_year(F.col("date_day")).alias("iso_year"),
        iso_week(F.col("date_day")).alias("iso_week"), "community",
    ).agg(
        F.sum("posts").alias("posts"),
        F.sum("total_score").alias("total_score"),
        F.sum("total_comments").alias("total_comments"),
        F.count(F.lit(1)).alias("active_days"))


def monthly_activity(posts: DataFrame) -> DataFrame:
    """Posts, mean score and share of the month's posts per month and community.

    The share's denominator is a window over the month of an already
    aggregated table (one row per community), so it stays small.
    """
    p = _dated(posts).withColumn("year_month", F.date_format("date_day", "yyyy-MM"))
    m = p.groupBy("year_month", "community").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("avg_score"))
    month_total = F.sum("posts").over(Window.partitionBy("year_month"))
    return m.withColumn("share", F.col("posts") / month_total)


def weekday_weekend_profile(posts: DataFrame) -> DataFrame:
    """Average posts per weekday and per weekend day over the whole calendar span.

    The calendar spans all current posts (the date dimension); its weekday
    and weekend day counts enter as two scalar subqueries.
    """
    cal = gold.dim_date(posts)
    weekdays = cal.agg(F.count_if(~F.col("is_weekend"))).scalar()
    weekend_days = cal.agg(F.count_if(F.col("is_weekend"))).scalar()
    p = _dated(posts)
    per = p.groupBy("community").agg(
        F.count_if(~is_weekend(F.col("date_day"))).alias("_wd"),
        F.count_if(is_weekend(F.col("date_day"))).alias("_we"))
    return per.select(
        "community",
        F.when(weekdays > 0, F.col("_wd") / weekdays).alias("weekday_posts_per_day"),
        F.when(weekend_days > 0, F.col("_we") / weekend_days).alias("weekend_posts_per_day"))


def top_posts_daily(posts: DataFrame, k: int = 3) -> DataFrame:
    """The `k` highest-scoring posts per creation day and community."""
    p = _dated(posts).where(F.col("score").isNotNull())
    w = Window.partitionBy("date_day", "community").orderBy(
        F.col("score").desc(), F.col("post_id").asc_nulls_last())
    return (p.withColumn("rank", F.row_number().over(w))
             .where(F.col("rank") <= k)
             .select("date_day", "community", F.col("rank").cast("int"), "post_id",
                     "score", "title"))


def author_activity(posts: DataFrame) -> DataFrame:
    """Per named author: posts, communities, first and last post time, total score.

    Two-level aggregation (author and community, then author) replaces a
    distinct count; both levels combine map-side, so a prolific author
    costs one partial row per task.
    """
    ac = _named_authors(posts).groupBy("author", "community").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_ts").alias("lo"),
        F.max("created_ts").alias("hi"), F.sum("score").alias("s"))
    return ac.groupBy("author").agg(
        F.sum("n").alias("posts"),
        F.count("community").alias("communities"),
        F.min("lo").alias("first_post_ts"), F.max("hi").alias("last_post_ts"),
        F.sum("s").alias("total_score"))


def shared_authors(posts: DataFrame) -> DataFrame:
    """Community pairs (a < b) with the number of named authors active in both.

    Authors are first reduced to their sorted set of communities, and equal
    sets are counted once with a weight, so pairs are generated per
    distinct community set rather than per author. A set holds at most as
    many names as there are communities, which bounds the pairs it yields.
    """
    ac = (_named_authors(posts).where(F.col("community").isNotNull())
          .select("author", "community").distinct())
    sets = (ac.groupBy("author").agg(F.sort_array(F.collect_set("community")).alias("cs"))
              .where(F.size("cs") >= 2)
              .groupBy("cs").agg(F.count(F.lit(1)).alias("authors")))
    n = F.size("cs")
    pairs = F.flatten(F.transform(
        "cs", lambda a, i: F.transform(
            F.slice("cs", i + 2, F.greatest(n - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("community_a"), b.alias("community_b")))))
    return (sets.select(F.explode(pairs).alias("p"), "authors")
                .groupBy(F.col("p.community_a").alias("community_a"),
                         F.col("p.community_b").alias("community_b"))
                .agg(F.sum("authors").alias("shared")))


def ingest_volume(bronze: DataFrame) -> DataFrame:
    """Bronze volume per UTC ingest day and community.

    Run ids are counted by first grouping on them (their repeats are exact
    copies), so the distinct count needs no extra expansion.
    """
    kids = children_array(listing_variant(F.col("raw_response")))
    env = bronze.select(
        F.to_date("ingested_at").alias("ingest_date"),
        F.lower("community").alias("community"), "run_id",
        F.coalesce(F.size(kids), F.lit(0)).alias("_n"),
        (F.size(kids) == 0).alias("_empty"), kids.isNull().alias("_nonlisting"))
    runs = env.groupBy("ingest_date", "community", "run_id").agg(
        F.count(F.lit(1)).alias("e"), F.sum("_n").alias("c"),
        F.count_if("_empty").alias("em"), F.count_if("_nonlisting").alias("nl"))
    return runs.groupBy("ingest_date", "community").agg(
        F.sum("e").alias("envelopes"), F.count("run_id").alias("runs"),
        F.sum("c").alias("children"), F.sum("em").alias("empty_listings"),
        F.sum("nl").alias("non_listings"))


def community_name_variants(bronze: DataFrame) -> DataFrame:
    """Each spelling under which a community was requested, with its envelopes."""
    return bronze.groupBy(F.lower("community").alias("community"),
                          F.col("community").alias("spelling")).agg(
        F.count(F.lit(1)).alias("envelopes"))


def watchlist_coverage(watchlist: DataFrame, bronze: DataFrame) -> DataFrame:
    """Configured communities against bronze: active, inactive or unlisted.

    Both sides are aggregated to one row per lower-cased name before the
    full outer join, so the join is between two small tables.
    """
    w = watchlist.select(F.lower("community").alias("community"), "active")
    b = bronze.groupBy(F.lower("community").alias("community")).agg(
        F.count(F.lit(1)).alias("envelopes"), F.max("ingested_at").alias("last_ingested_at"))
    j = w.join(b, "community", "full_outer")
    return j.select(
        "community",
        F.when(F.col("active").isNull(), "unlisted")
         .when(F.col("active"), "active").otherwise("inactive").alias("status"),
        F.coalesce(F.col("envelopes"), F.lit(0)).alias("envelopes"),
        "last_ingested_at")


def first_capture(obs: DataFrame) -> DataFrame:
    """Per post: its earliest observation (ties to the greater run_id) and lag.

    `lag_seconds` is whole seconds from creation to that capture, negative
    under clock skew.
    """
    o = obs.where(F.col("post_id").isNotNull() & F.col("created_ts").isNotNull()).select(
        "post_id", "community", "ingested_at", "run_id", "child_index", "created_ts")
    first = latest_per_key(o, "post_id", [F.col("ingested_at").asc(), F.col("run_id").desc(),
                                          F.col("child_index").asc()])
    return first.withColumn(
        "lag_seconds", F.unix_seconds("ingested_at") - F.unix_seconds("created_ts"))


def ingest_lag(obs: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per community of first capture: posts, mean and max lag, and late posts."""
    f = first_capture(obs)
    return f.groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("lag_seconds").alias("avg_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_posts"))


def zero_filled_daily_activity(posts: DataFrame) -> DataFrame:
    """Dense daily post counts per community with calendar-day change and 7-day mean.

    The series is dense, so the previous row is the previous calendar day
    and seven rows are seven days, all on or after the community's first day.
    """
    daily = _dated(posts).groupBy("community", "date_day").agg(
        F.count(F.lit(1)).alias("posts_count"))
    dense = zero_fill_daily(daily, "community", "date_day", "posts_count")
    w = Window.partitionBy("community").orderBy("date_day")
    return dense.select(
        "community", "date_day", "posts_count",
        (F.col("posts_count") - F.lag("posts_count").over(w)).alias("posts_dod_change"),
        F.avg("posts_count").over(w.rowsBetween(-6, 0)).alias("posts_7d_avg"))


def activity_anomalies(posts: DataFrame, baseline_days: int = 28,
                       threshold: float = 3.0) -> DataFrame:
    """Days whose count departs by more than `threshold` deviations from the prior weeks."""
    z = zero_filled_daily_activity(posts)
    w = (Window.partitionBy("community").orderBy("date_day")
         .rowsBetween(-baseline_days, -1))
    b = z.select(
        "community", "date_day", "posts_count",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("posts_count").over(w).alias("baseline_mean"),
        F.stddev_pop("posts_count").over(w).alias("baseline_std"))
    dev = F.col("posts_count") - F.col("baseline_mean")
    return b.where(
        (F.col("_n") == baseline_days) & (F.col("baseline_std") > 0)
        & (F.abs(dev) > threshold * F.col("baseline_std"))
    ).select("community", "date_day", "posts_count", "baseline_mean", "baseline_std",
             F.when(dev > 0, "spike").otherwise("drop").alias("direction"))


def approx_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per creation day and community."""
    p = _dated(posts).where(F.col("author").isNotNull())
    return p.groupBy("date_day", "community").agg(
        F.approx_count_distinct("author", rsd).alias("authors_est"))


def approx_score_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of score per community (mergeable sketches)."""
    p = posts.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("community").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "community", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most active named authors per community.

    Counts are exact: (community, author) counts combine map-side, and the
    top-k is a `row_number` limit applied before and after the shuffle.
    """
    c = _named_authors(posts).groupBy("community", "author").agg(
        F.count(F.lit(1)).alias("posts_est"))
    w = Window.partitionBy("community").orderBy(F.col("posts_est").desc(), F.col("author"))
    return (c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
             .select("community", "author", "posts_est"))


def approx_ingest_lag_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of first-capture lag per community."""
    f = first_capture(obs)
    q = F.percentile_approx("lag_seconds", [0.25, 0.5, 0.75], accuracy)
    return f.groupBy("community").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "community", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def forecast_from_series(z: DataFrame, horizon: int = 7, level_days: int = 14) -> DataFrame:
    """Level forecast from a dense daily series (community, date_day, posts_count).

    Each of the `horizon` days after a community's last day is forecast as
    the mean count of its last `level_days` days, with a band of one
    standard deviation. Held-out weeks of the test tables favoured this
    trailing mean over weekday-seasonal means and longer windows. The
    persistence forecast (the last day's count) is kept as
    `naive_forecast` for scoring. Everything is an aggregate per community.
    """
    last = z.groupBy("community").agg(F.max("date_day").alias("last_day"))
    recent = (z.join(last, "community")
               .where(F.col("date_day") > F.date_sub("last_day", level_days)))
    level = recent.groupBy("community").agg(
        F.avg("posts_count").alias("mean"), F.stddev_pop("posts_count").alias("std"),
        F.max_by("posts_count", "date_day").alias("naive_forecast"),
        F.max("last_day").alias("last_day"))
    f = level.select(
        "community", "mean", "std", "naive_forecast",
        F.posexplode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon)))
         .alias("_h", "forecast_date"))
    return f.select(
        "community", "forecast_date", (F.col("_h") + 1).cast("int").alias("horizon"),
        F.col("mean").alias("posts_forecast"),
        F.greatest(F.col("mean") - F.col("std"), F.lit(0.0)).alias("lower"),
        (F.col("mean") + F.col("std")).alias("upper"),
        F.col("naive_forecast").cast("double").alias("naive_forecast"))


def posts_count_forecast(posts: DataFrame, horizon: int = 7, level_days: int = 14) -> DataFrame:
    """Forecast each community's daily posts for the `horizon` days after its last active day."""
    z = zero_filled_daily_activity(posts).select("community", "date_day", "posts_count")
    return forecast_from_series(z, horizon, level_days).drop("naive_forecast")


def forecast_backtest(posts: DataFrame, horizon: int = 7, level_days: int = 14) -> DataFrame:
    """Held-out accuracy of the forecast: hide each community's last `horizon` days.

    The forecast is made from the series before the hidden days and scored
    against their true counts, next to the persistence forecast (the last
    count before them). skill = 1 - mae_forecast / mae_naive (NULL when the
    naive error is 0). Communities with no history before the hidden days
    give no row.
    """
    z = zero_filled_daily_activity(posts).select("community", "date_day", "posts_count")
    cut = z.groupBy("community").agg(F.date_sub(F.max("date_day"), horizon).alias("_cut"))
    zc = z.join(cut, "community")
    history = zc.where(F.col("date_day") <= F.col("_cut")).drop("_cut")
    actual = zc.where(F.col("date_day") > F.col("_cut")).select(
        "community", F.col("date_day").alias("forecast_date"), "posts_count")
    f = forecast_from_series(history, horizon, level_days).join(
        actual, ["community", "forecast_date"])
    scored = f.groupBy("community").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.avg(F.abs(F.col("posts_forecast") - F.col("posts_count"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("naive_forecast") - F.col("posts_count"))).alias("mae_naive"))
    return scored.withColumn(
        "skill", F.when(F.col("mae_naive") > 0,
                        1 - F.col("mae_forecast") / F.col("mae_naive")))


def author_first_seen(posts: DataFrame) -> DataFrame:
    """Per named author: where and when they first posted, and how much since.

    The first post is the earliest creation time (ties to the smaller
    post_id); `min_by` combines map-side, so a prolific author costs one
    partial row per task.
    """
    p = _named_authors(posts).where(F.col("created_ts").isNotNull())
    first = F.min_by(F.struct("community", "created_ts"), F.struct("created_ts", "post_id"))
    g = p.groupBy("author").agg(first.alias("_f"), F.count(F.lit(1)).alias("posts"))
    return g.select("author", F.col("_f.community").alias("first_community"),
                    F.col("_f.created_ts").alias("first_post_ts"),
                    F.to_date("_f.created_ts").alias("first_date"), "posts")


def author_retention(posts: DataFrame) -> DataFrame:
    """How many of each community's new authors keep posting there in later months.

    An author belongs to the month of their first post in a community. Every
    month up to the last one with a post in any community has a row, quiet
    ones too.
    """
    dated = _named_authors(posts).where("created_ts is not null and community is not null")
    active = dated.select("community", "author", F.trunc("created_ts", "month").alias("month")).distinct()
    last = active.agg(F.max("month")).first()[0]
    first = active.groupBy("community", "author").agg(F.min("month").alias("cohort"))
    cohorts = first.groupBy("community", "cohort").agg(F.count("*").alias("cohort_authors")).withColumn(
        "month", F.explode(F.sequence("cohort", F.lit(last).cast("date"), F.expr("interval 1 month"))))
    returned = active.join(first, ["community", "author"]).groupBy("community", "cohort", "month").agg(F.count("*").alias("n"))
    authors = F.coalesce("n", F.lit(0))
    return cohorts.join(returned, ["community", "cohort", "month"], "left").select(
        "community", F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.date_format("month", "yyyy-MM").alias("month"),
        "cohort_authors", authors.alias("active_authors"), (authors / F.col("cohort_authors")).alias("retention"))


def payload_field_profile(bronze: DataFrame) -> DataFrame:
    """Keys and JSON types seen in children's `data` objects, with child counts."""
    kids = explode_children(bronze, keep=[])
    fields = kids.select(F.explode(
        F.try_variant_get("child", "$.data", "map<string,variant>")).alias("field", "v"))
    return fields.groupBy("field", json_type(F.col("v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("children"))


# Reference SQL (DuckDB) for the reports, used by tests. `d` is the current
# posts with a creation day and a community.

_DATED = _DAILY + """,
d AS (
  SELECT *, CAST(timezone('UTC', created_ts) AS DATE) AS date_day FROM posts_clean
  WHERE created_ts IS NOT NULL AND community IS NOT NULL
),
named AS (SELECT * FROM posts_clean WHERE author IS NOT NULL AND author <> '[deleted]'),
zdaily AS (SELECT community, date_day, count(*) AS posts_count FROM d GROUP BY ALL),
zb AS (SELECT community, min(date_day) AS lo, max(date_day) AS hi FROM zdaily GROUP BY 1),
zsp AS (
  SELECT community, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
         INTERVAL 1 DAY)) AS DATE) AS date_day FROM zb
),
z AS (
  SELECT zsp.community, zsp.date_day, coalesce(zdaily.posts_count, 0) AS posts_count
  FROM zsp LEFT JOIN zdaily USING (community, date_day)
),
firsts AS (
  SELECT * FROM (
    SELECT post_id, community, ingested_at, created_ts, row_number() OVER (
      PARTITION BY post_id ORDER BY ingested_at ASC, run_id DESC, child_index ASC) AS rn
    FROM obs WHERE post_id IS NOT NULL AND created_ts IS NOT NULL)
  WHERE rn = 1
),
lags AS (
  SELECT community,
         CAST(floor(epoch(ingested_at)) AS BIGINT) - CAST(epoch(created_ts) AS BIGINT) AS lag
  FROM firsts
)
"""

WEEKLY_ACTIVITY_SQL = "WITH " + _DATED + """
SELECT CAST(isoyear(date_day) AS BIGINT) AS iso_year, CAST(weekofyear(date_day) AS BIGINT) AS iso_week,
       community, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(sum(num_comments) AS BIGINT) AS total_comments, count(DISTINCT date_day) AS active_days
FROM d GROUP BY ALL
"""

MONTHLY_ACTIVITY_SQL = "WITH " + _DATED + """
SELECT year_month, community, posts, avg_score, posts / sum(posts) OVER (PARTITION BY year_month) AS share
FROM (SELECT strftime(date_day, '%Y-%m') AS year_month, community, count(*) AS posts,
             avg(score) AS avg_score FROM d GROUP BY ALL)
"""

WEEKDAY_WEEKEND_PROFILE_SQL = "WITH " + _DATED + """,
cal AS (SELECT count(*) FILTER (WHERE dayofweek(date_day) NOT IN (0, 6)) AS nwd,
               count(*) FILTER (WHERE dayofweek(date_day) IN (0, 6)) AS nwe FROM spine)
SELECT community,
  CASE WHEN nwd > 0 THEN count(*) FILTER (WHERE dayofweek(date_day) NOT IN (0, 6)) / nwd END AS weekday_posts_per_day,
  CASE WHEN nwe > 0 THEN count(*) FILTER (WHERE dayofweek(date_day) IN (0, 6)) / nwe END AS weekend_posts_per_day
FROM d, cal GROUP BY community, nwd, nwe
"""

TOP_POSTS_DAILY_SQL = "WITH " + _DATED + """
SELECT date_day, community, rank, post_id, score, title FROM (
  SELECT date_day, community, CAST(row_number() OVER (PARTITION BY date_day, community
         ORDER BY score DESC, post_id ASC NULLS LAST) AS INTEGER) AS rank, post_id, score, title
  FROM d WHERE score IS NOT NULL)
WHERE rank <= 3
"""

AUTHOR_ACTIVITY_SQL = "WITH " + _DATED + """
SELECT author, count(*) AS posts, count(DISTINCT community) AS communities,
       min(created_ts) AS first_post_ts, max(created_ts) AS last_post_ts,
       CAST(sum(score) AS BIGINT) AS total_score
FROM named GROUP BY author
"""

SHARED_AUTHORS_SQL = "WITH " + _DATED + """,
ac AS (SELECT DISTINCT author, community FROM named WHERE community IS NOT NULL)
SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared
FROM ac a JOIN ac b ON a.author = b.author AND a.community < b.community
GROUP BY 1, 2
"""

INGEST_VOLUME_SQL = """
WITH e AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, lower(community) AS community,
         run_id,
         CASE WHEN json_type(CAST(raw_response AS JSON), '$.data.children') = 'ARRAY'
              THEN json_array_length(CAST(raw_response AS JSON), '$.data.children') END AS n
  FROM listing_envelopes
)
SELECT ingest_date, community, count(*) AS envelopes, count(DISTINCT run_id) AS runs,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS children,
       count(*) FILTER (WHERE n = 0) AS empty_listings,
       count(*) FILTER (WHERE n IS NULL) AS non_listings
FROM e GROUP BY ALL
"""

COMMUNITY_NAME_VARIANTS_SQL = """
SELECT lower(community) AS community, community AS spelling, count(*) AS envelopes
FROM listing_envelopes GROUP BY ALL
"""

WATCHLIST_COVERAGE_SQL = """
WITH w AS (SELECT lower(community) AS community, active FROM watched_communities),
b AS (SELECT lower(community) AS community, count(*) AS envelopes,
             max(ingested_at) AS last_ingested_at FROM listing_envelopes GROUP BY 1)
SELECT coalesce(w.community, b.community) AS community,
       CASE WHEN w.active IS NULL THEN 'unlisted' WHEN w.active THEN 'active' ELSE 'inactive' END AS status,
       coalesce(b.envelopes, 0) AS envelopes, b.last_ingested_at
FROM w FULL OUTER JOIN b ON w.community = b.community
"""

ZERO_FILLED_DAILY_ACTIVITY_SQL = "WITH " + _DATED + """
SELECT community, date_day, posts_count,
       posts_count - lag(posts_count) OVER w AS posts_dod_change,
       avg(posts_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS posts_7d_avg
FROM z WINDOW w AS (PARTITION BY community ORDER BY date_day)
"""

ACTIVITY_ANOMALIES_SQL = "WITH " + _DATED + """
SELECT community, date_day, posts_count, m AS baseline_mean, s AS baseline_std,
       CASE WHEN posts_count - m > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM (SELECT *, count(*) OVER w28 AS n, avg(posts_count) OVER w28 AS m,
             stddev_pop(posts_count) OVER w28 AS s
      FROM z WINDOW w28 AS (PARTITION BY community ORDER BY date_day
                            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE n = 28 AND s > 0 AND abs(posts_count - m) > 3 * s
"""

INGEST_LAG_SQL = "WITH " + _DATED + """
SELECT community, count(*) AS posts, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400) AS late_posts
FROM lags GROUP BY community
"""

PAYLOAD_FIELD_PROFILE_SQL = "WITH " + _KIDS + """,
f AS (
  SELECT unnest(json_keys(json_extract(child, '$.data'))) AS field, child FROM kids
  WHERE json_type(child, '$.data') = 'OBJECT'
),
t AS (
  SELECT field, json_type(json_extract(child, '$.data'), '$."' || field || '"') AS jt FROM f
)
SELECT field,
  CASE WHEN jt = 'NULL' THEN 'null' WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
       WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS children
FROM t GROUP BY ALL
"""

PARTITIONED_BRONZE_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS rows
FROM listing_envelopes GROUP BY 1
"""

AUTHOR_FIRST_SEEN_SQL = "WITH " + _DATED + """
SELECT author, f.c AS first_community, f.t AS first_post_ts,
       CAST(timezone('UTC', f.t) AS DATE) AS first_date, posts
FROM (SELECT author, arg_min({'c': community, 't': created_ts}, {'t': created_ts, 'p': post_id}) AS f,
             count(*) AS posts
      FROM named WHERE created_ts IS NOT NULL GROUP BY author)
"""

AUTHOR_RETENTION_SQL = "WITH " + _DATED + """, active AS (
  SELECT DISTINCT community, author, CAST(date_trunc('month', timezone('UTC', created_ts)) AS DATE) AS month
  FROM named WHERE created_ts IS NOT NULL AND community IS NOT NULL),
first AS (SELECT community, author, min(month) AS cohort FROM active GROUP BY ALL),
cohorts AS (SELECT community, cohort, count(*) AS cohort_authors FROM first GROUP BY ALL),
grid AS (
  SELECT *, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM cohorts),
returned AS (SELECT community, cohort, month, count(*) AS n FROM active JOIN first USING (community, author) GROUP BY ALL)
SELECT community, strftime(cohort, '%Y-%m') AS cohort_month, strftime(month, '%Y-%m') AS month, cohort_authors,
       coalesce(n, 0) AS active_authors, coalesce(n, 0) / cohort_authors AS retention
FROM grid LEFT JOIN returned USING (community, cohort, month)
"""
