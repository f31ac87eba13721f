"""Silver: the current state of every post, and views of its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.config import as_instant
from feedmart.operators.latest import latest_per_key
from feedmart.plans.staging import CHILDREN_CTE
from feedmart.schemas import POSTS_CLEAN_COLUMNS

# Newest observation first; equal instants go to the greater run_id. Rows
# equal in both come from one envelope (or its exact copy), so the position
# in the listing settles any remaining tie deterministically.
def latest_first() -> list:
    return [F.col("ingested_at").desc(), F.col("run_id").desc(), F.col("child_index").asc()]


def posts_clean(obs: DataFrame) -> DataFrame:
    """One row per post_id (NULL ids form one row): its latest observation, whole.

    `obs` is the staged observations with `child_index`. Columns are pruned
    to the output before the shuffle, so reply text and unused fields never
    cross the network, and a consumer that needs few columns (the fact)
    shuffles only those.
    """
    ranked = latest_per_key(obs.select(*POSTS_CLEAN_COLUMNS, "child_index"),
                            "post_id", latest_first())
    return ranked.select(*POSTS_CLEAN_COLUMNS)


def posts_as_of(obs: DataFrame, as_of) -> DataFrame:
    """The current-posts table as it was known at ingest instant `as_of`."""
    return posts_clean(obs.where(F.col("ingested_at") <= F.lit(as_instant(as_of))))


def distinct_versions(obs: DataFrame) -> DataFrame:
    """Observations with a post_id, one per (post_id, ingested_at): the greatest run_id."""
    return latest_per_key(
        obs.where(F.col("post_id").isNotNull()), ["post_id", "ingested_at"],
        [F.col("run_id").desc(), F.col("child_index").asc()])


def post_version_history(obs: DataFrame) -> DataFrame:
    """Type-2 history: one row per observed version with its validity interval."""
    v = distinct_versions(obs.select(
        "post_id", "ingested_at", "run_id", "child_index", "score", "num_comments",
        "title", "selftext"))
    w = Window.partitionBy("post_id").orderBy("ingested_at")
    return v.select(
        "post_id", F.col("ingested_at").alias("valid_from"), "run_id",
        F.lead("ingested_at").over(w).alias("valid_to"),
        F.lead("ingested_at").over(w).isNull().alias("is_current"),
        "score", "num_comments", "title", "selftext",
    )


def post_growth(stg: DataFrame) -> DataFrame:
    """Per post: observations, first and latest counters, and their change.

    A single aggregation with `min_by`/`max_by` over (ingested_at, run_id):
    partial aggregates combine map-side, so a post seen many times costs one
    row per task in the shuffle.
    """
    obs = stg.where(F.col("post_id").isNotNull()).select(
        "post_id", "run_id", "ingested_at", "score", "num_comments")
    order = F.struct("ingested_at", "run_id")
    first = F.min_by(F.struct("score", "num_comments"), order)
    last = F.max_by(F.struct("score", "num_comments"), order)
    g = obs.groupBy("post_id").agg(
        F.count_distinct("run_id", "ingested_at").alias("observations"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        first.alias("_first"), last.alias("_last"))
    return g.select(
        "post_id", "observations", "first_seen", "last_seen",
        F.col("_first.score").alias("first_score"),
        F.col("_last.score").alias("last_score"),
        (F.col("_last.score") - F.col("_first.score")).alias("score_change"),
        F.col("_first.num_comments").alias("first_comments"),
        F.col("_last.num_comments").alias("last_comments"),
        (F.col("_last.num_comments") - F.col("_first.num_comments")).alias("comments_change"),
    )


def bronze_dedup(bronze: DataFrame) -> DataFrame:
    """One row per run_id: envelopes loaded twice are whole repeats, so keep one.

    `dropDuplicates` on the key plans as a hash aggregate with a map-side
    partial, so repeated batches collapse before the shuffle.
    """
    return bronze.dropDuplicates(["run_id"])


# Reference SQL (DuckDB) for the history views, used by tests.
POST_GROWTH_SQL = "WITH " + CHILDREN_CTE + """
SELECT post_id, observations, first_seen, last_seen,
       f.s AS first_score, l.s AS last_score, l.s - f.s AS score_change,
       f.c AS first_comments, l.c AS last_comments, l.c - f.c AS comments_change
FROM (
  SELECT post_id,
         count(DISTINCT (run_id, ingested_at)) AS observations,
         min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
         arg_min({'s': score, 'c': num_comments}, {'i': ingested_at, 'r': run_id}) AS f,
         arg_max({'s': score, 'c': num_comments}, {'i': ingested_at, 'r': run_id}) AS l
  FROM obs WHERE post_id IS NOT NULL GROUP BY post_id)
"""

POST_VERSION_HISTORY_SQL = "WITH " + CHILDREN_CTE + """,
v AS (
  SELECT * FROM (
    SELECT post_id, ingested_at, run_id, score, num_comments, title, selftext,
           row_number() OVER (PARTITION BY post_id, ingested_at
                              ORDER BY run_id DESC, child_index ASC) AS rn
    FROM obs WHERE post_id IS NOT NULL)
  WHERE rn = 1
)
SELECT post_id, ingested_at AS valid_from, run_id, lead(ingested_at) OVER w AS valid_to,
       lead(ingested_at) OVER w IS NULL AS is_current, score, num_comments, title, selftext
FROM v WINDOW w AS (PARTITION BY post_id ORDER BY ingested_at)
"""

BRONZE_DEDUP_SQL = """
SELECT run_id, any_value(ingested_at) AS ingested_at, any_value(source) AS source,
       any_value(community) AS community, any_value(params) AS params,
       any_value(raw_response) AS raw_response
FROM listing_envelopes GROUP BY run_id
"""
