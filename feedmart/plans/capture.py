"""Where posts may have been missed between two fetch runs of a community.

A listing shows the newest posts up to a limit. When a full listing doesn't
reach back to anything captured before, posts in between may never have been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.casts import whole_number
from feedmart.functions.json import child_field, children_array, json_scalar_text, listing_variant
from feedmart.plans.staging import CHILDREN_CTE


def run_spans(bronze: DataFrame) -> DataFrame:
    """One row per run: whether its listing is full, and the creation times of its oldest and newest post.

    Listings are summed up where they are parsed; no reply or post is shuffled.
    """
    children = children_array(listing_variant("raw_response"))
    created = F.transform(children, lambda c: whole_number(json_scalar_text(child_field(c, "created_utc")), "created_utc"))
    limit = F.try_variant_get(F.parse_json("params"), "$.limit", "bigint")
    return bronze.select(
        "run_id", F.lower("community").alias("community"), "ingested_at",
        (F.size(children) >= limit).alias("full"),
        F.timestamp_seconds(F.array_min(created)).alias("oldest"),
        F.timestamp_seconds(F.array_max(created)).alias("newest"),
    ).dropDuplicates(["run_id"])


def capture_gaps(bronze: DataFrame) -> DataFrame:
    """One row per full run whose oldest post is newer than all that its community's earlier runs held.

    The greatest time before a run is that of earlier days or of earlier runs on
    the same day, so no task sorts more than one day of a community.
    """
    runs = run_spans(bronze).withColumn("day", F.to_date("ingested_at"))
    days = runs.groupBy("community", "day").agg(F.max("newest").alias("newest"))
    earlier_days = Window.partitionBy("community").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(F.col("community").alias("_community"), F.col("day").alias("_day"),
                         F.max("newest").over(earlier_days).alias("before_day"))
    same_day = Window.partitionBy("community", "day").orderBy("ingested_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = runs.withColumn("before_run", F.max("newest").over(same_day)).join(
        before, F.col("community").eqNullSafe(F.col("_community")) & F.col("day").eqNullSafe(F.col("_day")))
    gaps = seen.withColumn("gap_start", F.greatest("before_day", "before_run")).where(
        F.col("full") & (F.col("oldest") > F.col("gap_start")))
    return gaps.select("run_id", "community", "ingested_at", "gap_start", F.col("oldest").alias("gap_end"),
                       (F.unix_seconds("oldest") - F.unix_seconds("gap_start")).alias("gap_seconds"))


# The same in SQL (DuckDB), comparing each run with all earlier ones.
CAPTURE_GAPS_SQL = "WITH " + CHILDREN_CTE + """,
runs AS (
  SELECT e.run_id, any_value(lower(e.community)) AS community, any_value(e.ingested_at) AS ingested_at,
         any_value(CAST(json_extract(e.params, '$.limit') AS BIGINT)) AS listing_limit,
         any_value(json_array_length(e.raw_response, '$.data.children')) AS children
  FROM listing_envelopes e GROUP BY e.run_id),
spans AS (SELECT run_id, min(created_ts) AS oldest, max(created_ts) AS newest FROM obs GROUP BY run_id),
seen AS (SELECT * FROM runs LEFT JOIN spans USING (run_id)),
gaps AS (
  SELECT run_id, community, ingested_at, children >= listing_limit AS is_full, oldest,
         (SELECT max(p.newest) FROM seen p WHERE p.community = s.community
            AND (p.ingested_at, p.run_id) < (s.ingested_at, s.run_id)) AS gap_start
  FROM seen s)
SELECT run_id, community, ingested_at, gap_start, oldest AS gap_end,
       CAST(epoch(oldest) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM gaps WHERE is_full AND oldest > gap_start
"""
