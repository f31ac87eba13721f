"""Incremental maintenance of the current-posts table and the daily fact.

Instead of rebuilding from all of bronze, each new batch of observations
is merged into the stored tables:

* `posts` is kept in parts by the UTC creation day. A batch rewrites only the
  parts that hold one of its posts (old or new version); posts are mostly
  re-observed while young, so a daily batch touches the newest parts.
* `fact` is kept in parts by a hash bucket of the community. After a merge,
  the communities touched by a changed post are recomputed from the
  current posts, trends included (a new post changes its own day and the
  later rows of its series); the other communities of their buckets are
  carried over unchanged.

Several batches that are due, such as the days of a long gap, share their Spark
jobs. Every row is stored once, with the number of the batch that brought it
(`since`) and of the one that replaced it (`until`), if any. So the same parts
hold the tables as they are after each of these batches, and a state of the
tables names its last batch. Replaced rows go when their part is next rewritten.

Both tables and the note that a batch is done change at once (see `parts`), so
a stop at any point leaves them as they were after some batch, and the next run
goes on from there. Merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.config import scratch_path
from feedmart.operators.latest import latest_per_key
from feedmart.plans import gold, silver, staging
from feedmart.plans.parts import NO_VALUE, PART, Part, PartedTables
from feedmart.schemas import FACT, POSTS_CLEAN, POSTS_CLEAN_COLUMNS

FACT_BUCKETS = 16
# Ingest days whose merges share their Spark jobs.
DAYS_AT_ONCE = 60
# Where a state notes the number of its last batch.
LAST = ("last", "batch")


def day_of(created: Column) -> Column:
    return F.coalesce(F.to_date(created).cast("string"), F.lit(NO_VALUE))


def bucket_of(community: Column) -> Column:
    return F.pmod(F.xxhash64(community), F.lit(FACT_BUCKETS)).cast("string")


def current_rows(parted: PartedTables, table: str, schema: str, parts: Mapping[Part, str | None], names: set[str] | None = None) -> DataFrame:
    """The rows of `table` that are current in the state `parts`."""
    at = last_batch(parts)
    return _versions(parted, table, schema, parts, names).where(f"since <= {at} and (until is null or until > {at})").drop("since", "until")


def last_batch(parts: Mapping[Part, str | None]) -> int:
    return int(parts.get(LAST) or 0)


def _versions(parted: PartedTables, table: str, schema: str, parts: Mapping[Part, str | None], names: set[str] | None = None) -> DataFrame:
    return parted.read(table, f"{schema}, since bigint, until bigint", parts, names).withColumn("since", F.coalesce("since", F.lit(0).cast("long")))


@dataclass
class IncrementalTables:
    """The folder below which posts, fact and finished batches are kept."""

    root: str

    def parted(self, spark: SparkSession) -> PartedTables:
        return PartedTables(spark, self.root)

    def read_posts(self, spark: SparkSession) -> DataFrame:
        parted = self.parted(spark)
        return current_rows(parted, "posts", POSTS_CLEAN, parted.current())

    def read_fact(self, spark: SparkSession) -> DataFrame:
        parted = self.parted(spark)
        return current_rows(parted, "fact", FACT, parted.current())


def merge_batch(spark: SparkSession, tables: IncrementalTables, obs: DataFrame, with_fact: bool) -> None:
    """Merge one batch of observations into the posts and, if wanted, the fact."""
    merge_batches(spark, tables, obs.withColumn("batch", F.lit(1).cast("long")), with_fact, [None])


def merge_batches(spark: SparkSession, tables: IncrementalTables, obs: DataFrame, with_fact: bool, names: Sequence[str | None]) -> None:
    """Merge batches one after another into the posts and, if wanted, the fact.

    The column `batch` numbers the batch of an observation, from 1. Each batch
    leaves its own state of the tables, in which its name is noted as done.
    """
    parted = tables.parted(spark)
    now = parted.current()
    changes = _merged_posts(parted, now, obs)
    if with_fact:
        changes |= _refreshed_fact(parted, now, changes)
    states = [{LAST: str(n)} | ({("done", name): ""} if name else {}) for n, name in enumerate(names, last_batch(now) + 1)]
    parted.switch(changes | states[0], *states[1:])


def _write(parted: PartedTables, table: str, rows: DataFrame, part: Column, replaced: set[str]) -> dict[Part, str | None]:
    """New folders for the `replaced` parts of a table, None for those left empty."""
    new = parted.write(table, rows.withColumn(PART, part).hint("rebalance", PART), F.col(PART))
    return new | {(table, p): None for p in replaced if (table, p) not in new}


def _merged_posts(parted: PartedTables, now: Mapping[Part, str], obs: DataFrame) -> dict[Part, str | None]:
    """New parts of the posts, with every version that is current before or after one of the batches.

    A row is replaced only by a later `ingested_at`, or an equal one with a
    greater run_id. NULL post_ids form one key, as in the full build.
    """
    # The batches' own winners feed several steps below. They are stored once
    # and read back, so the batches are parsed a single time.
    best = latest_per_key(obs.select(*POSTS_CLEAN_COLUMNS, "child_index", "batch"), ["batch", "post_id"], silver.latest_first())
    found = _kept(parted.spark, best.withColumn("since", F.col("batch") + last_batch(now)).drop("child_index", "batch"))
    keys = found.select(F.col("post_id").alias("_k")).distinct()
    day = day_of(F.col("created_ts"))
    # Parts to rewrite: those holding a stored version of a batch post (found
    # from a scan of two narrow columns) and those the new versions fall in.
    # Only these parts are then read in full.
    stored_days = (current_rows(parted, "posts", POSTS_CLEAN, now).select("post_id", day.alias("day"))
                   .join(keys, F.col("post_id").eqNullSafe(F.col("_k")), "left_semi"))
    days = {r.day for r in stored_days.select("day").union(found.select(day.alias("day"))).distinct().collect()}

    stored = current_rows(parted, "posts", POSTS_CLEAN, now, days).withColumn("since", F.lit(0).cast("long"))
    of_post, age = Window.partitionBy("post_id").orderBy("since"), F.struct("ingested_at", "run_id")
    newest = F.max(age).over(of_post.rowsBetween(Window.unboundedPreceding, -1))
    winners = stored.unionByName(found).withColumn("_newest", newest).where(F.col("_newest").isNull() | (age > F.col("_newest"))).drop("_newest")
    return _write(parted, "posts", winners.withColumn("until", F.lead("since").over(of_post)), day, days)


def _refreshed_fact(parted: PartedTables, now: Mapping[Part, str], changes: Mapping[Part, str | None]) -> dict[Part, str | None]:
    """New parts of the fact for the buckets of communities that the `changes` of the posts touch.

    After each batch, only the communities of posts it changed (in their old
    and new versions) are recomputed, from the posts current then; the others
    sharing their buckets are carried over.
    """
    last, of_community = last_batch(now), Window.partitionBy("community").orderBy("since")
    moved = _versions(parted, "posts", POSTS_CLEAN, changes).select("community", F.explode(F.array("since", "until")).alias("since"))
    touched = _kept(parted.spark, moved.where(F.col("since") > last).distinct().withColumn("until", F.lead("since").over(of_community)))
    bucket = bucket_of(F.col("community"))
    buckets = {r.bucket for r in touched.select(bucket.alias("bucket")).distinct().collect()}
    if not buckets:
        return {}
    # A community has one series for each batch that touches it.
    series = touched.select(F.struct("community", "since", "until").alias("series"))
    is_current = F.expr("community <=> series.community and since <= series.since and (until is null or series.since < until)")
    used = ["created_ts", "score", "num_comments"]
    posts = _versions(parted, "posts", POSTS_CLEAN, now | changes).join(series, is_current).select(F.col("series").alias("community"), *used)
    fresh = gold.fct_daily_activity(posts).withColumns({c: F.col(f"community.{c}") for c in ("since", "until", "community")})

    first = touched.groupBy(F.col("community").alias("_t")).agg(F.min("since").alias("until"))
    kept = (current_rows(parted, "fact", FACT, now, buckets).withColumn("since", F.lit(0).cast("long"))
            .join(first, F.col("community").eqNullSafe(F.col("_t")), "left").drop("_t"))
    return _write(parted, "fact", fresh.unionByName(kept), bucket, buckets)


def _kept(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """`rows` written once and read back, so later steps plan against a plain scan."""
    path = scratch_path(spark, "batch")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ingest_days(bronze: DataFrame) -> list:
    """The UTC ingest days present, ascending (one small aggregate row per day)."""
    days = bronze.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d")
    return [r.d for r in days.collect()]


def run_daily_batches(spark: SparkSession, bronze: DataFrame, tables: IncrementalTables, with_fact: bool) -> None:
    """Merge bronze one UTC ingest day at a time, oldest first, resuming after stops.

    Days that are due together share their Spark jobs: first one day, then more and
    more up to `DAYS_AT_ONCE`, so that a run that soon stops has finished some. A
    stop repeats no more than the days that share jobs. Their envelopes are selected with a range on
    `ingested_at`, which the Parquet scan can use to skip row groups of other days.
    """
    obs = staging.observations(bronze)
    done = {part for table, part in tables.parted(spark).current() if table == "done"}
    due = [day for day in ingest_days(bronze) if day.isoformat() not in done]
    size = 1
    while due:
        days, due, size = due[:size], due[size:], min(DAYS_AT_ONCE, size * 8)
        start, end = (datetime.combine(d, time.min, tzinfo=timezone.utc) for d in (days[0], days[-1] + timedelta(days=1)))
        number = F.array_position(F.array(*map(F.lit, days)), F.to_date("ingested_at"))
        batches = obs.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end))).withColumn("batch", number)
        merge_batches(spark, tables, batches.where("batch > 0"), with_fact, [day.isoformat() for day in days])
