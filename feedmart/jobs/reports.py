"""Jobs for the reports, history views and bronze maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.config import as_instant, scratch_path
from feedmart.jobs.common import current_posts, observations
from feedmart.plans import capture, checks, history, reports, silver, terms
from feedmart.sources import bronze as bronze_table
from feedmart.sources.tables import read_bronze, read_watchlist


def _ingest_span(spark: SparkSession, data_dir: str):
    """Least and greatest ingested_at in bronze (one row computed on Spark)."""
    r = read_bronze(spark, data_dir).agg(F.min("ingested_at"), F.max("ingested_at")).first()
    return r[0], r[1]


def _midpoint(spark: SparkSession, data_dir: str):
    lo, hi = _ingest_span(spark, data_dir)
    return lo + (hi - lo) / 2


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_activity(current_posts(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_activity(current_posts(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_weekend_profile(current_posts(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_posts_daily(current_posts(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_activity(current_posts(spark, data_dir))


def shared_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_authors(current_posts(spark, data_dir))


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_volume(read_bronze(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_lag(observations(spark, data_dir))


def community_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.community_name_variants(read_bronze(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.watchlist_coverage(read_watchlist(spark, data_dir),
                                      read_bronze(spark, data_dir))


def zero_filled_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_filled_daily_activity(current_posts(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_anomalies(current_posts(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_authors(current_posts(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_score_quantiles(current_posts(spark, data_dir))


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_authors(current_posts(spark, data_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_ingest_lag_quantiles(observations(spark, data_dir))


def posts_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.posts_count_forecast(current_posts(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the post count forecast, per community."""
    return reports.forecast_backtest(current_posts(spark, data_dir))


def author_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each named author first posted."""
    return reports.author_first_seen(current_posts(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new authors of each community keep posting there in later months."""
    return reports.author_retention(current_posts(spark, data_dir))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spans in which posts may have been missed between fetch runs."""
    return capture.capture_gaps(read_bronze(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms in post titles that rose most each week."""
    return terms.trending_terms(current_posts(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payload_field_profile(read_bronze(spark, data_dir))


def posts_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current posts as known at `as_of` (default: midway through the ingest span)."""
    at = as_instant(as_of) if as_of is not None else _midpoint(spark, data_dir)
    return silver.posts_as_of(observations(spark, data_dir), at)


def fact_change_audit(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    """Fact rows changed between two cut-offs (default: mid-span and the latest ingest)."""
    if t1 is None or t2 is None:
        lo, hi = _ingest_span(spark, data_dir)
        t1 = t1 if t1 is not None else lo + (hi - lo) / 2
        t2 = t2 if t2 is not None else hi
    return history.fact_change_audit(observations(spark, data_dir), t1, t2)


def partitioned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bronze partitioned by UTC ingest date; rows per partition.

    The freshness check over the result reads only the newest partitions.
    """
    path = scratch_path(spark, "bronze_partitioned")
    bronze_table.rewrite_partitioned(read_bronze(spark, data_dir), path)
    part = bronze_table.read(spark, path)
    return part.groupBy(bronze_table.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def fresh_partitions_check(spark: SparkSession, bronze_path: str, as_of) -> DataFrame:
    """Freshness over a partitioned bronze, pruning partitions older than the limit."""
    return checks.freshness_check(bronze_table.read(spark, bronze_path), as_of,
                                  partition_column=bronze_table.PARTITION_COLUMN)
