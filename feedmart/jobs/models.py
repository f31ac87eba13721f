"""Jobs for the staging, silver and gold models and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.common import (
    checked_models, current_posts, latest_ingest, observations, replace_table, warehouse,
)
from feedmart.plans import checks, gold, publish, silver, staging
from feedmart.sources.tables import read_bronze


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child post of every envelope, with the child as JSON text."""
    return staging.children(read_bronze(spark, data_dir))


def json_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten post fields of every child as text (NULL for objects and arrays)."""
    return staging.json_scalars(read_bronze(spark, data_dir))


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed numbers, booleans and creation times of every child; bad values fail."""
    return staging.typed_casts(read_bronze(spark, data_dir))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased communities, trimmed titles and bodies, and post URLs."""
    return staging.text_normalize(read_bronze(spark, data_dir))


def stg_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post observation, typed and normalised; registered as view `stg_posts`."""
    df = staging.stg_posts(read_bronze(spark, data_dir))
    df.createOrReplaceTempView("stg_posts")
    return df


def posts_raw_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened, typed posts with original case, verbatim text and raw url."""
    return staging.posts_raw_flat(read_bronze(spark, data_dir))


def posts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table: latest observation per post, written as a new version."""
    return replace_table(spark, "posts_clean", current_posts(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.date_bounds(current_posts(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.date_spine(current_posts(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense calendar dimension, written, returned in date order."""
    stored = replace_table(spark, "dim_date", gold.dim_date(current_posts(spark, data_dir)))
    return gold.order_dim_date(stored)


def dim_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community dimension, written, returned busiest first."""
    stored = replace_table(spark, "dim_community",
                           gold.dim_community(current_posts(spark, data_dir)))
    return gold.order_dim_community(stored)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_activity(current_posts(spark, data_dir))


def dod_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dod_change(current_posts(spark, data_dir))


def moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.moving_avg(current_posts(spark, data_dir))


def vs_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.vs_moving_avg(current_posts(spark, data_dir))


def fct_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold fact, written, returned newest day first."""
    stored = replace_table(spark, "fct_daily_activity",
                           gold.fct_daily_activity(current_posts(spark, data_dir)))
    return gold.order_fact(stored)


def check_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Freshness of bronze at `as_of` (default: its latest ingest); raises when stale."""
    bronze = read_bronze(spark, data_dir)
    at = as_of if as_of is not None else latest_ingest(bronze)
    return checks.raise_if_stale(checks.freshness_check(bronze, at))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(checked_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(checked_models(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique_combination(checked_models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.relationship_checks(checked_models(spark, data_dir))


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve declared assertions on freshly built models."""
    return checks.declared_checks(checked_models(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All checks, freshness at `as_of` (default: the latest ingest in bronze)."""
    bronze = read_bronze(spark, data_dir)
    at = as_of if as_of is not None else latest_ingest(bronze)
    return checks.quality_summary(checked_models(spark, data_dir), bronze, at)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model from bronze and report its row count."""
    report, _ = publish.build_models(spark, read_bronze(spark, data_dir), warehouse(spark))
    return report


def checked_publish(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish silver and gold only after their checks pass."""
    bronze = read_bronze(spark, data_dir)
    at = as_of if as_of is not None else latest_ingest(bronze)
    return publish.checked_publish(spark, bronze, warehouse(spark), at)


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.post_version_history(observations(spark, data_dir))


def post_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.post_growth(observations(spark, data_dir))


def bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.bronze_dedup(read_bronze(spark, data_dir))
