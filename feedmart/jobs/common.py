"""Helpers shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.config import configure, scratch_path, shared_dir
from feedmart.plans import silver, staging
from feedmart.plans.publish import Warehouse, build_gold, new_version
from feedmart.sources.tables import read_bronze


def warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse under the shared folder of this session."""
    configure(spark)
    return Warehouse(spark, f"{shared_dir(spark)}/warehouse")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.observations(read_bronze(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """posts_clean computed from the bronze table in `data_dir`."""
    return silver.posts_clean(observations(spark, data_dir))


def checked_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four models as far as checks read them.

    The current posts are stored once, with their numbers and times but no texts, and
    each check works out what it needs of the gold tables from them.
    """
    path = scratch_path(spark, "checked-posts")
    current_posts(spark, data_dir).select(
        "post_id", "community", "ingested_at", "score", "num_comments", "created_ts").write.parquet(path)
    posts = spark.read.parquet(path)
    return {"posts_clean": posts, **build_gold(posts)}


def latest_ingest(bronze: DataFrame) -> datetime | None:
    """The greatest ingested_at in bronze (one scalar, computed on Spark)."""
    return bronze.agg(F.max("ingested_at")).first()[0]


def replace_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as the new version of table `name` and return the stored rows."""
    wh = warehouse(spark)
    version = new_version()
    path, _ = wh.write_version(name, df, version)
    wh.publish({name: version})
    return wh.read_path(path)

