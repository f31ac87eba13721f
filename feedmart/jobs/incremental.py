"""Jobs that maintain models incrementally, from batches or from streams.

Each job keeps its tables below the shared folder, apart for each folder of
inputs. A job that was stopped goes on at its next call, and one that has
finished only takes in what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import configure, lasting_path
from feedmart.plans import gold, incremental
from feedmart.sources.tables import read_bronze, stream_source_path
from feedmart.streaming import bronze as bronze_streams


def _folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that a job keeps its tables and checkpoint in from call to call."""
    configure(spark)
    return lasting_path(spark, name, data_dir)


def incremental_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts maintained by merging bronze one UTC ingest day at a time."""
    tables = incremental.IncrementalTables(_folder(spark, "posts_by_day", data_dir))
    incremental.run_daily_batches(spark, read_bronze(spark, data_dir), tables, with_fact=False)
    return tables.read_posts(spark)


def incremental_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact refreshed after each ingest day, only for touched communities."""
    tables = incremental.IncrementalTables(_folder(spark, "fact_by_day", data_dir))
    incremental.run_daily_batches(spark, read_bronze(spark, data_dir), tables, with_fact=True)
    return gold.order_fact(tables.read_fact(spark))


def stream_hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes and children per community and ingest hour, from bronze as a stream."""
    folder = _folder(spark, "streamed_counts", data_dir)
    schema = read_bronze(spark, data_dir).schema
    return bronze_streams.hourly_ingest_counts(
        spark, stream_source_path(data_dir, "listing_envelopes"), schema, f"{folder}/counts", f"{folder}/checkpoint")


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts maintained from bronze read as a stream."""
    folder = _folder(spark, "streamed_posts", data_dir)
    schema = read_bronze(spark, data_dir).schema
    return bronze_streams.clean_posts(spark, stream_source_path(data_dir, "listing_envelopes"), schema,
                                      incremental.IncrementalTables(f"{folder}/tables"), f"{folder}/checkpoint")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact maintained from bronze read as a stream."""
    folder = _folder(spark, "streamed_fact", data_dir)
    schema = read_bronze(spark, data_dir).schema
    return gold.order_fact(bronze_streams.daily_activity(
        spark, stream_source_path(data_dir, "listing_envelopes"), schema,
        incremental.IncrementalTables(f"{folder}/tables"), f"{folder}/checkpoint"))
