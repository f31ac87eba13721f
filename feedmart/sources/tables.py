"""Input tables, read with their declared columns only."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import configure, table_path
from feedmart.schemas import ENVELOPE_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """`<data_dir>/<name>.parquet` as a DataFrame (columns pruned at the scan)."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze envelope table `listing_envelopes`."""
    return read_table(spark, data_dir, "listing_envelopes").select(*ENVELOPE_COLUMNS)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").select("file_name", "line_no", "line")


def read_fetch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_replies").select(
        "request_id", "batch_id", "community", "attempt", "status", "body", "responded_at")


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watched_communities").select(
        "community", "listing_limit", "active", "category", "added_at")


def stream_source_path(data_dir: str, name: str) -> str:
    """A path a file-stream source can watch for the table `name`.

    A table stored as a folder is watched as that folder; a table stored
    as one file is matched by a glob, since a stream source needs a folder
    or a pattern rather than a single file.
    """
    path = table_path(data_dir, name)
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
