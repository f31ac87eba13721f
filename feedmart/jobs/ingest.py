"""Jobs for fetching, wrapping, landing and loading envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import configure, lasting_path, scratch_path
from feedmart.plans import ingest
from feedmart.sources import listing_api
from feedmart.sources.tables import read_fetch_replies, read_watchlist
from feedmart.streaming import watchlist

# Requests in flight at once when replaying recorded replies.
FETCH_PARTITIONS = 8


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_api.replay(read_fetch_replies(spark, data_dir), FETCH_PARTITIONS,
                              listing_api.listing_params(5))


def listing_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded request resolved by the retry policy through a replay transport."""
    return _resolved(spark, data_dir).select(*ingest.LISTING_FETCH_COLUMNS)


def fetch_batch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: requests, failures, and whether the run may append."""
    return ingest.batch_outcome(_resolved(spark, data_dir))


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """An envelope for every succeeded request, whatever its batch."""
    return ingest.wrap_envelopes(_resolved(spark, data_dir)).drop("batch_id")


def _ingest_paths(spark: SparkSession) -> ingest.IngestPaths:
    configure(spark)
    root = scratch_path(spark, "ingest")
    return ingest.IngestPaths(f"{root}/fetched", f"{root}/landing", f"{root}/bronze")


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every batch, land complete ones as NDJSON, append them to bronze."""
    landed, _ = ingest.daily_ingest(spark, read_fetch_replies(spark, data_dir),
                                    _ingest_paths(spark), FETCH_PARTITIONS)
    return landed.select("batch_id", "request_id", *[c for c in landed.columns
                                                     if c not in ("batch_id", "request_id")])


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: rows built, NDJSON lines written and rows loaded into bronze."""
    _, audit = ingest.daily_ingest(spark, read_fetch_replies(spark, data_dir),
                                   _ingest_paths(spark), FETCH_PARTITIONS)
    return audit


def watchlist_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded runs of the watchlist, made once each and appended to a bronze table that lasts."""
    return watchlist.ingest_watchlist(spark, read_watchlist(spark, data_dir), lasting_path(spark, "watchlist", data_dir),
                                      read_fetch_replies(spark, data_dir))


def live_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for live runs: calls the listing API if a run is due, at most once a day."""
    return watchlist.ingest_watchlist(spark, read_watchlist(spark, data_dir), lasting_path(spark, "live_watchlist", data_dir))
