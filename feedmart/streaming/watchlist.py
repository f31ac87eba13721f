"""Fetch the watchlist run after run and append each complete run to bronze.

One entry point, `ingest_watchlist`, serves live runs, which call the listing
API, and recorded ones, whose replies lie in a table. Its folder holds all that
lasts from call to call:

    checkpoint    how many runs have been made
    outcomes      one row for each request, stored as soon as it has finished
    tables        bronze, in one part for each run (see `plans.parts`)

A run that was stopped goes on with the requests that have no outcome yet.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedmart.config import DEFAULT_LISTING_LIMIT, DEFAULT_SOURCE, SITE_ORIGIN, holds_data, scratch_path
from feedmart.plans import ingest
from feedmart.plans.parts import PartedTables
from feedmart.schemas import ENVELOPE_COLUMNS
from feedmart.sources import listing_api
from feedmart.sources.run_source import due_runs
from feedmart.streaming.runner import run_available

ENVELOPE_TYPES = ", ".join(f"{c} {'timestamp' if c == 'ingested_at' else 'string'}" for c in ENVELOPE_COLUMNS)
OUTCOMES = f"{listing_api.RESULT_SCHEMA}, listing_limit int"
# Requests of a live run that are in flight at once, and recorded ones that are answered in one job.
LIVE_WAVE, RECORDED_WAVE = 4, 8192
# Requests are stored in groups of about this size, which are collected one after the other.
GROUP_SIZE = 4096


def active_communities(watchlist: DataFrame) -> DataFrame:
    """The communities to fetch, in lower case, with the greatest limit of their spellings."""
    return watchlist.where("active").groupBy(F.lower("community").alias("name")).agg(F.max("listing_limit").alias("listing_limit"))


def recorded_runs(replies: DataFrame) -> DataFrame:
    """Recorded fetch runs in the order they were made: `batch_id`, `run_at` (its latest reply) and `run`, from 1."""
    runs = replies.groupBy("batch_id").agg(F.max("responded_at").alias("run_at"))
    return runs.withColumn("run", F.row_number().over(Window.orderBy("run_at", "batch_id")))


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The finished requests; one whose task was repeated counts once."""
    path = f"{folder}/outcomes"
    found = spark.read.schema(OUTCOMES).parquet(path) if holds_data(spark, path) else spark.createDataFrame([], OUTCOMES)
    return found.dropDuplicates(["request_id"])


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The envelopes of all complete runs so far."""
    return PartedTables(spark, f"{folder}/tables").read("bronze", ENVELOPE_TYPES)


def fetch(spark: SparkSession, requests: DataFrame, folder: str, make_transport: Callable[[dict], listing_api.Transport],
          wave: int, sleep: Callable[[float], None]) -> None:
    """Make the requests that have no outcome yet, `wave` at a time, in the order of their runs.

    What is left to do is worked out once and stored in groups, so the work
    grows with the number of requests and not with its square.
    """
    order, path = ["batch_id", "request_id"], scratch_path(spark, "requests")
    left = requests.join(read_outcomes(spark, folder).select("request_id"), "request_id", "left_anti").select(*requests.columns)
    groups = math.ceil(left.count() / GROUP_SIZE)
    if not groups:
        return
    left.repartitionByRange(groups, *order).withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(path)
    due = spark.read.parquet(path)
    for group in range(groups):
        rows = due.where(F.col("part") == group).select(*requests.columns).orderBy(*order).collect()
        for start in range(0, len(rows), wave):
            _fetch_wave(spark, rows[start:start + wave], _types(requests), folder, make_transport, sleep)


def _fetch_wave(spark: SparkSession, rows: list[Row], types: str, folder: str, make_transport: Callable[[dict], listing_api.Transport],
                sleep: Callable[[float], None]) -> None:
    """Make the requests in `rows` at once, each in a task of its own.

    This way of committing makes the file of a task final when the task ends,
    not when all have ended, so a stop repeats no finished request.
    """
    listed = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"task bigint, {types}")
    alone = spark.range(0, len(rows), 1, len(rows)).join(F.broadcast(listed), F.col("id") == F.col("task")).drop("id", "task")
    (listing_api.resolve(alone, make_transport, listing_api.listing_params(DEFAULT_LISTING_LIMIT), sleep)
        .join(F.broadcast(listed.select(F.col("request_id").alias("_request"), "listing_limit")), F.col("request_id") == F.col("_request"))
        .drop("_request").write.mode("append")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{folder}/outcomes"))


def _types(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def make_runs(spark: SparkSession, requests: DataFrame, folder: str, replies: DataFrame | None,
              make_transport: Callable[[dict], listing_api.Transport], wave: int, sleep: Callable[[float], None]) -> None:
    """Finish the runs that `requests` belong to, and append the complete ones to bronze, all in one step.

    Runs that are done are left alone.
    """
    tables = PartedTables(spark, f"{folder}/tables")
    done = spark.createDataFrame([(int(run),) for table, run in tables.current() if table == "done"], "batch_id bigint")
    requests = requests.join(done, "batch_id", "left_anti")
    fetch(spark, requests, folder, make_transport, wave, sleep)
    runs = [r.batch_id for r in requests.select("batch_id").distinct().collect()]
    if not runs:
        return
    complete = ingest.complete_batches(read_outcomes(spark, folder).join(done, "batch_id", "left_anti"))
    envelopes = ingest.wrap_envelopes(
        complete if replies is None else listing_api.with_bodies(complete, replies), DEFAULT_SOURCE, F.col("listing_limit"))
    new = tables.write("bronze", envelopes.select("batch_id", *ENVELOPE_COLUMNS), F.col("batch_id"))
    tables.switch(new | {("done", str(run)): "" for run in runs})


def ingest_watchlist(spark: SparkSession, watchlist: DataFrame, folder: str, replies: DataFrame | None = None,
                     every: float = 86_400, origin: str = SITE_ORIGIN, user_agent: str = "feedmart/0.1") -> DataFrame:
    """Make the runs that are due; returns a row for each request ever made below `folder`.

    Without `replies`, the listing API is called for every active community
    of the watchlist, once in `every` seconds however often this is called.
    Runs missed while nothing was running are not made up for, as listings
    show the present. With `replies`, each recorded run is made, but only its
    requests for active communities. A run appends all of its envelopes, or
    none if a request failed.
    """
    active = active_communities(watchlist)

    def handle(batch: DataFrame, _: int) -> None:
        last = batch.agg(F.max("run")).first()[0]
        if last is None:
            return
        if replies is None:
            requests = active.select(F.xxhash64("name", F.lit(last)).alias("request_id"), F.lit(last).cast("bigint").alias("batch_id"),
                                     F.col("name").alias("community"), "listing_limit")
            api = listing_api.HttpTransport(origin, user_agent)
            make_runs(spark, requests, folder, None, lambda _: api, LIVE_WAVE, time.sleep)
        else:
            due = recorded_runs(replies).where(F.col("run") <= last).select("batch_id")
            requests = (listing_api.recorded_attempts(replies).join(due, "batch_id")
                        .join(active, F.lower("community") == F.col("name")).drop("name"))
            make_runs(spark, requests, folder, replies, listing_api.recorded_transport, RECORDED_WAVE, lambda _: None)

    runs = {"every": str(every)} if replies is None else {"runs": str(replies.select("batch_id").distinct().count())}
    run_available(due_runs(spark, **runs), handle, f"{folder}/checkpoint")
    made = read_outcomes(spark, folder)
    complete = ingest.batch_outcome(made).select("batch_id", "appended")
    return made.join(complete, "batch_id").select(
        "request_id", "batch_id", F.lower("community").alias("community"), "listing_limit", "attempts_used", "succeeded", "appended")


# Reference SQL (DuckDB) for recorded runs, used by tests.
WATCHLIST_INGEST_SQL = f"""
WITH resolved AS ({ingest.LISTING_FETCH_SQL}),
active AS (SELECT lower(community) AS name, max(listing_limit) AS listing_limit FROM watched_communities WHERE active GROUP BY 1),
made AS (SELECT * FROM resolved JOIN active ON lower(community) = name)
SELECT request_id, batch_id, name AS community, listing_limit, attempts_used, succeeded,
       bool_and(succeeded) OVER (PARTITION BY batch_id) AS appended
FROM made
"""
