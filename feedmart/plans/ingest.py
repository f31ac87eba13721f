"""Ingest: resolve listing requests, wrap envelopes, land them, append to bronze.

A fetch run (batch) is all or nothing: if any request of the batch fails,
nothing of that batch is landed or appended. Fetch results are written
once before anything else reads them, so a retried downstream task or a
second action never calls the API again, and the random run ids assigned
while wrapping are fixed by landing the envelopes once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.config import DEFAULT_LISTING_LIMIT, DEFAULT_SOURCE, holds_data
from feedmart.schemas import ENVELOPE_COLUMNS
from feedmart.sources import bronze as bronze_table
from feedmart.sources import listing_api, ndjson

LISTING_FETCH_COLUMNS = [
    "request_id", "batch_id", "community", "attempts_used", "final_status", "succeeded",
    "backoff_seconds", "body",
]


def batch_outcome(resolved: DataFrame) -> DataFrame:
    """Per batch: requests, failed requests, envelopes to append, appended flag."""
    b = resolved.groupBy("batch_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_if(~F.col("succeeded")).alias("failed"))
    ok = F.col("failed") == 0
    return b.select("batch_id", "requests", "failed",
                    F.when(ok, F.col("requests")).otherwise(0).alias("envelopes"),
                    ok.alias("appended"))


def wrap_envelopes(resolved: DataFrame, source: str = DEFAULT_SOURCE,
                   limit: int | Column = DEFAULT_LISTING_LIMIT) -> DataFrame:
    """One envelope per succeeded request, with lineage fields.

    `run_id` is a fresh UUID per row; `ingested_at` is when the succeeding
    reply came. The body must be JSON: an invalid body fails the job.
    """
    return resolved.where("succeeded").select(
        "batch_id", "request_id",
        F.expr("uuid()").alias("run_id"),
        F.col("responded_at").alias("ingested_at"),
        F.lit(source).alias("source"), "community",
        F.format_string(listing_api.PARAMS_TEXT, F.lit(limit)).alias("params"),
        F.to_json(F.parse_json("body")).alias("raw_response"))


def complete_batches(resolved: DataFrame) -> DataFrame:
    """Resolved requests of the batches in which every request succeeded."""
    good = batch_outcome(resolved).where("appended").select("batch_id")
    return resolved.join(good, "batch_id", "left_semi")


@dataclass
class IngestPaths:
    """Where one ingest run keeps its fetch log, landed files and bronze."""

    fetched: str
    landing: str
    bronze: str


def land(envelopes: DataFrame, landing_path: str) -> None:
    """Land envelopes as NDJSON, one folder (and file) per batch.

    Each batch is a handful of requests, so clustering by batch puts each
    batch in a single file without a large shuffle.
    """
    cols = [F.parse_json(c).alias(c) if c in ndjson.PAYLOAD_COLUMNS else F.col(c)
            for c in ENVELOPE_COLUMNS]
    (envelopes.repartition("batch_id").select(*cols, "request_id", "batch_id")
        .write.mode("overwrite").option("ignoreNullFields", "false")
        .option("timestampFormat", ndjson.TIMESTAMP_FORMAT)
        .partitionBy("batch_id").json(landing_path))


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landed envelopes read back with the declared schema (FAILFAST), with lineage."""
    schema = T.StructType([*ndjson.LANDED_LINE.fields,
                           T.StructField("request_id", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    df = (spark.read.schema(schema).option("mode", "FAILFAST")
          .option("timestampFormat", ndjson.TIMESTAMP_FORMAT).json(landing_path))
    return df.select("batch_id", "request_id",
                     *[F.to_json(c).alias(c) if c in ndjson.PAYLOAD_COLUMNS else F.col(c)
                       for c in ENVELOPE_COLUMNS])


def daily_ingest(spark: SparkSession, replies: DataFrame, paths: IngestPaths,
                 partitions: int = 8, source: str = DEFAULT_SOURCE,
                 limit: int = DEFAULT_LISTING_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Fetch, wrap, land and append; returns (appended rows, load audit).

    Steps, each reading the stored output of the one before:
    1. resolve every request through the transport and store the results;
    2. wrap envelopes of complete batches and land them as NDJSON;
    3. read the landed files back and append them to bronze;
    4. audit rows built, lines written and rows loaded per batch.
    """
    listing_api.replay(replies, partitions, listing_api.listing_params(limit)) \
        .write.mode("overwrite").parquet(paths.fetched)
    resolved = spark.read.parquet(paths.fetched)

    envelopes = wrap_envelopes(complete_batches(resolved), source, limit)
    land(envelopes, paths.landing)
    landed = read_landed(spark, paths.landing)
    bronze_table.append(paths.bronze, landed.select(*ENVELOPE_COLUMNS))

    audit = load_audit(spark, resolved, envelopes, paths)
    return landed, audit


def load_audit(spark: SparkSession, resolved: DataFrame, envelopes: DataFrame, paths: IngestPaths) -> DataFrame:
    """Per batch: rows built, NDJSON lines written, rows now in bronze (0 when aborted)."""
    batches = resolved.select("batch_id").distinct()
    landed = read_landed(spark, paths.landing)
    built = envelopes.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_built"))
    written = (spark.read.text(paths.landing) if holds_data(spark, paths.landing)
               else spark.createDataFrame([], "value string, batch_id bigint"))
    lines = (written.where(F.length("value") > 0)
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines_written")))
    # Joining on the partition column too lets Spark prune bronze to the
    # ingest days of this load (dynamic partition pruning).
    mine = landed.select("run_id", "batch_id",
                         F.to_date("ingested_at").alias(bronze_table.PARTITION_COLUMN))
    in_bronze = (bronze_table.read(spark, paths.bronze)
                 .select("run_id", bronze_table.PARTITION_COLUMN)
                 .join(mine, ["run_id", bronze_table.PARTITION_COLUMN])
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_loaded")))
    out = batches.join(built, "batch_id", "left").join(lines, "batch_id", "left") \
        .join(in_bronze, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("rows_built", "lines_written", "rows_loaded")])


# Reference SQL (DuckDB) for request resolution, used by tests. Attempts are
# numbered 1, 2, 3 in the order served; a request ends at its first reply
# that is not a refusal, or after its third (or last) refusal.
LISTING_FETCH_SQL = """
WITH r AS (SELECT DISTINCT request_id, attempt, status, body FROM fetch_replies WHERE attempt <= 3),
req AS (SELECT request_id, any_value(batch_id) AS batch_id, any_value(community) AS community
        FROM fetch_replies GROUP BY 1),
term AS (SELECT request_id, min(attempt) AS t FROM r WHERE status NOT IN (403, 429) GROUP BY 1),
mx AS (SELECT request_id, max(attempt) AS m FROM r GROUP BY 1),
res AS (
  SELECT req.request_id, req.batch_id, req.community, term.t, coalesce(mx.m, 0) AS m,
         coalesce(term.t, mx.m, 0) AS used
  FROM req LEFT JOIN term USING (request_id) LEFT JOIN mx USING (request_id)
)
SELECT res.request_id, batch_id, community, CAST(used AS INTEGER) AS attempts_used,
       r.status AS final_status, coalesce(r.status = 200, false) AS succeeded,
       CAST(CASE WHEN t IS NOT NULL THEN pow(2, t - 1) - 1
                 WHEN m >= 3 THEN 3 ELSE pow(2, m) - 1 END AS BIGINT) AS backoff_seconds,
       CASE WHEN r.status = 200 THEN r.body END AS body
FROM res LEFT JOIN r ON r.request_id = res.request_id AND r.attempt = res.used
"""

FETCH_BATCH_OUTCOME_SQL = f"""
SELECT batch_id, requests, failed, CASE WHEN failed = 0 THEN requests ELSE 0 END AS envelopes,
       failed = 0 AS appended
FROM (SELECT batch_id, count(DISTINCT request_id) AS requests,
             count(*) FILTER (WHERE NOT succeeded) AS failed
      FROM ({LISTING_FETCH_SQL}) GROUP BY batch_id)
"""
