"""Models maintained from bronze read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.json import children_array, listing_variant
from feedmart.plans import incremental, staging
from feedmart.streaming.runner import file_stream, run_available


def hourly_ingest_counts(spark: SparkSession, bronze_path: str, schema, out_path: str,
                         checkpoint: str) -> DataFrame:
    """Envelopes and child posts per community in hourly ingest windows.

    A stateful windowed aggregation with no watermark, so no row is dropped
    as late; the state holds one small row per (hour, community). Each
    trigger writes the complete result, and the last one is returned.
    """
    stream = file_stream(spark, bronze_path, schema)
    kids = children_array(listing_variant(F.col("raw_response")))
    counts = (stream.groupBy(F.window("ingested_at", "1 hour").alias("w"),
                             F.lower("community").alias("community"))
              .agg(F.count(F.lit(1)).alias("envelopes"),
                   F.sum(F.coalesce(F.size(kids), F.lit(0))).cast("bigint").alias("children")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "community", "envelopes",
                      "children")
              .write.mode("overwrite").parquet(out_path))

    run_available(counts, handle, checkpoint, output_mode="complete")
    return spark.read.parquet(out_path)


def _merge_handler(spark: SparkSession, tables: incremental.IncrementalTables, with_fact: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_batch(spark, tables, staging.observations(batch), with_fact)
    return handle


def clean_posts(spark: SparkSession, bronze_path: str, schema,
                tables: incremental.IncrementalTables, checkpoint: str) -> DataFrame:
    """The current-posts table maintained from bronze as it streams in.

    Each micro-batch is merged by post_id (latest ingested_at, ties to the
    greater run_id), so arrival order and batching do not matter and no
    watermark ever drops an update to an old post. The table itself is the
    state; the checkpoint only tracks which input was merged.
    """
    run_available(file_stream(spark, bronze_path, schema),
                  _merge_handler(spark, tables, with_fact=False), checkpoint)
    return tables.read_posts(spark)


def daily_activity(spark: SparkSession, bronze_path: str, schema,
                   tables: incremental.IncrementalTables, checkpoint: str) -> DataFrame:
    """The daily fact maintained from bronze as it streams in, trends included.

    After each micro-batch's merge, the fact rows of the touched communities
    are rebuilt, so a late observation of an old post changes its day.
    """
    run_available(file_stream(spark, bronze_path, schema),
                  _merge_handler(spark, tables, with_fact=True), checkpoint)
    return tables.read_fact(spark)
