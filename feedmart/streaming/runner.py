"""Starting file streams and running them to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Input of one micro-batch, at least one file.
BYTES_PER_BATCH = 10 * 2**30


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files under `path` (a folder or glob) read as a stream, in batches of bounded size."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
            .parquet(path))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through `handler`, then stop.

    State (deduplication keys, window counts) lives in RocksDB on executor
    disk and is checkpointed, so it can outgrow memory.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
