"""The bronze table: append-only envelopes, optionally partitioned by ingest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.schemas import ENVELOPE, ENVELOPE_COLUMNS

PARTITION_COLUMN = "ingest_date"


def append(bronze_path: str, envelopes: DataFrame) -> int:
    """Append envelope rows to the bronze table; return the rows added.

    Appending is not idempotent: the same batch appended twice appears
    twice. Callers that need exactly-once keep a load record.
    """
    obs = Observation("bronze_append")
    (envelopes.select(*ENVELOPE_COLUMNS)
        .withColumn(PARTITION_COLUMN, F.to_date("ingested_at"))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("append").partitionBy(PARTITION_COLUMN).parquet(bronze_path))
    return int(obs.get["rows"])


def read(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table with its `ingest_date` partition column, empty before the first rows."""
    return spark.read.schema(T.StructType([*ENVELOPE.fields, T.StructField(PARTITION_COLUMN, T.DateType())])).parquet(bronze_path)


def rewrite_partitioned(envelopes: DataFrame, bronze_path: str) -> None:
    """Write all envelopes as a bronze table partitioned by UTC ingest date.

    No shuffle: each task sorts its own rows by day and writes one file
    per day it holds, so a day holding a third of all rows is still written
    by many tasks in parallel rather than funnelled into one.
    """
    (envelopes.select(*ENVELOPE_COLUMNS)
        .withColumn(PARTITION_COLUMN, F.to_date("ingested_at"))
        .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(bronze_path))
