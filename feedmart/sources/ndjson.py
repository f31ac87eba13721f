"""NDJSON landing files: write envelopes one object per line, read them back strictly.

Payload columns are written as nested JSON (not quoted strings), NULL fields
are kept as `null`, non-ASCII text is not escaped, and instants keep their
microseconds and a numeric offset, so a write followed by a read loses
nothing. Reads use the declared envelope schema, never inference, and fail
on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.schemas import ENVELOPE_COLUMNS, LANDED_LINE

# Instants as ISO 8601 with microseconds and a numeric offset (+00:00).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
PAYLOAD_COLUMNS = ("params", "raw_response")


def to_landed(envelopes: DataFrame) -> DataFrame:
    """Envelope rows with the JSON payload columns parsed into variants."""
    return envelopes.select(*[F.parse_json(c).alias(c) if c in PAYLOAD_COLUMNS else F.col(c)
                              for c in ENVELOPE_COLUMNS])


def write(envelopes: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write envelope rows as UTF-8 NDJSON under `path`, replacing what was there."""
    w = to_landed(envelopes) if partition_by is None else to_landed(envelopes).withColumn(
        partition_by, envelopes[partition_by])
    writer = (w.write.mode("overwrite")
              .option("ignoreNullFields", "false")
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("encoding", "UTF-8"))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read landed NDJSON with the declared schema; a malformed line fails the read.

    Payloads come back as JSON text, value-equal to what was written.
    """
    df = (spark.read.schema(LANDED_LINE)
          .option("mode", "FAILFAST")
          .option("timestampFormat", TIMESTAMP_FORMAT)
          .json(path))
    return df.select(*[F.to_json(c).alias(c) if c in PAYLOAD_COLUMNS else F.col(c)
                       for c in ENVELOPE_COLUMNS])
