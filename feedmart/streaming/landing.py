"""Landed lines to bronze as streams: exactly-once file appends and line loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.config import holds_data
from feedmart.plans.loading import LOAD_COLUMN, read_appends, write_load
from feedmart.schemas import ENVELOPE_COLUMNS
from feedmart.sources import landing
from feedmart.streaming.runner import file_stream, run_available


def append_files_once(spark: SparkSession, lines: DataFrame, appends_path: str, record_path: str) -> DataFrame:
    """Append each loading file to bronze exactly once, across stops and restarts.

    A file is judged by all of its lines, however they are stored. A load
    first records which files it takes, then overwrites its own folder, and
    last records what it appended. A load that was stopped in between is done
    again with the same files before new files are taken. Returns the record.
    """
    planned, done = f"{record_path}/planned", f"{record_path}/done"
    record = f"file_name string, rows_appended bigint, {LOAD_COLUMN} bigint"
    verdicts = landing.file_rows(landing.file_load(lines))

    def loads(path: str) -> DataFrame:
        found = spark.read.schema(record).parquet(path) if holds_data(spark, path) else spark.createDataFrame([], record)
        return found.select("file_name", "rows_appended", LOAD_COLUMN)

    def run(load: int) -> None:
        files = loads(planned).where(F.col(LOAD_COLUMN) == load).select("file_name")
        write_load(verdicts.join(files, "file_name", "left_semi"), appends_path, str(load))
        (verdicts.join(files, "file_name", "left_semi").groupBy("file_name").agg(F.count("*").alias("rows_appended"))
            .write.mode("overwrite").parquet(f"{done}/{LOAD_COLUMN}={load}"))

    stopped = loads(planned).join(loads(done), LOAD_COLUMN, "left_anti").agg(F.min(LOAD_COLUMN)).first()[0]
    if stopped is not None:
        run(stopped)
    new = verdicts.select("file_name").distinct().join(loads(planned), "file_name", "left_anti")
    following = (loads(planned).agg(F.max(LOAD_COLUMN)).first()[0] or 0) + 1
    new.write.mode("overwrite").parquet(f"{planned}/{LOAD_COLUMN}={following}")
    if not loads(planned).where(F.col(LOAD_COLUMN) == following).isEmpty():
        run(following)
    return loads(done).select("file_name", "rows_appended")


def lines_to_bronze(spark: SparkSession, lines_path: str, lines_schema, appends_path: str,
                    quarantine_path: str, checkpoint: str) -> DataFrame:
    """Stream landed lines into bronze, quarantining bad ones, exactly once.

    A line is identified by (file_name, line_no); the stream drops keys it
    has seen before (state kept in the checkpoint), so lines delivered
    twice or replayed after a restart load once. Returns the appended rows.
    """
    stream = file_stream(spark, lines_path, lines_schema).dropDuplicates(
        ["file_name", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        q = landing.quarantine(batch).persist()
        write_load(q.where(F.col("status") == "loaded"), appends_path, str(batch_id))
        (q.where(F.col("status") == "quarantined")
          .select("file_name", "line_no", F.col("line").alias("raw_line"), "reason")
          .write.mode("overwrite").parquet(f"{quarantine_path}/{LOAD_COLUMN}={batch_id}"))
        q.unpersist()

    run_available(stream, handle, checkpoint)
    appended = read_appends(spark, appends_path)
    if appended is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'timestamp' if c == 'ingested_at' else 'string'}" for c in ENVELOPE_COLUMNS))
    return appended
