"""Jobs that load landed NDJSON lines into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import configure, scratch_path
from feedmart.jobs.common import warehouse
from feedmart.plans import loading, publish
from feedmart.streaming import landing as landing_streams
from feedmart.sources.tables import read_bronze, read_landing_lines, stream_source_path


def ndjson_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written as NDJSON and read back with the declared schema."""
    configure(spark)
    return loading.ndjson_roundtrip(spark, read_bronze(spark, data_dir),
                                    scratch_path(spark, "ndjson"))


def _load_paths(spark: SparkSession) -> dict[str, str]:
    configure(spark)
    root = scratch_path(spark, "load")
    return {"appends": f"{root}/bronze_appends", "quarantine": f"{root}/quarantine",
            "post_quarantine": f"{root}/post_quarantine",
            "staging": f"{root}/staging", "record": f"{root}/record",
            "checkpoint": f"{root}/checkpoint"}


def ndjson_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-file load of landed lines: a file with a bad line loads nothing."""
    p = _load_paths(spark)
    return loading.load_files(spark, read_landing_lines(spark, data_dir), p["appends"],
                              "files", p["staging"])


def ndjson_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-by-line load: good lines to bronze, bad lines quarantined with a reason."""
    p = _load_paths(spark)
    return loading.quarantine_lines(spark, read_landing_lines(spark, data_dir), p["appends"],
                                    "lines", p["quarantine"], p["staging"])


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after appending the files that load whole (no deduplication)."""
    p = _load_paths(spark)
    loading.load_files(spark, read_landing_lines(spark, data_dir), p["appends"], "files",
                       p["staging"])
    return loading.bronze_with_appends(spark, read_bronze(spark, data_dir), p["appends"])


def bronze_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each loading file exactly once; returns the record of appended files."""
    p = _load_paths(spark)
    return landing_streams.append_files_once(
        spark, read_landing_lines(spark, data_dir), p["appends"], p["record"])


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines streamed into bronze exactly once, bad lines quarantined."""
    p = _load_paths(spark)
    lines = read_landing_lines(spark, data_dir)
    return landing_streams.lines_to_bronze(
        spark, stream_source_path(data_dir, "landing_lines"), lines.schema,
        p["appends"], p["quarantine"], p["checkpoint"])


def typed_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of landed lines whose typed fields break the rules, written to quarantine."""
    p = _load_paths(spark)
    failures = loading.typed_cast_failures(read_landing_lines(spark, data_dir))
    return loading.materialize(spark, failures, p["quarantine"])


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append backfilled landed lines to bronze, rebuild the models, return the fact.

    Lines that fail validation are quarantined instead of appended. Posts in
    bronze whose fields break the typing rules are written to a quarantine
    table of their own and left out of the models.
    """
    p = _load_paths(spark)
    loading.quarantine_lines(spark, read_landing_lines(spark, data_dir), p["appends"],
                             "backfill", p["quarantine"], p["staging"])
    bronze = loading.bronze_with_appends(spark, read_bronze(spark, data_dir), p["appends"])
    loading.quarantine_posts(bronze, p["post_quarantine"], "backfill")
    _, models = publish.build_models(spark, bronze, warehouse(spark), leave_out_failing=True)
    return models["fct_daily_activity"]
