"""Loading landed NDJSON into bronze: whole files, line by line, exactly once.

Bronze is append-only. Appends land in their own folder next to the base
table, one sub-folder per load, so a load can be redone by overwriting its
own folder without touching anything else:

    <appends>/load=<id>/ingest_date=<day>/part-*.parquet

Exactly-once and continuous loading, built on these helpers, live in
`feedmart.streaming.landing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.config import holds_data
from feedmart.functions.json import child_field, children_array, json_scalar_text
from feedmart.plans.staging import TYPED_FIELDS, breaks_rule, child_scalars
from feedmart.schemas import ENVELOPE_COLUMNS
from feedmart.sources import landing, ndjson

LOAD_COLUMN = "load"
DAY_COLUMN = "ingest_date"


def ndjson_roundtrip(spark: SparkSession, envelopes: DataFrame, path: str) -> DataFrame:
    """Write envelopes as NDJSON under `path` and read them back strictly."""
    ndjson.write(envelopes, path)
    return ndjson.read(spark, path)


def write_load(rows: DataFrame, appends_path: str, load_id: str) -> None:
    """Write one load's envelope rows into its own folder, replacing a previous try."""
    (rows.select(*ENVELOPE_COLUMNS).withColumn(DAY_COLUMN, F.to_date("ingested_at"))
        .write.mode("overwrite").partitionBy(DAY_COLUMN)
        .parquet(f"{appends_path}/{LOAD_COLUMN}={load_id}"))


def read_appends(spark: SparkSession, appends_path: str) -> DataFrame | None:
    """Every appended envelope row, or None before the first append."""
    if not holds_data(spark, appends_path):
        return None
    return spark.read.parquet(appends_path).select(*ENVELOPE_COLUMNS)


def bronze_with_appends(spark: SparkSession, base: DataFrame, appends_path: str) -> DataFrame:
    """The bronze table: the base envelopes plus everything appended since."""
    extra = read_appends(spark, appends_path)
    base = base.select(*ENVELOPE_COLUMNS)
    return base if extra is None else base.unionByName(extra)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` once and read it back, so later steps reuse it without recomputing."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_files(spark: SparkSession, lines: DataFrame, appends_path: str, load_id: str,
               staging_path: str) -> DataFrame:
    """Whole-file load of landed lines; returns the per-file report.

    The per-line verdicts are stored once, so the strict JSON check runs a
    single time for both the append and the report.
    """
    verdicts = materialize(spark, landing.file_load(lines), staging_path)
    write_load(landing.file_rows(verdicts), appends_path, load_id)
    return landing.file_report(lines, verdicts)


def quarantine_lines(spark: SparkSession, lines: DataFrame, appends_path: str, load_id: str,
                     quarantine_path: str, staging_path: str) -> DataFrame:
    """Line-by-line load: good lines to bronze, bad lines to the quarantine table.

    Returns file_name, line_no, status and reason for every distinct line.
    """
    q = materialize(spark, landing.quarantine(lines), staging_path)
    write_load(q.where(F.col("status") == "loaded"), appends_path, load_id)
    (q.where(F.col("status") == "quarantined")
      .select("file_name", "line_no", F.col("line").alias("raw_line"), "reason")
      .write.mode("overwrite").parquet(f"{quarantine_path}/{LOAD_COLUMN}={load_id}"))
    return q.select("file_name", "line_no", "status", "reason")


def quarantine_posts(bronze: DataFrame, quarantine_path: str, load_id: str) -> None:
    """Write the posts of bronze that a rebuild leaves out, each with its first failing field."""
    scalars = child_scalars(bronze, keep=["run_id", "ingested_at", "community"])
    field, raw = first_failure({f: F.col(f) for f in TYPED_FIELDS})
    (scalars.select("run_id", "ingested_at", "community", "child_index", F.col("id").alias("post_id"),
                    field.alias("field"), raw.alias("raw_value"))
     .where(F.col("field").isNotNull())
     .write.mode("overwrite").parquet(f"{quarantine_path}/{LOAD_COLUMN}={load_id}"))


def first_failure(values: dict[str, Column]) -> tuple[Column, Column]:
    """Name and text of the first typed field that breaks its rule, else NULL."""
    checks = [(f, F.when(breaks_rule(f, values[f]), F.lit(True))) for f in TYPED_FIELDS]
    return (F.coalesce(*[F.when(bad, F.lit(f)) for f, bad in checks]),
            F.coalesce(*[F.when(bad, values[f]) for f, bad in checks]))


def typed_cast_failures(lines: DataFrame) -> DataFrame:
    """Children of landed lines whose typed fields break the rules, instead of failing.

    One row per failing child: the first of score, num_comments, is_self,
    created_utc whose non-null value is not a whole number (or not
    true/false for is_self), with that value as text.
    """
    p = landing.parsed_lines(lines).where("is_json")
    resp = F.variant_get("doc", "$.raw_response", "variant")
    kids = p.select("file_name", "line_no",
                    F.posexplode(children_array(resp)).alias("child_index", "child"))
    vals = {f: json_scalar_text(child_field(F.col("child"), f)) for f in TYPED_FIELDS}
    field, raw = first_failure(vals)
    return kids.select(
        "file_name", "line_no", F.col("child_index").cast("int"),
        json_scalar_text(child_field(F.col("child"), "id")).alias("post_id"),
        field.alias("field"), raw.alias("raw_value"),
    ).where(F.col("field").isNotNull())
