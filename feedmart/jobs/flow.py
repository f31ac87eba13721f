"""The daily flow: ingest, check freshness, build, test and publish."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import configure, scratch_path
from feedmart.jobs.common import latest_ingest, warehouse
from feedmart.plans import checks, ingest, loading, publish
from feedmart.sources.tables import read_bronze, read_fetch_replies

STEP_SCHEMA = "step string, status string, rows bigint, detail string"


def daily_refresh(spark: SparkSession, data_dir: str, as_of: datetime | None = None
                  ) -> DataFrame:
    """Run one daily cycle and report each step; a failed step skips the rest.

    1. ingest: fetch the recorded runs, land complete batches, append them;
    2. freshness: bronze must hold an envelope from the last 26 hours
       before `as_of` (default: the newest ingest in bronze);
    3. publish: build candidates, run every check, and publish silver and
       gold only when they pass (a failure keeps earlier versions).
    """
    configure(spark)
    root = scratch_path(spark, "daily")
    paths = ingest.IngestPaths(f"{root}/fetched", f"{root}/landing", f"{root}/appends")
    appends = f"{root}/appends"
    steps: list[tuple[str, str, int | None, str]] = []

    _, audit = ingest.daily_ingest(spark, read_fetch_replies(spark, data_dir), paths)
    appended = sum(r["rows_loaded"] for r in audit.collect())
    steps.append(("ingest", "ok", appended, "rows appended to bronze"))

    bronze = loading.bronze_with_appends(spark, read_bronze(spark, data_dir), appends)
    at = as_of if as_of is not None else latest_ingest(bronze)
    fresh = checks.freshness_check(bronze, at).first()
    if not fresh["passed"]:
        steps.append(("freshness", "failed", fresh["cnt"], f"no envelope since {at}"))
        steps.append(("publish", "skipped", None, "freshness failed"))
        return spark.createDataFrame(steps, STEP_SCHEMA)
    steps.append(("freshness", "ok", fresh["cnt"], "recent envelopes"))

    result = publish.checked_publish(spark, bronze, warehouse(spark), at).collect()
    for r in result:
        status = "published" if r["published"] else "held back"
        steps.append((f"publish {r['table_name']}", status, r["rows"],
                      f"{r['checks_failed']} failing checks"))
    return spark.createDataFrame(steps, STEP_SCHEMA)
