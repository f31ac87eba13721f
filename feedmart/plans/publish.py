"""Materialisation and checked publishing of the warehouse tables.

Plain Parquet has no transactions and cannot overwrite a table that the
same query reads, so tables are written as immutable versions:

    <root>/<table>/v=<version>/         one folder per build
    <root>/_published/                  append-only log of published versions

A build writes candidate versions, checks them on Spark, and only then
appends one log record naming every table it publishes. That single append
is one job commit, so the three gold tables become visible together or not
at all, and a failed build leaves the previous versions readable. Readers
resolve a table through the log; the log is small (one row per table per
publish), so resolving it is a tiny aggregate.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.config import holds_data
from feedmart.config import SITE_ORIGIN
from feedmart.plans import checks, gold, silver, staging

GOLD_TABLES = ("dim_date", "dim_community", "fct_daily_activity")
MODEL_TABLES = ("posts_clean", *GOLD_TABLES)


@dataclass
class CheckedVersion:
    """A stored table version, its number of rows and the outcome of its declared checks."""

    stored: DataFrame
    rows: int
    summary: list[tuple[str, str, str, int, bool]]


@dataclass
class Warehouse:
    """Versioned Parquet tables under one shared root folder."""

    spark: SparkSession
    root: str

    def _log_path(self) -> str:
        return f"{self.root}/_published"

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write_version(self, table: str, df: DataFrame, version: str) -> tuple[str, int]:
        """Write `df` as a new version of `table`; return its path and row count.

        The count is observed while writing, so the data is produced once.
        """
        obs = Observation(f"rows_{table}_{version}")
        path = self.version_path(table, version)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return path, int(obs.get["rows"])

    def write_checked(self, table: str, df: DataFrame, version: str) -> "CheckedVersion":
        """Write `df` as a new version of `table` and check it by what was counted meanwhile."""
        seen, path = Observation(f"checks_{table}_{version}"), self.version_path(table, version)
        checks.count_failing_rows(table, df, seen).write.mode("overwrite").parquet(path)
        stored = self.read_path(path)
        return CheckedVersion(stored, seen.get["rows"], checks.checks_from_counts(table, seen.get, stored))

    def write_versions(self, tables: Mapping[str, DataFrame], version: str
                       ) -> dict[str, tuple[str, int]]:
        """Write independent tables as concurrent Spark jobs; return paths and counts.

        Each table is its own job; submitting them together lets their
        small stages share the cluster instead of running one after another.
        """
        if len(tables) <= 1:
            return {n: self.write_version(n, df, version) for n, df in tables.items()}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {n: pool.submit(self.write_version, n, df, version)
                       for n, df in tables.items()}
            return {n: f.result() for n, f in futures.items()}

    def read_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(self, versions: Mapping[str, str]) -> None:
        """Record `table -> version` for all given tables in one append."""
        now = datetime.now(timezone.utc)
        rows = [(t, v, self.version_path(t, v), now) for t, v in versions.items()]
        log = self.spark.createDataFrame(
            rows, "table_name string, version string, path string, published_at timestamp")
        log.coalesce(1).write.mode("append").parquet(self._log_path())

    def published(self) -> DataFrame:
        """The latest published version of each table."""
        if not holds_data(self.spark, self._log_path()):
            return self.spark.createDataFrame(
                [], "table_name string, version string, path string, published_at timestamp")
        log = self.spark.read.parquet(self._log_path())
        return log.groupBy("table_name").agg(
            F.max_by(F.struct("version", "path", "published_at"), "published_at").alias("v")
        ).select("table_name", "v.version", "v.path", "v.published_at")

    def current(self, table: str) -> DataFrame | None:
        """The published version of `table`, or None if it was never published."""
        row = self.published().where(F.col("table_name") == table).first()
        return None if row is None else self.read_path(row["path"])


def new_version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def build_gold(posts: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": gold.dim_date(posts),
        "dim_community": gold.dim_community(posts),
        "fct_daily_activity": gold.fct_daily_activity(posts),
    }


def build_models(spark: SparkSession, bronze: DataFrame, warehouse: Warehouse,
                 origin: str = SITE_ORIGIN, leave_out_failing: bool = False
                 ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build staging, silver and gold from bronze; report each model's rows.

    Staging is a temporary view recomputed on read. The current-posts table
    is written first and read back, so the three gold tables share one
    stored input instead of recomputing the flatten and the window. Each
    table replaces its previous version in the publish log. Posts that break
    the typing rules fail the job, or are left out with `leave_out_failing`.
    """
    obs = staging.observations(bronze, origin, leave_out_failing)
    stg = obs.drop("child_index")
    stg.createOrReplaceTempView("stg_posts")
    stg_rows = Observation("rows_stg_posts")
    version = new_version()
    clean_path, clean_rows = warehouse.write_version(
        "posts_clean", silver.posts_clean(obs.observe(stg_rows, F.count(F.lit(1)).alias("rows"))),
        version)
    posts = warehouse.read_path(clean_path)
    sizes = {"stg_posts": int(stg_rows.get["rows"]), "posts_clean": clean_rows}
    models = {"posts_clean": posts}
    for name, (path, n) in warehouse.write_versions(build_gold(posts), version).items():
        sizes[name] = n
        models[name] = warehouse.read_path(path)
    warehouse.publish({t: version for t in MODEL_TABLES})
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    report = spark.createDataFrame(list(sizes.items()), "model string, rows bigint")
    return report, models


def checked_publish(spark: SparkSession, bronze: DataFrame, warehouse: Warehouse,
                    as_of: datetime | None = None, origin: str = SITE_ORIGIN) -> DataFrame:
    """Write candidates, checking them meanwhile, and publish only what passes.

    * Nothing is published when bronze is stale.
    * posts_clean is published when it and freshness pass.
    * The three gold tables are published together, only when posts_clean
      is and every gold check, relationships included, passes.

    Returns one row per table: rows, checks_failed, published.
    """
    version = new_version()
    fresh = checks.freshness_summary(bronze, as_of).first()["passed"]

    obs = staging.observations(bronze, origin)
    written = {"posts_clean": warehouse.write_checked("posts_clean", silver.posts_clean(obs), version)}
    models = build_gold(written["posts_clean"].stored)
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        jobs = {name: pool.submit(warehouse.write_checked, name, df, version) for name, df in models.items()}
        written |= {name: job.result() for name, job in jobs.items()}

    outcomes = [row for table in written.values() for row in table.summary]
    outcomes += checks.relationship_summary({name: table.stored for name, table in written.items()}).collect()
    failed = Counter(table for table, _, _, _, passed in outcomes if not passed)

    silver_ok = fresh and not failed["posts_clean"]
    gold_ok = silver_ok and not any(failed[t] for t in GOLD_TABLES)
    to_publish = {}
    if silver_ok:
        to_publish["posts_clean"] = version
    if gold_ok:
        to_publish.update({t: version for t in GOLD_TABLES})
    if to_publish:
        warehouse.publish(to_publish)

    rows = [(t, written[t].rows, failed[t], t in to_publish) for t in MODEL_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, checks_failed bigint, published boolean")
