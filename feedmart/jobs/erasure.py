"""The job that erases deleted posts and rebuilds what was derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import scratch_path
from feedmart.jobs.common import warehouse
from feedmart.plans import erasure, publish
from feedmart.plans.parts import PartedTables
from feedmart.schemas import ENVELOPE
from feedmart.sources.tables import read_bronze


def erase_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, erase deleted posts from it, and publish models built from the result; returns the new bronze."""
    tables = PartedTables(spark, scratch_path(spark, "erasable-bronze"))
    tables.switch(tables.write(erasure.BRONZE, read_bronze(spark, data_dir), erasure.ingest_day()))
    erasure.erase_deleted_posts(tables)
    bronze = tables.read(erasure.BRONZE, ENVELOPE)
    publish.build_models(spark, bronze, warehouse(spark))
    return bronze
