"""Point-in-time views: what the warehouse looked like at an ingest cut-off."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.config import as_instant
from feedmart.plans import gold, silver
from feedmart.schemas import FACT_COLUMNS


def fact_as_of(obs: DataFrame, cutoff: datetime | str) -> DataFrame:
    """The daily fact built only from envelopes ingested at or before `cutoff`."""
    return gold.fct_daily_activity(silver.posts_as_of(obs, cutoff))


def fact_change_audit(obs: DataFrame, t1: datetime | str, t2: datetime | str) -> DataFrame:
    """Fact rows that differ between cut-offs `t1` and `t2` (NULL equal to NULL).

    Both facts are small aggregates, so the full outer join on the
    null-safe key compares two compact tables.
    """
    if as_instant(t1) >= as_instant(t2):
        raise ValueError("the first cut-off must precede the second")
    a = fact_as_of(obs, t1).select(*[F.col(c).alias(f"a_{c}") for c in FACT_COLUMNS])
    b = fact_as_of(obs, t2).select(*[F.col(c).alias(f"b_{c}") for c in FACT_COLUMNS])
    key = (F.col("a_date_day").eqNullSafe(F.col("b_date_day"))
           & F.col("a_community").eqNullSafe(F.col("b_community")))
    j = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), key, "full_outer")
    same = F.lit(True)
    for c in FACT_COLUMNS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (F.when(F.col("_a").isNull(), "added")
               .when(F.col("_b").isNull(), "removed").otherwise("changed"))
    return j.where(F.col("_a").isNull() | F.col("_b").isNull() | ~same).select(
        F.coalesce("a_date_day", "b_date_day").alias("date_day"),
        F.when(F.col("_a").isNotNull(), F.col("a_community"))
         .otherwise(F.col("b_community")).alias("community"),
        change.alias("change"),
        F.col("a_posts_count").alias("posts_count_before"),
        F.col("b_posts_count").alias("posts_count_after"),
        F.col("a_total_score").alias("total_score_before"),
        F.col("b_total_score").alias("total_score_after"))
