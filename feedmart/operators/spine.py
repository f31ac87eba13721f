"""Date bounds, a dense calendar spine and zero-filled daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, day_col: str) -> DataFrame:
    """Exactly one row: least and greatest non-NULL day (both NULL when none)."""
    return df.agg(F.min(day_col).alias("min_date"), F.max(day_col).alias("max_date"))


def date_spine(bounds: DataFrame, out: str = "date_day") -> DataFrame:
    """Every day from `min_date` to `max_date` inclusive; no rows for NULL bounds."""
    lo, hi = F.col("min_date"), F.col("max_date")
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    return bounds.select(F.explode(days).alias(out))


def zero_fill_daily(daily: DataFrame, group: str, day: str, value: str) -> DataFrame:
    """Dense per-group series from each group's first to last day, 0 on quiet days.

    The spine is generated per group from its own bounds (one small
    aggregate row per group), then joined back on (group, day): no global
    calendar is broadcast and nothing is collected to the driver.
    """
    bounds = daily.groupBy(group).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    spine = bounds.select(
        group, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day))
    return (spine.join(daily.select(group, day, value), [group, day], "left")
                 .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")))

