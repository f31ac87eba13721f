"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(day: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds a Thursday)."""
    return F.weekofyear(day).cast("bigint")


def iso_year(day: Column) -> Column:
    """ISO 8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("bigint")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(day).isin(1, 7)


def calendar_attributes(day: Column) -> list[Column]:
    """The nine attributes of the date dimension, in output order."""
    return [
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month"),
        F.dayofmonth(day).cast("bigint").alias("day"),
        # Sunday = 1 ... Saturday = 7
        F.dayofweek(day).cast("bigint").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        iso_week(day).alias("iso_week"),
        iso_year(day).alias("iso_year"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        is_weekend(day).alias("is_weekend"),
    ]
