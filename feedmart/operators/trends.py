"""Row-based trends over a sparse per-group series.

The series has one row per active day only; "previous" and "trailing" are
counted in rows, not calendar days. Inputs here are already aggregated to
one row per (group, day), so the window's shuffle carries a small table
even when one group holds most of the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_previous_row_change(df: DataFrame, value: str, group: str, order: str,
                            out: str) -> DataFrame:
    """`value` minus the previous row's within `group`; NULL on the first row."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn(out, F.col(value) - F.lag(value).over(w))


def add_trailing_mean(df: DataFrame, value: str, group: str, order: str,
                      rows: int, out: str, deviation_out: str | None = None) -> DataFrame:
    """Mean of `value` over the current row and up to `rows - 1` before it.

    With `deviation_out`, also add `value` minus that mean (a difference,
    0.0 on a group's first row).
    """
    w = Window.partitionBy(group).orderBy(order).rowsBetween(-(rows - 1), 0)
    df = df.withColumn(out, F.avg(value).over(w))
    if deviation_out:
        df = df.withColumn(deviation_out, F.col(value) - F.col(out))
    return df
