"""Keep the newest row per key (type-1 current state)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under `order` (newest first).

    Expressed as `row_number() = 1`, which Spark plans as a
    `WindowGroupLimit` on both sides of the shuffle: each map task already
    keeps only its best row per key, so a hot key sends one row per task
    across the network instead of all of its observations. NULL keys form
    one group, as in SQL `PARTITION BY`.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))
