"""Data checks as Spark jobs.

Each check has two forms: `*_violations` returns the offending rows (no
rows means a pass), and `*_failures` returns a one-row count for the
summary tables. Counting is a map-side partial aggregate in every case, so
no check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL (one failure per row)."""
    return df.where(F.col(column).isNull())


def not_null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, failures (NULL rows).

    All columns of a table are counted in a single scan with `count_if`.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                      for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures"))
                     for i, c in enumerate(columns)])
    return counts.select(F.inline(rows)).select(
        F.lit(table).alias("table_name"), "column_name", "failures")


def unique_violations(df: DataFrame, columns: Sequence[str], ignore_nulls: bool) -> DataFrame:
    """Key values occurring more than once, with their count.

    With `ignore_nulls` (a single-column uniqueness test) NULLs never fail;
    without it (a combination test) NULLs group together like any value.
    """
    cols = list(columns)
    src = df.select(*cols)
    if ignore_nulls:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return src.groupBy(*cols).count().where(F.col("count") > 1)


def unique_failures(df: DataFrame, columns: Sequence[str], ignore_nulls: bool) -> DataFrame:
    """One row: failures, the number of distinct key values occurring more than once."""
    return unique_violations(df, columns, ignore_nulls).agg(F.count(F.lit(1)).alias("failures"))


def with_copies(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Adds `name`: how many rows have this row's values in `columns` (NULL equal to NULL).

    A table that was just grouped or ranked by these columns is still spread by
    them, so counting them again moves no rows.
    """
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*columns)))


def relationship_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL `fk` has no `pk` in the parent.

    A left anti join: with adaptive execution the parent (a dimension) is
    broadcast when its measured size is below the broadcast threshold, and
    shuffled otherwise, so no unchecked broadcast is forced here.
    """
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return (child.where(F.col(fk).isNotNull())
                 .join(keys, F.col(fk) == F.col("_pk"), "left_anti"))


def relationship_failures(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return relationship_violations(child, fk, parent, pk).agg(
        F.count(F.lit(1)).alias("failures"))


def freshness(bronze: DataFrame, as_of: Column, hours: int, column: str = "ingested_at",
              partition_column: str | None = None) -> DataFrame:
    """One row: as_of, cnt (rows with `column >= as_of - hours`, inclusive, no upper bound), passed.

    With `partition_column` (the UTC ingest date of a partitioned bronze),
    the same bound on the date lets the scan skip old partitions.
    """
    bound = as_of - F.make_interval(hours=F.lit(hours))
    recent = bronze.where(F.col(column) >= bound)
    if partition_column:
        recent = recent.where(F.col(partition_column) >= F.to_date(bound))
    return recent.agg(F.count(F.lit(1)).alias("cnt")).select(
        as_of.cast("timestamp").alias("as_of"), "cnt", (F.col("cnt") > 0).alias("passed"))
