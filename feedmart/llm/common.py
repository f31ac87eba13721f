"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.config import shared_dir, ship_code

# A word is a run of anything but ASCII white space. `bytes.split()` cuts
# UTF-8 text at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_ID = "row_id"
LEAF_PARTS = "spark.sql.leafNodeDefaultParallelism"


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder.

    The stored rows outlive lost executors, and later steps read them
    instead of repeating the work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fix_splits(spark: SparkSession) -> None:
    """Let the session split stored tables into the same parts at every read.

    Spark aims at one part for each core that is registered at that moment,
    unless the session names a number. The first call names the present one.
    """
    if not spark.conf.get(LEAF_PARTS, None):
        spark.conf.set(LEAF_PARTS, str(spark.sparkContext.defaultParallelism))


def numbered(documents: DataFrame) -> DataFrame:
    """`documents` with a `row_id` for each row, whatever its columns hold.

    The number is the row's place in the stored table, so that two reads of
    the table give a row the same number; repeated rows and rows without a
    `doc_id` stay apart. An input column named `row_id` is replaced. Reads
    agree when executors come or go between them, as splits are fixed first.
    """
    fix_splits(documents.sparkSession)
    return documents.withColumn(ROW_ID, F.monotonically_increasing_id())


def map_batches(
    df: DataFrame, columns: Sequence[Column | str], function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `function` to the Arrow batches of the selected columns, task by task.

    Spark keeps Python processes for later tasks, so memory that Arrow holds back is given up at the end.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.select(*columns).mapInArrow(run, schema)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; a missing text is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def running_totals(rows: DataFrame, groups: Sequence[str], by: Sequence[str], value: str, before: str, overall: str) -> DataFrame:
    """Add what `value` sums to over the earlier rows of a group, and over all of it.

    `rows` has a column `range` that rises with the order `by`. Only the rows
    of one range are sorted together; sums by range, one small row each, give
    every range what lies before it. So a group may hold most of the table.
    """
    keys = [*groups, "range"]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("in_range"))
    upto = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sums.select(
        *[F.col(k).alias(f"of_{k}") for k in keys],
        (F.sum("in_range").over(upto) - F.col("in_range")).alias("range_start"),
        F.sum("in_range").over(Window.partitionBy(*groups)).alias(overall),
    )
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    earlier = Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, same)
            .withColumn(before, F.col("range_start") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .drop("range", "range_start", *[f"of_{k}" for k in keys]))


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """`documents` without the rows whose `row_id` is in `dropped`; columns stay as they are."""
    rows = numbered(documents.select(F.struct("*").alias("document")))
    gone = dropped.select(F.col(ROW_ID).alias("gone"))
    return rows.join(gone, F.col(ROW_ID) == F.col("gone"), "left_anti").select("document.*")


# Rows are marked by what their number leaves after division by this prime, one bit each.
MARKS = 8_388_593
MARKS_IN_PART = 32_768


def marks(rows: DataFrame) -> np.ndarray:
    """A filter of fixed size for the row numbers in the only column of `rows`.

    `marks(rows)[numbers % MARKS]` is true for every number in `rows` and for few others,
    as long as there are far fewer rows than marks. It lets a scan pass over
    rows that a later join would drop.
    """
    mark = F.col(rows.columns[0]) % MARKS
    parts = (rows.select(mark.alias("mark")).groupBy(F.floor(F.col("mark") / MARKS_IN_PART).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("mark") % MARKS_IN_PART).alias("bits")).collect())
    found = np.zeros((MARKS // MARKS_IN_PART + 1, MARKS_IN_PART), bool)
    for r in parts:
        found[r.part] = np.unpackbits(np.frombuffer(bytes(r.bits), np.uint8), bitorder="little")
    return found.ravel()
