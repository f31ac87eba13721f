"""Cut a corpus into shards that all have the mixture of the whole.

Rows are shuffled within their source by a seeded hash and ranked. A row's
fractional rank is its rank over the size of its source, so sorting all rows
by it interleaves the sources in proportion, and any contiguous piece of that
order holds every source in its share. The order is cut into equal pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import running_totals, stored

# Rows of the largest possible source that are sorted together, on average.
RANGE_ROWS = 4096


def interleave(documents: DataFrame, n_shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Every row of `documents` with its `shard` (0 to n_shards - 1) and `slot`.

    Shard sizes differ by one row at most, slots count from 0 without gaps,
    and each shard holds about its share of each source. Rows without a
    source form a source of their own. Equal rows are interchangeable. Input
    columns named `shard` or `slot` are replaced. An empty table gives an
    empty result. All given columns are shuffled, so leave out long texts
    that can be looked up later.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("shard", "slot")]
    rows = stored(documents.select(
        F.struct(*kept).alias("row"), F.col(f"`{source}`").alias("source"),
        F.xxhash64(F.lit(seed), *kept).alias("shuffled"), F.lit(1).alias("one"),
    ))
    total = rows.count()
    bits = (total // RANGE_ROWS).bit_length()

    in_source = running_totals(
        rows.withColumn("range", F.shiftright("shuffled", 64 - bits) if bits else F.lit(0)),
        ["source"], ["shuffled"], "one", "rank", "source_rows")
    fractions = stored(in_source.withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows")))
    ordered = running_totals(
        fractions.withColumn("range", F.floor(F.col("fraction") * 2**bits)),
        [], ["fraction", "source", "shuffled"], "one", "place", "all_rows")
    shards = ordered.withColumn("shard", F.expr(f"cast(place * {n_shards} div all_rows as int)"))
    first = F.expr(f"(shard * all_rows + {n_shards - 1}) div {n_shards}")
    return shards.select("row.*", "shard", (F.col("place") - first).alias("slot"))
