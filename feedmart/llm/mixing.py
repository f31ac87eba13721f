"""Mix sources of documents to target weights.

Every source gets a target in words. Its documents are put in a seeded random
order, repeated as often as the target asks, and cut into blocks of about
equal length. The blocks are then dealt to output shards by a splitting tree:
the root holds the exact number of blocks of every source; each node draws
from a multivariate hypergeometric distribution how many of each go to the
left half of its shards, and the rest go right. Every shard so gets a random
mixture that adds up exactly over all shards. A shard walks the tree from the
root to its own leaf with seeds taken from the nodes, so all shards agree
without exchanging anything, and it learns which run of each source's blocks
is its own. Within a shard, documents follow a random order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import ROW_ID, WORD_PATTERN, map_batches, numbered, running_totals, stored

# Sources a mixture may name; their totals and weights are held by every task.
MAX_SOURCES = 100_000
# Words that are sorted together, on average, in a source of the whole corpus.
RANGE_WORDS = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """How much of each source goes into the mix.

    `weights` are given to the sources in code point order, a missing source
    last, and repeat when there are more sources. `total` is the size of the
    mix as a share of all words. A document is taken `max_repeats` times at
    most; what a source can't give is shared by the others.
    """

    weights: Sequence[float] = (1.0,)
    total: float = 1.0
    max_repeats: int = 3
    block_words: int = 10_000
    shard_words: int = 1_000_000
    seed: int = 0


def share_out(words: Mapping[str | None, int], mixture: Mixture) -> dict[str | None, float]:
    """The target of each source in words."""
    names = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixture.weights[i % len(mixture.weights)] for i, s in enumerate(names)}
    most = {s: float(mixture.max_repeats * words[s]) for s in names}
    left, open_, target = mixture.total * sum(words.values()), set(names), dict.fromkeys(names, 0.0)
    while open_:
        unit = left / (sum(weight[s] for s in open_) or 1)
        full = {s for s in open_ if weight[s] * unit >= most[s]}
        for s in full or open_:
            target[s] = most[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def shard_runs(blocks: Sequence[int], n_shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source that fall to `shard`."""
    total = sum(blocks)
    first, counts = np.zeros(len(blocks), np.int64), np.array(blocks, np.int64)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        size = middle * total // n_shards - low * total // n_shards
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(counts, size, method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def deal(documents: DataFrame, mixture: Mixture, text: str = "text", source: str = "source") -> DataFrame:
    """One row for each document and each time that the mix takes it.

    Columns: `row_id` (see `numbered`), `doc_id`, `source`, `size` (words),
    `source_size`, `target`, `copy`, `shard` and `place` (the order within
    the shard). A document that isn't taken has one row without a shard. A
    missing text has no words. Documents without words are never taken. What
    a source gives comes as near to its target as one document taken more or
    less allows. Rows
    with equal `doc_id` are mixed one by one. The same table and seed give
    the same mix. An empty table gives no rows, and one with more than
    `MAX_SOURCES` sources an error.
    """
    rows = stored(numbered(documents).select(
        ROW_ID, F.col("doc_id"), F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())).alias("shuffled"),
    ))
    found = rows.groupBy("source").agg(F.sum("size").alias("words")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mixture may name {MAX_SOURCES} sources at most")
    words = {r.source: r.words for r in found}
    targets = share_out(words, mixture)
    names = list(targets)
    blocks = [math.ceil(targets[s] / mixture.block_words) for s in names]
    n_shards = max(1, round(sum(targets.values()) / mixture.shard_words))
    seed = mixture.seed

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, counts = shard_runs(blocks, n_shards, shard, seed)
                own = np.flatnonzero(counts)
                yield pa.record_batch({
                    "of_source": pa.array(own, pa.int32()), "first": first[own], "n_blocks": counts[own],
                    "shard": pa.array(np.full(len(own), shard), pa.int64()),
                })

    spark = documents.sparkSession
    dealt_blocks = map_batches(
        spark.range(n_shards), ["id"], runs, "of_source int, first long, n_blocks long, shard long",
    ).select("of_source", F.explode(F.sequence("first", F.col("first") + F.col("n_blocks") - 1)).alias("of_block"), "shard")

    listed = spark.createDataFrame(
        [(i, s, words[s], targets[s]) for i, s in enumerate(names)],
        "source_no int, named string, source_size long, target double")
    bits = (sum(words.values()) // RANGE_WORDS).bit_length()
    placed = running_totals(
        rows.withColumn("range", F.shiftright("shuffled", 64 - bits) if bits else F.lit(0)),
        ["source"], ["shuffled", ROW_ID], "size", "words_before", "in_source",
    ).join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("named")))
    # A document is taken each time that its middle word lies within the target.
    middle = F.col("words_before") + F.col("size") / 2
    placed = stored(placed.withColumn("middle", middle).withColumn("times", F.when(
        F.col("size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(0)))
    times = F.col("times") + F.coalesce("correction", F.lit(0))
    last_block = F.ceil(F.col("target") / mixture.block_words) - 1
    copies = (placed.join(F.broadcast(_corrections(placed, mixture.max_repeats)), F.col(ROW_ID) == F.col("corrected"), "left")
              .withColumn("copy", F.explode_outer(F.when(times > 0, F.sequence(F.lit(1), times.cast("int")))))
              .withColumn("block", F.when(F.col("copy").isNotNull(), F.least(last_block, F.floor(
                  ((F.col("copy") - 1) * F.col("source_size") + F.col("middle")) / mixture.block_words)))))
    return copies.join(
        dealt_blocks, (F.col("source_no") == F.col("of_source")) & (F.col("block") == F.col("of_block")), "left",
    ).select(
        ROW_ID, "doc_id", "source", "size", "source_size", "target", "copy", "shard",
        F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), ROW_ID, "copy")).alias("place"),
    )


def _corrections(placed: DataFrame, max_repeats: int) -> DataFrame:
    """For each source, the document to take once more or once less to come closest to the target."""
    rest = placed.groupBy("source_no").agg(
        (F.first("target") - F.sum(F.col("times") * F.col("size"))).alias("rest")).withColumnRenamed("source_no", "rest_of")
    gap = F.abs(F.abs("rest") - F.col("size"))
    able = F.when(F.col("rest") > 0, F.col("times") < max_repeats).otherwise(F.col("times") > 0)
    return (placed.join(F.broadcast(rest), F.col("source_no") == F.col("rest_of"))
            .where(able & (F.col("size") > 0) & (gap < F.abs("rest")))
            .groupBy("source_no").agg(F.min(F.struct(gap.alias("gap"), ROW_ID, F.signum("rest").alias("sign"))).alias("best"))
            .select(F.col(f"best.{ROW_ID}").alias("corrected"), F.col("best.sign").cast("int").alias("correction")))


def taken_words(dealt: DataFrame) -> DataFrame:
    """Per document, the words that a mix made by `deal` takes of it, and the shards that hold them."""
    return dealt.groupBy(ROW_ID, "doc_id", "source", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0)).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"))


def mixed(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """The documents of the mix, repeated as it takes them, shard after shard.

    The columns are those of `documents`.
    """
    dealt = deal(documents, mixture).where(F.col("shard").isNotNull()).select(
        F.col(ROW_ID).alias("taken_row"), F.col("shard").alias("to_shard"), F.col("place").alias("to_place"))
    rows = numbered(documents.select(F.struct("*").alias("document")))
    return (rows.join(dealt, F.col(ROW_ID) == F.col("taken_row"))
            .repartition("to_shard").sortWithinPartitions("to_shard", "to_place").select("document.*"))
