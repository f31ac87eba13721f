"""Link documents whose sets of word n-grams are alike, and group them.

Two sets with a high Jaccard similarity share a token among the first few of
each when both are sorted by one global order of all tokens. That holds for
any order, so candidates must pass it for several orders at once. All orders
put rare tokens first, as counted over the whole corpus, which keeps common
passages out of the compared beginnings. What remains is verified on the
whole sets, so the result is exact.

Equal sets are joined first and stand for one. Sets that share a token are
then compared with the most typical of them only, and next with a few more,
which settles large groups of near copies without forming their pairs. Only
sets that are still in different groups are compared with each other.

Before any text is read again, a pair must pass its sketches: one bit for each
bucket of hashes, telling whether the set has an odd number of tokens there.
Each bit that differs stands for a token that only one of the sets has. Short
sketches are compared while sets meet at a common token, so that few of the
many pairs in a cluster of loosely alike sets are ever written.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedmart.llm.common import MARKS, ROW_ID, map_batches, marks, numbered, stored, utf8, without
from feedmart.llm.components import components

# Counters of token frequencies. Tokens that share a counter count as equally
# rare; the result doesn't depend on it.
COUNTERS = 2**22
# Counters are summed in parts of this size.
PART = 2**16
# Members of a group that others with the same token are compared with before all members are.
HEADS = 8
# Texts are hashed in pieces of this many bytes, or up to the next white space.
PIECE = 2**20
# Columns of a short sketch of 64 buckets each.
BITS = [f"bits_{i}" for i in range(16)]
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.array([bool(WHITE_SPACE.match(bytes([b]))) for b in range(256)])
# `lower` changes A to Z only.
BYTE_HASHES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
# Odd multipliers that give each order, and each place in an n-gram, its own hash.
ORDER_KEYS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PLACE_KEY = 0x165667B19E3779F9
# The odd multiplier that gives each byte of a word its own hash.
BYTE_KEY = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Likeness:
    """Documents link when `percent` of all their n-grams of `words` words are common to both."""

    words: int = 5
    percent: int = 80


def pieces(text: bytes) -> Iterator[bytes]:
    """A text cut at white space into pieces of about `PIECE` bytes; no word is cut."""
    start = 0
    while start < len(text):
        found = WHITE_SPACE.search(text, start + PIECE)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def powers(size: int, inverse: bool) -> np.ndarray:
    """The powers of `BYTE_KEY`, or of its inverse, modulo 2**64."""
    base = pow(BYTE_KEY, -1, 2**64) if inverse else BYTE_KEY
    return np.cumprod(np.full(size, base, np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word, from running sums over the bytes: equal words have equal hashes wherever they stand."""
    found = []
    for piece in pieces(text):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = ~IS_SPACE[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        size = max(PIECE, 1 << len(codes).bit_length())
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[codes] * powers(size, False)[:len(codes)], out=sums[1:])
        found.append((sums[ends] - sums[starts]) * powers(size, True)[starts])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def ngrams_in_order(text: bytes, words: int) -> np.ndarray:
    """A hash for each n-gram of a text, one for each word it starts at.

    Case doesn't count for A to Z. A text with fewer words is one n-gram.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ h[i : len(h) - size + 1 + i]) * np.uint64(PLACE_KEY)
        total ^= total >> np.uint64(29)
    return total


def ngrams(text: bytes, words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes; see `ngrams_in_order`."""
    found = ngrams_in_order(text, words)
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def places(tokens: np.ndarray, order: int) -> np.ndarray:
    """Where an order puts tokens of equal rarity."""
    return tokens * np.uint64(ORDER_KEYS[order])


def counters(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(20) & np.uint64(COUNTERS - 1)).astype(np.int64)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether each bucket of hashes holds an odd number of tokens, as bits; there is about a bucket for each token."""
    buckets = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def short_sketch(tokens: np.ndarray) -> list[int]:
    """The same for a fixed number of buckets, one number for each of `BITS`."""
    odd = np.bincount((tokens % np.uint64(64 * len(BITS))).astype(np.int64), minlength=64 * len(BITS)) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64).tolist()


def least_difference(a: Column, b: Column) -> Column:
    """How many tokens only one of two sets has, at least, by their sketches.

    A sketch of twice the size is folded first; sketches of more different sizes tell nothing.
    """
    size = F.least(F.size(a), F.size(b))
    fold = lambda s: F.zip_with(F.slice(s, 1, size), F.slice(s, size + 1, size), lambda x, y: x.bitwiseXOR(F.coalesce(y, F.lit(0))))
    odd = F.zip_with(fold(a), fold(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.when(F.greatest(F.size(a), F.size(b)) <= 2 * size, F.aggregate(odd, F.lit(0), lambda total, n: total + n)).otherwise(0)


def fingerprints(documents: DataFrame, likeness: Likeness) -> DataFrame:
    """The size and fingerprint of each row's set, and rows with `counts` of tokens by counter.

    Every text counts. A task adds up its counters and sends them compressed and in
    parts, so their size doesn't depend on the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            sizes, prints = [], []
            for text in utf8(batch):
                tokens = ngrams(text, likeness.words)
                sizes.append(len(tokens))
                prints.append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                np.add.at(counts, counters(tokens), np.uint32(1))
            yield rows(batch.column(ROW_ID), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()))
        parts = counts.reshape(-1, PART)
        yield rows(part=pa.array(range(len(parts)), pa.int32()), counts=pa.array([zlib.compress(p.tobytes(), 1) for p in parts], pa.binary()))

    def rows(*found: pa.Array, **counted: pa.Array) -> pa.RecordBatch:
        size = len((*found, *counted.values())[0])
        columns = dict(zip(schema.names, found)) | counted
        return pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    key = documents.schema["doc_id"].dataType
    schema = pa.schema([
        (ROW_ID, pa.int64()), ("doc_id", to_arrow_type(key)), ("n_shingles", pa.int64()), ("fingerprint", pa.binary()),
        ("part", pa.int32()), ("counts", pa.binary())])
    return map_batches(
        numbered(documents), [ROW_ID, "doc_id", "text"], run,
        f"{ROW_ID} long, doc_id {key.simpleString()}, n_shingles long, fingerprint binary, part int, counts binary")


def rarity(counted: DataFrame) -> np.ndarray:
    """For each counter, how common its tokens are, from 0 to 255."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
            part = batch.column("part").slice(0, 1)
        level = np.minimum(255, 4 * np.log2(1 + total)).astype(np.uint8)
        yield pa.record_batch({"part": part, "levels": pa.array([level.tobytes()], pa.binary())})

    levels = counted.select("part", "counts").groupBy("part").applyInArrow(add, "part int, levels binary").collect()
    whole = b"".join(bytes(r.levels) for r in sorted(levels, key=lambda r: r.part)) or bytes(COUNTERS)
    return np.frombuffer(whole, np.uint8)


def beginnings(documents: DataFrame, wanted: DataFrame, levels: np.ndarray, likeness: Likeness) -> DataFrame:
    """What the sets of the `wanted` rows are compared by.

    `begin_0` and `begin_1` are the first tokens by each order, one of which any alike set
    must have among its own first; `typical` rises with how common they are.
    A few other rows may come along; they do no harm, as they are compared like the rest.
    """
    shipped = documents.sparkSession.sparkContext.broadcast((levels, marks(wanted)))

    def measures(tokens: np.ndarray) -> tuple:
        size = len(tokens) - -(-len(tokens) * likeness.percent // 100) + 1
        level = shipped.value[0][counters(tokens)].astype(np.uint64)
        begin = []
        for order in range(len(ORDER_KEYS)):
            key = level << np.uint64(56) | places(tokens, order) >> np.uint64(8)
            begin.append(key <= np.partition(key, size - 1)[size - 1])
        # Half of each hash is enough for the second order: chance matches only let more pairs through.
        return (len(tokens), int(level[begin[0]].mean() * 1000), *short_sketch(tokens), sketch(tokens),
                tokens[begin[0]].view(np.int64), tokens[begin[1]].astype(np.uint32).view(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shipped.value[1]
        for batch in batches:
            batch = batch.filter(pa.array(marked[batch.column(ROW_ID).to_numpy() % MARKS]))
            found = [(row, *measures(s)) for row, t in zip(batch.column(ROW_ID).to_pylist(), utf8(batch)) if len(s := ngrams(t, likeness.words))]
            yield pa.record_batch([pa.array([f[i] for f in found], field.type) for i, field in enumerate(schema)], schema=schema)

    schema = pa.schema([
        ("node", pa.int64()), ("n", pa.int64()), ("typical", pa.int64()), *[(b, pa.int64()) for b in BITS], ("sketch", pa.list_(pa.int64())),
        ("begin_0", pa.list_(pa.int64())), ("begin_1", pa.list_(pa.int32()))])
    return map_batches(numbered(documents), [ROW_ID, "text"], run,
                       f"node long, n long, typical long, {' long, '.join(BITS)} long, sketch array<long>, begin_0 array<long>, begin_1 array<int>")


def sizes_fit(a: str, b: str, likeness: Likeness) -> Column:
    """Whether sets of these sizes can be alike."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * likeness.percent


def may_be_alike(difference: Column, sizes: Column, likeness: Likeness) -> Column:
    """Whether sets of these sizes together can be alike if so many tokens at least are in one of them only."""
    return difference * (100 + likeness.percent) <= sizes * (100 - likeness.percent)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs `a`, `b` whose whole sets are alike."""
    of = lambda x, *columns: sets.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])
    near = pairs.join(of("a", "n", "sketch"), "a").join(of("b", "n", "sketch"), "b").where(
        may_be_alike(least_difference(F.col("sketch_a"), F.col("sketch_b")), F.col("n_a") + F.col("n_b"), likeness)).select("a", "b", "n_a", "n_b")
    candidates = stored(near.join(of("a", "begin_1"), "a").join(of("b", "begin_1"), "b")
                        .where(F.arrays_overlap("begin_1_a", "begin_1_b")).select("a", "b", "n_a", "n_b"))
    shipped = documents.sparkSession.sparkContext.broadcast(marks(candidates.select(F.explode(F.array("a", "b")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(shipped.value[batch.column(ROW_ID).to_numpy() % MARKS]))
            found = [ngrams(t, likeness.words).view(np.int64) for t in utf8(batch)]
            yield pa.record_batch({"node": batch.column(ROW_ID), "tokens": pa.array(found, pa.list_(pa.int64()))})

    whole = map_batches(numbered(documents), [ROW_ID, "text"], run, "node long, tokens array<long>")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (candidates.join(whole.toDF("a", "tokens_a"), "a").join(whole.toDF("b", "tokens_b"), "b")
            .withColumn("common", common)
            .where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * likeness.percent)
            .select("a", "b"))


def meeting_tokens(tokens: DataFrame) -> DataFrame:
    """The rows of tokens at which sets meet, with the most typical set of each as `head`.

    The tokens of a common passage are mostly held by the same sets, which need to
    meet only once. So of tokens with equal members, the least one stands for all.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"members_{seed}") for seed in range(2)]
    heads = tokens.groupBy("token").agg(F.max(F.struct("typical", "node", "n")).alias("head"), F.count("*").alias("n_sets"), *members)
    least = (heads.where("n_sets > 1").groupBy("n_sets", "members_0", "members_1")
             .agg(F.min("token").alias("token"), F.first("head").alias("head")))
    return tokens.join(least.select("token", F.col("head.node").alias("head"), F.col("head.n").alias("n_head")), "token")


def grouped(tokens: DataFrame, joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets outside the largest group of each token, and all sets, with their groups so far.

    `joined` may have more columns of a node, which come along.
    """
    members = stored(tokens.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = members.groupBy("token", "root").agg(F.count("*").alias("size"))
    largest = (sizes.groupBy("token").agg(F.max(F.struct("size", "root"))["root"].alias("largest"), F.count("*").alias("n_groups"))
               .where("n_groups > 1").select("token", "largest"))
    members = members.join(largest, "token")
    few = members.where("root <> largest").select(
        "token", *[F.col(c).alias(f"{c}_a") for c in ("root", "n", *joined.columns[2:])], F.col("node").alias("a"))
    return few, members


def with_typical(tokens: DataFrame, sets: DataFrame, joined: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs of a set outside the largest group of a token with a few typical members of that group."""
    few, members = grouped(tokens, joined)
    heads = (members.where("root = largest").groupBy("token", F.pmod(F.xxhash64("node"), F.lit(HEADS)).alias("slot"))
             .agg(F.max(F.struct("typical", "node", "n")).alias("head")).select("token", F.col("head.node").alias("b"), F.col("head.n").alias("n_b")))
    return few.join(heads, "token").where(sizes_fit("n_a", "n_b", likeness)).select("a", "b").distinct()


def still_apart(tokens: DataFrame, sets: DataFrame, joined: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs with a common token whose nodes are in different groups so far.

    For each token, the largest group is compared with the others, never with itself.
    """
    few, members = grouped(tokens, sets.select("node", *BITS).join(joined, "node", "left").select("node", "root", *BITS))
    difference = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_a"))) for b in BITS), F.lit(0))
    # Everything was compared with the head of its token before.
    return (few.join(members, "token").where(
                sizes_fit("n_a", "n", likeness) & F.expr("root <> root_a and a <> head and node <> head")
                & (F.expr("root = largest or a < node")) & may_be_alike(difference, F.col("n_a") + F.col("n"), likeness))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def linked_groups(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Each document with its group of documents that links connect.

    Columns: `row_id` (see `numbered`), `doc_id`, `n_shingles` (the size of
    its set), `component_id` (the least `doc_id` of its group) and `first_row`
    (whether the document is the one to keep: the least `doc_id`, then the
    first row). Missing and empty texts, and those of white space only, have
    an empty set and are groups of their own. Rows without a `doc_id` take
    part and come last in their group. Other columns are ignored.
    """
    read = stored(fingerprints(documents, likeness))
    listed = read.where("part is null").drop("part", "counts")
    equal = stored(listed.where("n_shingles > 0").groupBy("fingerprint").agg(F.min(ROW_ID).alias("node")))
    sets = stored(beginnings(documents, equal.select("node"), rarity(read.where("part is not null")), likeness))

    shared = stored(meeting_tokens(sets.select("node", "n", "typical", F.explode("begin_0").alias("token"))))
    with_head = shared.where(F.expr("node <> head") & sizes_fit("n", "n_head", likeness))
    links = stored(verified(with_head.select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), sets, documents, likeness))
    for pairs in (with_typical, still_apart):
        links = stored(links.union(verified(pairs(shared, sets, components(links), likeness), sets, documents, likeness)))
    roots = components(links)

    placed = (listed.join(equal, "fingerprint", "left").join(roots, "node", "left")
              .withColumn("group", F.coalesce("root", "node", ROW_ID))
              .select(ROW_ID, "doc_id", "n_shingles", "group"))
    least = placed.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull(), F.col("doc_id").alias("component_id"), F.col(ROW_ID).alias("kept_row"))).alias("least"))
    return placed.join(least, "group").select(
        ROW_ID, "doc_id", "n_shingles", "least.component_id", (F.col(ROW_ID) == F.col("least.kept_row")).alias("first_row"))


def one_of_each(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One document of each group, with all its columns."""
    return without(documents, linked_groups(documents, likeness).where("not first_row"))
