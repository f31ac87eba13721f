"""Remove passages that an earlier document holds already.

A passage is a window of so many words. Suffix automata tell how far back from
each word a text agrees with earlier ones, so they find every repeated window,
wherever it stands, and the first document that holds it.

Comparing every document with an automaton of every other part of the corpus
would take the square of its size, so texts are first cut down to what can be
repeated, and sent to where it can match. Each window is known by the rarest
n-gram in it, its anchor, which equal windows have in common. Windows whose
anchor no other document has are done. Of the rest, neighbours with the same
anchor make a piece of text. Equal pieces are put together, and all pieces with
the same anchor go to the same shard, which has one automaton.

Taking the rarest n-gram keeps shards small. Windows that only touch a very
common passage take their anchor from the words around it, and those within it
are equal pieces in all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedmart.config import ship_code
from feedmart.llm.common import ROW_ID, map_batches, numbered, stored, utf8
from feedmart.llm.ngram_join import COUNTERS, PART, counters, ngrams_in_order, rarity

WINDOW = 50
# Words of the n-grams that windows are known by.
NGRAM = 8
# Words in the automaton of a shard, on average; a word takes about 300 bytes.
SHARD_WORDS = 200_000


class Automaton:
    """A suffix automaton of texts that are added in order.

    Each state stands for the phrases that end at the same places, and knows
    the number of the first text that holds them.
    """

    def __init__(self):
        self.following, self.link, self.length, self.first = [{}], [-1], [0], [-1]

    def state(self, following: dict, link: int, length: int, first: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def split(self, state: int, word: int, target: int) -> int:
        """The state for the phrases of `target` that are one word longer than `state`, made if others are longer."""
        following, link, length = self.following, self.link, self.length
        if length[target] == length[state] + 1:
            return target
        part = self.state(dict(following[target]), link[target], length[state] + 1, self.first[target])
        link[target] = part
        while state >= 0 and following[state].get(word) == target:
            following[state][word] = part
            state = link[state]
        return part

    def extend(self, state: int, word: int, number: int) -> int:
        """The state after one more word of text `number`."""
        following, link = self.following, self.link
        if word in following[state]:
            return self.split(state, word, following[state][word])
        new = self.state({}, 0, self.length[state] + 1, number)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            link[new] = self.split(state, word, following[state][word])
        return new

    def holders(self, words: list[int], number: int, window: int) -> list[int]:
        """Add text `number`; for each window in it, the number of the first text that holds it."""
        state, found = 0, []
        for place, word in enumerate(words, 1):
            state = self.extend(state, word, number)
            if place >= window:
                suffix = state
                while self.length[self.link[suffix]] >= window:
                    suffix = self.link[suffix]
                found.append(self.first[suffix])
        return found


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each run of `width` values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def anchors(text: bytes, levels: np.ndarray, window: int) -> np.ndarray:
    """A number for the rarest n-gram of each window of a text."""
    size = min(NGRAM, window)
    tokens, width = ngrams_in_order(text, size), window - size + 1
    if len(tokens) < width or len(tokens) == 1 and len(text.split()) < window:
        return np.empty(0, np.int64)
    rare = levels[counters(tokens)].astype(np.uint64) << np.uint64(56)
    return least(rare | tokens >> np.uint64(8), width).view(np.int64)


def common_ngrams(documents: DataFrame) -> np.ndarray:
    """How common the n-grams of each counter are in all texts; see `rarity`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in utf8(batch):
                np.add.at(counts, counters(ngrams_in_order(text, NGRAM)), np.uint32(1))
        parts = counts.reshape(-1, PART)
        yield pa.record_batch({"part": pa.array(range(len(parts)), pa.int32()), "counts": [zlib.compress(p.tobytes(), 1) for p in parts]})

    return rarity(map_batches(documents, ["text"], run, "part int, counts binary"))


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words of each document that lie in a window that a document with a lesser `doc_id` holds too.

    One row for each `row_id` (see `numbered`) with such words; `spans` is an
    array of ranges of words, from `start` up to but not with `end`, which may
    overlap. Documents without a `doc_id` come after all others. Rows with
    equal `doc_id`, and windows that one document repeats, don't count.
    Missing and short texts have no windows. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = numbered(documents).select(ROW_ID, "doc_id", "text")
    id_type = documents.schema["doc_id"].dataType
    levels = spark.sparkContext.broadcast(common_ngrams(documents))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(text, levels.value, window)) for text in utf8(batch)]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch({ROW_ID: batch.column(ROW_ID).take(pa.array(rows)), "doc_id": batch.column("doc_id").take(pa.array(rows)),
                                   "anchor": np.concatenate(found) if found else np.empty(0, np.int64)})

    of_rows = map_batches(rows, ["*"], known, f"{ROW_ID} long, doc_id {id_type.simpleString()}, anchor long")
    repeated = stored(of_rows.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"), F.count("*").alias("n"), F.count("doc_id").alias("n_known"))
        .where("least < greatest or n_known between 1 and n - 1").select("anchor", "n"))
    total = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_shards = 1 + total * (window + (window - NGRAM) // 2) // SHARD_WORDS
    wanted = of_rows.join(repeated, "anchor").groupBy(F.col(ROW_ID).alias("of_row")).agg(F.collect_list("anchor").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, shared in zip(batch.column(ROW_ID), batch.column("doc_id"), utf8(batch), batch.column("anchors")):
                found, words = anchors(text, levels.value, window), text.split()
                edges = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                ends = np.append(edges[1:], len(found)) + window - 1
                own = np.isin(found[edges], shared.values.to_numpy())
                starts = edges[own]
                pieces = [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends[own].tolist())]
                yield pa.record_batch([
                    pa.repeat(row, len(pieces)), pa.repeat(doc_id, len(pieces)), pa.array(starts), pa.array(found[starts] % n_shards),
                    pa.array([xxhash.xxh3_128_digest(p) for p in pieces], pa.binary()), pa.array(pieces, pa.binary())],
                    [ROW_ID, "doc_id", "start", "shard", "piece", "words"])

    pieces = map_batches(
        rows.join(wanted, F.col(ROW_ID) == F.col("of_row")), [ROW_ID, "doc_id", "text", "anchors"], cut,
        f"{ROW_ID} long, doc_id {id_type.simpleString()}, start long, shard long, piece binary, words binary")
    distinct = pieces.groupBy("shard", "piece", "words").agg(F.min("doc_id").alias("holder"))
    holders = distinct.groupBy("shard").applyInArrow(
        _holders(window, to_arrow_type(id_type)), f"piece binary, first long, last long, holder {id_type.simpleString()}")
    return (pieces.select(ROW_ID, "doc_id", "start", F.col("piece").alias("of_piece"))
            .join(holders, F.col("piece") == F.col("of_piece")).where("holder < doc_id or doc_id is null")
            .groupBy(ROW_ID).agg(F.collect_list(F.struct(
                (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window).alias("end"))).alias("spans")))


def _holders(window: int, id_type: pa.DataType):
    """A function that gives the first document of each window in the pieces of a shard, as runs of windows.

    Windows that only documents without an id hold are left out.
    """
    ship_code()

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("holder", "ascending"), ("piece", "ascending")])
        ids, automaton, numbers, found = table["holder"].to_pylist(), Automaton(), {}, []
        for number, (piece, text) in enumerate(zip(table["piece"].to_pylist(), table["words"].to_pylist())):
            words = [numbers.setdefault(w, len(numbers)) for w in text.split()]
            holders = np.array(automaton.holders(words, number, window))
            edges = np.flatnonzero(np.append(True, holders[1:] != holders[:-1]))
            found += [(piece, a, b - 1, ids[holders[a]]) for a, b in zip(edges, np.append(edges[1:], len(holders))) if ids[holders[a]] is not None]
        piece, first, last, holder = zip(*found) if found else ([],) * 4
        return pa.table({"piece": pa.array(piece, pa.binary()), "first": pa.array(first, pa.int64()),
                         "last": pa.array(last, pa.int64()), "holder": pa.array(holder, id_type)})

    return run


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """`documents` with the columns `n_words`, `n_removed` and `text`: the words that stay, with one space between them.

    `repeated_passages` tells what goes. A missing text becomes an empty one.
    The other columns stay, but for any of these names.
    """
    spans = repeated_passages(documents, window).select(F.col(ROW_ID).alias("of_row"), "spans")
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_words", "n_removed", ROW_ID)]
    # Rows and joins like those of `repeated_passages`, so that Spark shuffles a table of texts only once.
    rows = numbered(documents).select(ROW_ID, "doc_id", "text", *([F.struct(*others).alias("others")] if others else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(utf8(batch), batch.column("spans").to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                for s in spans or []:
                    gone[s["start"]] += 1
                    gone[s["end"]] -= 1
                kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                found.append((len(words), len(words) - len(kept), b" ".join(words if len(kept) == len(words) else [words[i] for i in kept])))
            n_words, n_removed, text = zip(*found) if found else ([],) * 3
            yield pa.record_batch([batch.column("document"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(text, pa.binary()).cast(pa.string())], ["document", "n_words", "n_removed", "text"])

    joined = rows.join(spans, F.col(ROW_ID) == F.col("of_row"), "left").withColumn(
        "document", F.struct(*[F.col("doc_id") if c == "doc_id" else F.col("others")[c].alias(c) for c in documents.columns if c in ("doc_id", *others)]))
    schema = f"document {joined.schema['document'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return map_batches(joined, ["document", "text", "spans"], run, schema).select("document.*", "n_words", "n_removed", "text")
