"""Rank documents for text queries by the terms they share.

A task indexes the documents it reads in blocks. For each term of the queries,
a block lists the documents that hold it with the term's impact on their
score, beside a sparse table that answers at once which document of any
interval has the greatest impact. The sum of these maxima over a query's terms
bounds every score in the interval. A query starts with one interval, the whole
block, and always goes on with those of the highest bounds: it scores the
document of the greatest single impact and splits the interval there. It stops
when no bound reaches the documents found so far, which are then the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedmart.llm.common import ROW_ID, map_batches, numbered, utf8

# Terms are made of ASCII digits and letters and of everything beyond ASCII; only A to Z have a lower case.
FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))
# Query terms that a block finds in its documents, repeats included.
BLOCK_TERMS = 4_000_000
# Queries are answered in groups of about this many rows and bytes, so a task holds no more at a time.
GROUP_ROWS, GROUP_BYTES = 5_000, 2**24
# Intervals that a query splits at once.
WIDTH = 64
# Parts that the candidates of one query are first ranked in.
PARTS = 256


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.translate(FOLDED).split()


@dataclass(frozen=True)
class Postings:
    """The documents of each term one after the other: `keys` hold term and document, `impacts` what it adds to the score.

    `tops[i, p]` is the place of the greatest impact among the 2**i from `p` on, the first one if there are several.
    """

    keys: np.ndarray
    impacts: np.ndarray
    tops: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, impacts: np.ndarray, longest: int) -> Postings:
        tops = [np.arange(len(keys), dtype=np.int32)]
        while 2 ** len(tops) <= longest:
            half, last = 2 ** (len(tops) - 1), tops[-1]
            left, right = last[:-half], last[half:]
            top = last.copy()
            top[:-half] = np.where(impacts[right] > impacts[left], right, left)
            tops.append(top)
        return cls(keys, impacts, np.array(tops))

    def greatest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ranges, one for each term, the sum of their greatest impacts and the place of the greatest of all."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        first, last = np.minimum(start, len(self.keys) - 1), np.maximum(end - 2**level, 0)
        a, b = self.tops[level, first], self.tops[level, last]
        top = np.where(self.impacts[b] > self.impacts[a], b, a)
        impact = np.where(size > 0, self.impacts[top], 0)
        return impact.sum(1), top[np.arange(len(top)), impact.argmax(1)]


def best(postings: Postings, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` documents with the highest scores of at least `floor`, and their scores; of equal scores, the first documents."""
    base = query.astype(np.int64) << 32
    start, end = np.searchsorted(postings.keys, base)[None], np.searchsorted(postings.keys, base + (1 << 32))[None]
    bounds, splits = postings.greatest(start, end)
    lows = np.zeros(1, np.int64)
    found, scores, last = np.empty(0, np.int64), np.empty(0, np.int64), -1
    while True:
        open_ = (bounds > floor) | ((bounds == floor) & ((last < 0) | (lows < last)))
        start, end, bounds, splits, lows = start[open_], end[open_], bounds[open_], splits[open_], lows[open_]
        if not len(bounds):
            return found, scores
        order = np.argpartition(-bounds, WIDTH)[:WIDTH] if len(bounds) > WIDTH else np.arange(len(bounds))
        here = postings.keys[splits[order]] & 0xFFFFFFFF
        key = base + here[:, None]
        place = np.searchsorted(postings.keys, key)
        held = postings.keys[np.minimum(place, len(postings.keys) - 1)] == key
        score = np.where(held, postings.impacts[np.minimum(place, len(postings.keys) - 1)], 0).sum(1)
        found, scores = np.append(found, here), np.append(scores, score)
        kept = np.lexsort((found, -scores))[:k]
        found, scores = found[kept], scores[kept]
        if len(found) == k and scores[-1] >= floor:
            floor, last = scores[-1], found[-1]
        left, right = (start[order], place), (place + held, end[order])
        new_start, new_end = np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])
        new_bounds, new_splits = postings.greatest(new_start, new_end)
        rest = np.ones(len(bounds), bool)
        rest[order] = False
        start, end = np.concatenate([start[rest], new_start]), np.concatenate([end[rest], new_end])
        bounds, splits = np.append(bounds[rest], new_bounds), np.append(splits[rest], new_splits)
        lows = np.concatenate([lows[rest], lows[order], here + 1])


def search(documents: DataFrame, queries: DataFrame, k: int = 50, key: str = "item_id", text: str = "text") -> DataFrame:
    """The `k` best documents for each row of `queries`, with their scores.

    Columns: `query_row` (see `numbered`), `key`, `rank` (from 1), `row_id`,
    `doc_id` and `score`. Only scores above 0 count; equal ones go by
    `doc_id`, a missing one last, then by row. Missing and empty texts, among
    documents or queries, share no terms and are never found or answered.
    Repeated rows are ranked, or answered, each for itself. Other columns are
    ignored.

    Rare terms weigh more, and a term's repeats count less and less, the more
    so in long documents. All documents count for these statistics.
    """
    asked = numbered(queries).select(F.col(ROW_ID).alias("query_row"), F.col(key).alias("key"), F.col(text).alias("text"))
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_groups = 1 + max(size[0] // GROUP_ROWS, size[1] // GROUP_BYTES)
    answers = None
    for group in range(n_groups):
        rows = asked.where(F.pmod(F.xxhash64("query_row"), F.lit(n_groups)) == group).collect()
        found = _candidates(documents, [(r.query_row, r.key, r.text) for r in rows], queries.schema[key].dataType, k)
        answers = found if answers is None else answers.union(found)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc(ROW_ID)]
    for keys in (["query_row", F.pmod(F.xxhash64(ROW_ID), F.lit(PARTS))], ["query_row"]):
        answers = answers.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return answers.select("query_row", F.col("key").alias(key), "rank", ROW_ID, "doc_id", "score")


def _statistics(documents: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each term, by its number; -1 counts documents with terms, -2 all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in utf8(batch):
                words = terms(text)
                counts[[numbers[w] for w in numbers.keys() & set(words)]] += 1
                counts[-1] += bool(words)
                counts[-2] += len(words)
        numbers_ = np.append(np.arange(len(numbers)), [-2, -1])
        yield pa.record_batch({"term": numbers_[counts > 0], "n": counts[counts > 0]})

    counted = map_batches(documents, ["text"], run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.collect()}


def _candidates(documents: DataFrame, asked: list[tuple], key_type, k: int) -> DataFrame:
    """The best documents of each block for queries given as (row, key, text)."""
    words = [sorted(set(terms((text or "").encode()))) for _, _, text in asked]
    numbers = {w: i for i, w in enumerate(sorted({w for found in words for w in found}))}
    counts = _statistics(documents, numbers)
    n_documents, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    wanted = [np.array([numbers[w] for w in found if numbers[w] in counts], np.int64) for found in words]
    shipped = documents.sparkSession.sparkContext.broadcast((numbers, weights, wanted, [(row, key) for row, key, _ in asked]))
    id_type = documents.schema["doc_id"].dataType
    schema = pa.schema([("query_row", pa.int64()), ("key", to_arrow_type(key_type)), (ROW_ID, pa.int64()),
                        ("doc_id", to_arrow_type(id_type)), ("score", pa.int64())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, list]]:
        """Documents as (missing id, id, row), the query terms they hold, and what their length weighs."""
        of, held, lengths, size = [], [], [], 0
        for batch in batches:
            for row, doc_id, text in zip(batch.column(ROW_ID).to_pylist(), batch.column("doc_id").to_pylist(), utf8(batch)):
                found = terms(text)
                known = np.fromiter(map(shipped.value[0].get, found, repeat(-1)), np.int64, len(found))
                known = known[known >= 0]
                if len(known):
                    of.append((doc_id is None, doc_id, row))
                    held.append(known)
                    lengths.append(50 + 50 * len(found) * n_documents // n_terms)
                    size += len(known)
                if size >= BLOCK_TERMS:
                    yield of, held, lengths
                    of, held, lengths, size = [], [], [], 0
        if of:
            yield of, held, lengths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, weights, wanted, rows = shipped.value
        reached = [np.empty(0, np.int64)] * len(rows)
        for of, held, lengths in blocks(batches):
            order = sorted(range(len(of)), key=lambda i: of[i][:1] + of[i][2:] if of[i][0] else of[i])
            keys, repeats = np.unique(np.concatenate([held[i] << 32 | rank for rank, i in enumerate(order)]), return_counts=True)
            length = np.array([lengths[i] for i in order], np.int64)[keys & 0xFFFFFFFF]
            impacts = weights[keys >> 32] * (1_000_000_000 * repeats // (1000 * repeats + 20 * length))
            postings = Postings.of(keys, impacts, len(of))
            for query, (row, key) in zip(range(len(rows)), rows):
                if not len(wanted[query]):
                    continue
                # What the earlier blocks of this task have reached, a document must reach too.
                so_far = reached[query]
                found, scores = best(postings, wanted[query], k, max(1, so_far[0] if len(so_far) == k else 1))
                good = scores > 0
                reached[query] = np.sort(np.append(so_far, scores[good]))[-k:]
                documents_ = [of[order[i]] for i in found[good]]
                yield pa.record_batch([
                    pa.array([row] * len(documents_), pa.int64()), pa.array([key] * len(documents_), schema.field("key").type),
                    pa.array([d[2] for d in documents_], pa.int64()), pa.array([d[1] for d in documents_], schema.field("doc_id").type),
                    pa.array(scores[good], pa.int64())], schema=schema)

    return map_batches(numbered(documents), [ROW_ID, "doc_id", "text"], run,
                       f"query_row long, key {key_type.simpleString()}, {ROW_ID} long, doc_id {id_type.simpleString()}, score long")


# Reference SQL (DuckDB) for the 50 best documents of each benchmark item, used by tests.
BEST_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY 1),
total AS (SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf, total GROUP BY term, n_docs),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms)))) AS BIGINT) AS score
  FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), total GROUP BY 1, 2),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 50
"""
