"""Score texts for toxicity by weak supervision.

Many simple voters look at a text: each says whether a word, or words with
one beginning, occur often enough. They are found on a bounded sample of
labelled texts. A generative model of two hidden classes then estimates from
the votes on all texts how often each voter fires in either class, and how
the voters depend on each other; voters that repeat one another count less.
The model's posteriors are the labels on which a linear classifier of the
votes is trained, and the classifier scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import ROW_ID, map_batches, numbered, stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(4, 9)
# A voter fires when its words make up at least this share of a text.
LEAST_SHARE = 0.001
# A voter fires this many times as often in toxic texts as in clean ones.
LEAST_RATIO = 10


@dataclass(frozen=True)
class Training:
    """Bounds of what is learnt from: labelled texts, voters, and texts for the classifier."""

    labelled_rows: int = 8000
    voters: int = 120
    least_texts: int = 5
    rounds: int = 4
    training_rows: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class Voter:
    """Fires when a text has `hits` words equal to `term` or, if it ends in `*`, beginning like it."""

    term: str
    hits: int


@dataclass(frozen=True)
class Rates:
    """How often each voter fires in clean and in toxic texts, and the share of toxic ones."""

    fires: np.ndarray
    toxic: float


def terms(word: str) -> list[str]:
    return [word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) > k)]


def term_counts(text: str | None) -> tuple[Counter, int]:
    words = Counter(WORD.findall((text or "").lower()))
    found: Counter = Counter()
    for word, n in words.items():
        for term in terms(word):
            found[term] += n
    return found, words.total()


def learn_voters(texts: DataFrame, training: Training) -> tuple[list[Voter], Rates]:
    """The voters that best tell labelled texts (`text`, `toxic`) apart, with their rates there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found, n_words = term_counts(text)
                seen[toxic].update((t, h) for t, n in found.items() if n >= LEAST_SHARE * n_words for h in (1, 2) if n >= h)
        for toxic, counts in seen.items():
            keys = list(counts)
            yield pa.record_batch({
                "term": pa.array([t for t, _ in keys], pa.string()), "hits": pa.array([h for _, h in keys], pa.int64()),
                "toxic": pa.array([toxic] * len(keys), pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})

    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n = np.array([sizes.get(0, 0), sizes.get(1, 0)]) + 1.0
    found = map_batches(texts, ["text", "toxic"], count, "term string, hits long, toxic long, n long").groupBy("term", "hits").agg(
        *[F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n_{c}") for c in (0, 1)])
    toxic, clean = (F.col("n_1") + 0.5) / n[1], (F.col("n_0") + 0.5) / n[0]
    # Terms found in the same texts, such as a word and its beginning, are one voter.
    best = (found.where((F.col("n_1") >= training.least_texts) & (toxic > LEAST_RATIO * clean))
            .groupBy("n_0", "n_1", "hits", F.substring("term", 1, BEGINNINGS[0]).alias("beginning")).agg(F.min("term").alias("term"))
            .orderBy(((clean - toxic) * F.log(toxic / clean)), "term", "hits").limit(training.voters).collect())
    fires = np.array([[(r.n_0 + 0.5) / n[0], (r.n_1 + 0.5) / n[1]] for r in best]).reshape(-1, 2).T
    return [Voter(r.term, r.hits) for r in best], Rates(fires, n[1] / n.sum())


def votes(documents: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """`row_id`, `doc_id` and one byte per voter, 1 where it fires, for every whole text."""
    by_term: dict[str, list[int]] = {}
    for i, v in enumerate(voters):
        by_term.setdefault(v.term, []).append(i)

    class Hits(dict):
        """The voters that a word speaks for, remembered."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) > 500_000:
                self.clear()
            found = self[word] = tuple(i for t in terms(word) if t in by_term for i in by_term[t])
            return found

    least = np.array([v.hits for v in voters])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits()
        for batch in batches:
            fired = []
            for text in batch.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                n = np.bincount([i for found in map(hits.__getitem__, words) if found for i in found], minlength=len(voters))
                fired.append(((n >= least) & (n >= LEAST_SHARE * len(words))).astype(np.uint8).tobytes())
            yield pa.record_batch([batch.column(ROW_ID), batch.column("doc_id"), pa.array(fired, pa.binary())], names=[ROW_ID, "doc_id", "votes"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(numbered(documents), [ROW_ID, "doc_id", "text"], run, f"{ROW_ID} long, doc_id {kind}, votes binary")


def matrix(fired: Sequence[bytes], n_voters: int) -> np.ndarray:
    return np.frombuffer(b"".join(fired), np.uint8).reshape(len(fired), n_voters).astype(float)


def posterior(fired: np.ndarray, rates: Rates, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic, given its votes."""
    yes, no = np.log(rates.fires[1] / rates.fires[0]), np.log((1 - rates.fires[1]) / (1 - rates.fires[0]))
    logit = math.log(rates.toxic / (1 - rates.toxic)) + (fired * yes + (1 - fired) * no) @ weights
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def label_model(cast: DataFrame, start: Rates, rounds: int) -> tuple[Rates, np.ndarray]:
    """Rates and weights of the voters, estimated from the votes on all texts.

    Each round sums the posteriors over the whole table. The rates on labelled
    texts stay in as half of the evidence, which keeps the classes what they
    are. A voter that fires together with others within toxic texts, as
    measured by squared correlations, shares its weight with them.
    """
    n_voters = start.fires.shape[1]
    rates, weights = start, np.ones(n_voters)
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], rates: Rates = rates, weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, n_voters + 1, n_voters + 1))
            for batch in batches:
                fired = matrix([v.as_py() for v in batch.column("votes")], n_voters)
                toxic = posterior(fired, rates, weights)
                fired = np.hstack([fired, np.ones((len(fired), 1))])
                for c, p in enumerate((1 - toxic, toxic)):
                    total[c] += fired.T @ (fired * p[:, None])
            flat = total.ravel()
            place = np.flatnonzero(flat)
            yield pa.record_batch({"place": place, "value": flat[place]})

        total = np.zeros(2 * (n_voters + 1) ** 2)
        for r in map_batches(cast, ["votes"], sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            total[r.place] = r.value
        both = total.reshape(2, n_voters + 1, n_voters + 1)
        n = both[:, -1, -1] + 1
        fires = np.clip((both[:, -1, :-1] / n[:, None] + start.fires) / 2, 1e-6, 1 - 1e-6)
        rates = Rates(fires, (n[1] / n.sum() + start.toxic) / 2)
        together, alone = both[1, :-1, :-1] / n[1], both[1, -1, :-1] / n[1]
        spread = np.sqrt(np.outer(alone * (1 - alone), alone * (1 - alone))) + 1e-9
        weights = 1 / np.maximum(1, (np.clip((together - np.outer(alone, alone)) / spread, 0, 1) ** 2).sum(axis=1))
    return rates, weights


def train(fired: np.ndarray, labels: np.ndarray, steps: int = 25, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the constant."""
    x = np.hstack([fired, np.ones((len(fired), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (p - labels) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def drawn_rows(rows: DataFrame, key: str, most: int, seed: int) -> DataFrame:
    """About `most` rows at most, drawn by a hash of `key`; no task gives more than its share."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**32)) < int(share * 2**32)).limit(2 * most)


def scored(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: more likely toxic) of every document.

    `labels` (`doc_id`, `toxic` 0 or 1) are the rows to learn from; those with
    missing values are left out. Nothing but the text enters a score. Missing
    and empty texts get the score of a text in which no voter fires. Without
    labels of both classes, every text gets the same score. Each row gives a
    row, repeated ones too.
    """
    known = drawn_rows(labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("long").alias("toxic")).dropna(),
                       "labelled", training.labelled_rows, training.seed)
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("text", "toxic"))
    voters, start = learn_voters(sample, training)
    cast = stored(votes(documents, voters))
    rates, weights = label_model(cast, start, training.rounds)
    drawn = drawn_rows(cast, ROW_ID, training.training_rows, training.seed).select("votes").collect()
    fired = matrix([bytes(r.votes) for r in drawn], len(voters))
    model = train(fired, posterior(fired, rates, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix([v.as_py() for v in batch.column("votes")], len(model) - 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-(x @ model[:-1] + model[-1]))))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(cast, ["doc_id", "votes"], run, f"doc_id {kind}, score double")
