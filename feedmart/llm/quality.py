"""Drop documents of poor quality by a cascade of rules.

A document is rejected by the first rule it breaks, so later rules need not
look at it. The order doesn't change what is kept, only what it costs: each
rule is timed on a sample of documents, and rules that reject much for little
time come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import map_batches

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Text:
    """The measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """The words as numbers, equal for equal words."""
        seen: dict[bytes, int] = {}
        return np.array([seen.setdefault(w, len(seen)) for w in self.words], np.int64)

    @cached_property
    def lines(self) -> list[str]:
        """Lines with at least one word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of five words found twice or more."""
        numbers = self.word_numbers
        if len(numbers) <= WINDOW:
            return 0
        windows = numbers[: 1 - WINDOW]
        for i in range(1, WINDOW):
            # Numbering the distinct windows anew keeps the products small.
            windows = windows * len(numbers) + numbers[i : len(numbers) - WINDOW + 1 + i]
            if i % 2 == 0:
                windows = np.unique(windows, return_inverse=True)[1]
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        covered = np.zeros(len(numbers) + 1, np.int64)
        repeated = np.flatnonzero(count[place] > 1)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW, -1)
        return int((covered.cumsum() > 0).sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return int((self.word_numbers[1:] == self.word_numbers[:-1]).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


# What every kept document must pass.
BASE_RULES = (
    Rule("too short", lambda t: t.n_words < 10),
    Rule("repeated passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
# Marks of tables, markup, shouting and filler text. The limits leave room for ordinary
# prose with a list, a repeated heading or a price.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("shouting", lambda t: 5 * t.text.count("!!") > t.n_words),
    Rule("stutter", lambda t: 5 * t.n_stutters > t.n_words),
)


def ordered(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000, seed: int = 0) -> list[Rule]:
    """`rules` with those first that reject most per second on a sample.

    About `sample_rows` documents are measured on the executors; each rule is
    timed by itself, with all that it has to compute. Rules that reject
    nothing come last, the cheapest first.
    """
    total = documents.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, rule in enumerate(rules):
                start = time.perf_counter()
                rejected = sum(bool(rule.rejects(Text(t))) for t in texts)
                yield pa.record_batch({"rule": [i], "seconds": [time.perf_counter() - start], "rejected": [rejected]})

    sample = documents.sample(min(1.0, sample_rows / max(total, 1)), seed)
    sums = {r.rule: (r.rejected, r.seconds) for r in map_batches(
        sample, ["text"], measure, "rule long, seconds double, rejected long",
    ).groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    cost = [sums.get(i, (0, 0.0)) for i in range(len(rules))]
    order = sorted(range(len(rules)), key=lambda i: (-cost[i][0] / max(cost[i][1], 1e-9), cost[i][1], i))
    return [rules[i] for i in order]


def passes(text: Text, rules: Sequence[Rule]) -> bool:
    return not any(rule.rejects(text) for rule in rules)


def scored(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """`doc_id`, the measures, `base_failed` and `kept` of every document.

    A missing text counts as empty; it has no words and is rejected. Rows are
    judged one by one, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in map(Text, batch.column("text").to_pylist()):
                kept = passes(t, rules)
                rows.append((*(getattr(t, m) for m in MEASURES), not passes(t, BASE_RULES), kept))
            columns = zip(*rows) if rows else [[]] * (len(MEASURES) + 2)
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
            yield pa.record_batch(
                [batch.column("doc_id"), *map(pa.array, columns, kinds)], names=["doc_id", *MEASURES, "base_failed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    measures = ", ".join(f"{m} long" for m in MEASURES)
    return map_batches(documents, ["doc_id", "text"], run, f"doc_id {kind}, {measures}, base_failed boolean, kept boolean")


def passing(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([passes(Text(t), rules) for t in texts], pa.bool_()))

    return map_batches(documents, ["*"], run, documents.schema)
