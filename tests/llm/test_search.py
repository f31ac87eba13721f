"""Ranked search against scores worked out one by one. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from feedmart.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(documents, asked, k):
    counts = [(d[0], Counter(found_terms(d[1]))) for d in documents]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    result = []
    for item, text, *_ in asked:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(found_terms(text)) if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        result += [(item, rank, None if missing else d, -s) for rank, (s, missing, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


def corpus(seed):
    rng = random.Random(seed)
    words = [*"abcdefghij", "Straße", "ÉTÉ", "x9", "Ab"]
    text = lambda n: rng.choice([" ", "-", "_\n"]).join(rng.choices(words, range(1, 15), k=n))
    rows = [(i, text(rng.randint(1, 30)), "x") for i in range(150)]
    copies = [(200 + i, "the same words ab x9", None) for i in range(60)]
    return rows + copies + [(7, "ab ab", "x"), (7, "ab ab", "x"), (None, "ab x9 été", "x"), (900, None, "x"), (901, " .,\n", "x"), (902, text(40_000), "x")]


QUERIES = [(1, "ab x9 words", "x"), (2, "straße ÉTÉ a a b", "x"), (3, None, "x"), (4, "", "x"), (5, "unknown", "x"), (None, "j AB", None), (2, "c d", "x")]


@pytest.mark.parametrize("k, block", [(5, 10**6), (50, 300), (1000, 300)])
def test_ranks_equal_brute_force(spark, monkeypatch, k, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "GROUP_ROWS", 4)
    documents = spark.createDataFrame(corpus(k), "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(QUERIES, "item_id long, text string, rank string")
    got = [(r.item_id, r["rank"], r.doc_id, r.score) for r in search.search(documents, asked, k).collect()]
    assert sorted(got, key=str) == brute_force(corpus(k), QUERIES, k)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "ab", 1)], none.schema)
    assert search.search(none, some).count() == search.search(some, none).count() == 0


def test_benchmark_passages_equal_sql(spark, sf001):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    want = tables.execute(search.BEST_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, queries.best_documents(spark, sf001).collect())) == sorted(want)
