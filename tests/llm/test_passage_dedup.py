"""Removal of repeated passages against a comparison of all windows. All texts are made up."""

import random

import pytest

from feedmart.llm import passage_dedup


def brute_force(rows, window):
    """The kept words, total and removed, per row."""
    words = [(text or "").encode().split() for _, text, *_ in rows]
    place = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for (doc_id, *_), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, place(doc_id)), place(doc_id))
    result = []
    for (doc_id, *_), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < place(doc_id):
                gone |= set(range(i, i + window))
        result.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(result, key=str)


def corpus(seed, window):
    rng = random.Random(seed)
    text = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    passages = [text(rng.choice([window, window + 1, 3 * window])) for _ in range(4)]
    rows = []
    for i in range(120):
        words = text(rng.randint(0, 2 * window))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 3)
            words += passage[cut:] + text(rng.randint(0, 5))
        rows.append((i if i % 9 else i // 2, rng.choice([" ", "\n", "\t "]).join(words), "x"))
    same = " ".join(["same"] * 4 * window)
    return rows + [(None, rows[5][1], "x"), (None, rows[5][1], "x"), (500, None, "x"), (501, " \n", None), (502, same, "x"), (503, same, "x"),
                   (-1, " ".join(passages[0]).upper(), "x"), (504, " ".join(text(20_000) + passages[1]), "x")]


@pytest.mark.parametrize("window, shard_words", [(50, 10**6), (12, 500), (3, 10**6)])
def test_kept_words_equal_brute_force(spark, tmp_path, monkeypatch, window, shard_words):
    monkeypatch.setattr(passage_dedup, "SHARD_WORDS", shard_words)
    rows = corpus(window, window)
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3).write.parquet(f"{tmp_path}/documents")
    cleaned = passage_dedup.without_repeats(spark.read.parquet(f"{tmp_path}/documents"), window)
    assert cleaned.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert sorted(map(tuple, cleaned.collect()), key=str) == brute_force(rows, window)


def test_no_documents(spark):
    assert passage_dedup.without_repeats(spark.createDataFrame([], "doc_id string, text string, spans int")).count() == 0
