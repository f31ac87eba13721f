"""Mixes of sources of which some must give less, and others more, than they have. All texts are made up."""

from collections import Counter

from pyspark.sql import functions as F

from feedmart.llm import mixing

SIZES = {"a": 10, "b": 300, "c": 40, "d": 120, None: 80}


def corpus(spark, tmp_path):
    rows = [(f"id-{s}-{i}", "word " * (i % 7 + 1), s) for s, n in SIZES.items() for i in range(n)]
    spark.createDataFrame(rows, "doc_id string, text string, source string").repartition(4).write.parquet(f"{tmp_path}/corpus")
    return spark.read.parquet(f"{tmp_path}/corpus")


def test_every_source_comes_near_its_target(spark, tmp_path):
    documents = corpus(spark, tmp_path)
    mixture = mixing.Mixture(weights=(5, 2, 1), block_words=20, shard_words=300)
    rows = mixing.taken_words(mixing.deal(documents, mixture)).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert len(r.shards) * r["size"] == r.taken <= 3 * r["size"]
    assert any(target[s] < size[s] for s in SIZES) and any(target[s] > size[s] for s in SIZES)
    assert all(abs(taken[s] - target[s]) <= 7 for s in SIZES)
    assert sum(target.values()) == sum(size.values())

    mixed = mixing.mixed(documents, mixture)
    words = mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("word")))).collect()
    assert {r[0]: r[1] for r in words} == {s: n for s, n in taken.items() if n}
    assert 0 < mixed.select("doc_id").distinct().count() < documents.count()
