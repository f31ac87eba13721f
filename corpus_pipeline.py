"""Prepare a corpus for training: filter, deduplicate, mix and tokenize documents.

`run` applies all stages to the stored table of documents. Each stage reads
what the one before it has written, so no stage is worked out twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.config import scratch_path
from feedmart.llm import bpe, exact_dedup, mixing, ngram_join, quality
from feedmart.llm.queries import MIXTURE, read


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that break no quality rule."""
    return quality.passing(docs, quality.ordered(docs))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal texts."""
    return exact_dedup.deduplicated(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most of their five-word shingles."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights."""
    return mixing.mixed(docs, MIXTURE)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, bpe.tokenizer_text())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_equal_documents),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents below `sf_dir` and return the last one's result."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
