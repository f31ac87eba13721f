"""The corpus operators applied to whole stored tables.

Each function takes (spark, data_dir) and reads its tables from
`<data_dir>/<name>.parquet`. Results hold identifiers, counts and digests of
what the operators produce, one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.config import scratch_path, table_path
from feedmart.llm import bpe, exact_dedup, line_dedup, mixing, ngram_join, passage_dedup, quality, search, secrets, sharding, toxicity, warc, whitening

# Weights of the sources in code point order, repeating.
MIXTURE = mixing.Mixture(weights=(5, 2, 1))
SHARDS = 8
# Leading axes along which whitened vectors are given.
COMPONENTS = 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    dealt = mixing.deal(read(spark, data_dir, "documents"), MIXTURE)
    return mixing.taken_words(dealt).select("doc_id", "size", "source_size", "target", "taken", "shards")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document when all shards share one mixture."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    tokenizer = bpe.tokenizer_text()
    encoded = bpe.encode(read(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    documents = read(spark, data_dir, "documents")
    return quality.scored(documents, quality.ordered(documents))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one stays of those with an equal text."""
    return exact_dedup.groups(read(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document; a source owns its documents, each a repository of its own."""
    scanned = secrets.scan(read(spark, data_dir, "documents"), owner="source", repository="doc_id")
    of_kind = lambda k: F.size(F.filter("finds", lambda f: f.kind == k)).cast("long").alias(f"n_{k}")
    base = F.filter("finds", lambda f: f.kind.isin(*secrets.BASE_KINDS))
    return scanned.select(
        "doc_id", *map(of_kind, secrets.BASE_KINDS), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("finds")).alias("spans"), F.size(F.filter("finds", lambda f: f.live)).cast("long").alias("n_live"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    found = ngram_join.linked_groups(read(spark, data_dir, "documents"), ngram_join.Likeness(words=3, percent=90))
    return found.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt without the fifth of labels that is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read(spark, data_dir, "labels").where(~held_out)
    return toxicity.scored(read(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.read_archives(spark, path).where("type is not null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of lines in each document that are like an earlier line of the corpus."""
    documents = read(spark, data_dir, "documents")
    return line_dedup.by_document(documents, line_dedup.repeated_lines(documents)).drop("row_id")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), 50).select(
        "item_id", "rank", "doc_id", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones hold already, and a digest of what stays."""
    cleaned = passage_dedup.without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their leading axes, whitened, one row for each vector and axis.

    Entries are taken as whole numbers of 1/1024. Vectors with missing or
    infinite entries are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = read(spark, data_dir, "embeddings").where(whitening.is_finite(F.col("embedding"))).select("vec_id", whole.alias("entries"))
    found = whitening.fit(vectors, "entries")
    error = whitening.identity_error(vectors, "entries", found, COMPONENTS)
    sums = F.array(*map(F.lit, found.sums.tolist())).cast("array<long>")
    deviation = F.aggregate(F.zip_with("entries", sums, lambda x, s: (x * found.n - s) * (x * found.n - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    shares = F.array(*map(F.lit, (found.variances / found.variances.sum()).tolist())).cast("array<double>")
    return whitening.whitened(vectors, "entries", found, COMPONENTS).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
             F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))
