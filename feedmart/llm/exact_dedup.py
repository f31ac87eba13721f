"""Remove documents with equal texts by comparing recipes of chunks.

White space doesn't count. Every text is cut into chunks where its own bytes
say so, hence equal passages give equal chunks wherever they stand. A text's
recipe is the ordered list of its chunks, named by short hashes. Texts with a
recipe of their own differ from all others, so nothing more of them is moved.
For the others, equal chunks are brought together, each distinct content gets
a verified identifier, and documents are equal when their lists of
identifiers are. A chunk that many documents share travels once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import MARKS, ROW_ID, map_batches, marks, numbered, stored, without

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Chunking:
    """Sizes of chunks in bytes, and bits of the hash that names them."""

    least: int = 2048
    mean: int = 8192
    most: int = 65536
    name_bits: int = 64


def chunks(text: bytes, chunking: Chunking) -> list[bytes]:
    """Cut `text` after runs of four bytes whose hash falls below a limit."""
    if len(text) <= chunking.least:
        return [text]
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = (b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]) * np.uint32(2654435761)
    cuts = [0]
    for cut in [*(np.flatnonzero(runs < 2**32 // chunking.mean) + 4).tolist(), len(text)]:
        cuts += range(cuts[-1] + chunking.most, cut, chunking.most)
        if cut - cuts[-1] >= chunking.least or cut == len(text) > cuts[-1]:
            cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def name(chunk: bytes, chunking: Chunking) -> bytes:
    return (xxhash.xxh3_64_intdigest(chunk) >> (64 - chunking.name_bits)).to_bytes(8, "big")


def normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def recipes(documents: DataFrame, chunking: Chunking) -> DataFrame:
    """`row_id`, `doc_id`, `n_chars`, `text_sha256` and `recipe` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            bare = [normalised(t) for t in texts]
            yield pa.record_batch({
                ROW_ID: batch.column(ROW_ID), "doc_id": batch.column("doc_id"),
                "n_chars": pa.array([len(t or "") for t in texts], pa.int64()),
                "text_sha256": [hashlib.sha256(t).hexdigest() for t in bare],
                "recipe": pa.array([b"".join(name(c, chunking) for c in chunks(t, chunking)) for t in bare], pa.binary()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        numbered(documents), [ROW_ID, "doc_id", "text"], run,
        f"{ROW_ID} long, doc_id {kind}, n_chars long, text_sha256 string, recipe binary")


def told_apart(documents: DataFrame, listed: DataFrame, chunking: Chunking) -> DataFrame | None:
    """For documents with a chunk whose name has several contents, which ones they hold.

    Only documents that share their recipe with another are read again. The
    result is None when every name stands for one content.
    """
    shared = listed.groupBy("recipe").agg(F.count("*").alias("n")).where("n > 1").select("recipe")
    again = listed.join(shared, "recipe", "left_semi").select(F.col(ROW_ID).alias("again"))
    shipped = documents.sparkSession.sparkContext.broadcast(marks(again))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(shipped.value[batch.column(ROW_ID).to_numpy() % MARKS]))
            for row, text in zip(batch.column(ROW_ID).to_pylist(), batch.column("text").to_pylist()):
                found = chunks(normalised(text), chunking)
                yield pa.record_batch({
                    ROW_ID: pa.array([row] * len(found), pa.int64()), "place": pa.array(range(len(found)), pa.int64()),
                    "name": pa.array([name(c, chunking) for c in found], pa.binary()), "content": pa.array(found, pa.binary()),
                })

    pieces = map_batches(numbered(documents), [ROW_ID, "text"], run, f"{ROW_ID} long, place long, name binary, content binary")
    # A name is verified when its least and greatest content are the same.
    several = stored(pieces.groupBy("name").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
                     .where("least <> greatest").select("name"))
    if several.isEmpty():
        return None
    held = pieces.join(several, "name", "left_semi")
    numbers = held.groupBy("name", "content").agg(F.min(F.struct(ROW_ID, "place")).alias("first_seen"))
    return (held.join(numbers, ["name", "content"]).groupBy(ROW_ID)
            .agg(F.to_json(F.sort_array(F.collect_list(F.struct("place", "first_seen")))).alias("contents")))


def groups(documents: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Which document stays for every document, with `row_id` (see `numbered`).

    Columns: `row_id`, `doc_id`, `keep_id`, `group_size`, `kept` and
    `text_sha256` (of the text without white space). Of equal texts, the
    longest original stays, then the smallest `doc_id`, a missing one last;
    of repeated rows one stays. Missing and empty texts, and texts of white
    space only, are all equal. Other columns are ignored.
    """
    listed = stored(recipes(documents, chunking))
    apart = told_apart(documents, listed, chunking)
    keyed = listed.withColumn("contents", F.lit("")) if apart is None else (
        listed.join(apart, ROW_ID, "left").withColumn("contents", F.coalesce("contents", F.lit(""))))
    best = keyed.groupBy("recipe", "contents").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col(ROW_ID).alias("keep_row"))).alias("best"))
    return keyed.join(best, ["recipe", "contents"]).select(
        ROW_ID, "doc_id", "best.keep_id", "group_size", (F.col(ROW_ID) == F.col("best.keep_row")).alias("kept"), "text_sha256")


def deduplicated(documents: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """The documents that stay, with all their columns."""
    return without(documents, groups(documents, chunking).where("not kept"))
