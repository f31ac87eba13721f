"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns find candidates in each text. Over the whole corpus, the hash of
each candidate is then counted by distinct repositories and owners. A value
that many owners have is an example, a test key or a public constant; one
that stays with its owner looks live. Random-looking strings that no pattern
explains are reported only when they belong to few owners.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import ROW_ID, map_batches, numbered, stored

# Kinds of finds, in the order in which finds with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
RANDOM = re.compile("[A-Za-z0-9+/_-]{20,}")
# Bits per character from which a mix of letters and digits looks random.
RANDOM_BITS = 3.5
# A value held by more owners than this is a copied example.
LIVE_OWNERS = 2


def looks_random(value: str) -> bool:
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Kind (its place in KINDS), start, end and hash of the value of every find."""
    found: list[tuple[int, int, int, str]] = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = [(start, end) for _, start, end, _ in found]
    found += [
        (3, m.start(), m.end(), m[0]) for m in RANDOM.finditer(text)
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in known)]
    return [(k, a, b, xxhash.xxh3_64_intdigest(v) - 2**63) for k, a, b, v in sorted(found, key=lambda f: (f[1], f[0]))]


def scan(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Each document's `doc_id` and `finds`, all that was found in its whole text.

    A find has `start` and `end` (code points, end exclusive), `kind`,
    `owners` and `repositories` (how many have its value) and `live` (whether
    few owners do). Random-looking strings that are widely copied are left
    out. A missing text counts as empty; missing owners count as one owner,
    and so do missing repositories. Each row gives a row, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
        for batch in batches:
            finds = [
                [{"start": a, "kind": k, "end": b, "value": v} for k, a, b, v in candidates(t or "")]
                for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns[:4], pa.array(finds, kind)], names=[ROW_ID, "doc_id", "owner", "repository", "finds"])

    columns = {ROW_ID: F.col(ROW_ID), "doc_id": F.col("doc_id"), "owner": F.col(f"`{owner}`").cast("string"), "repository": F.col(f"`{repository}`").cast("string"), "text": F.col("text")}
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(map_batches(
        numbered(documents), [c.alias(n) for n, c in columns.items()], run,
        f"{ROW_ID} long, doc_id {kind}, owner string, repository string, finds array<struct<start: long, kind: int, end: long, value: long>>"))

    each = found.select(ROW_ID, "owner", "repository", F.explode("finds").alias("find"))
    spread = (each.select(F.col("find.value").alias("value"), "owner", "repository").distinct()
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.withColumn("value", F.col("find.value")).join(spread, "value")
              .withColumn("live", F.col("owners") <= LIVE_OWNERS)
              .where(F.col("live") | (F.col("find.kind") < len(BASE_KINDS)))
              .groupBy(F.col(ROW_ID).alias("of_row"))
              .agg(F.sort_array(F.collect_list(F.struct("find.start", "find.kind", "find.end", "owners", "repositories", "live"))).alias("judged")))
    names = F.array(*map(F.lit, KINDS))
    return found.drop("finds").join(judged, F.col(ROW_ID) == F.col("of_row"), "left").select("doc_id", F.transform(
        F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)),
        lambda f: F.struct(f.start.alias("start"), f.end.alias("end"), F.get(names, f.kind).alias("kind"), f.owners.alias("owners"), f.repositories.alias("repositories"), f.live.alias("live")),
    ).alias("finds"))


def listed(finds: Column) -> Column:
    """Finds as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
