"""Byte-pair encoding of whole texts by traversing a trie of their words.

A vocabulary with word ends splits a text into words and encodes each on its
own, so many texts need each distinct word only once. The encoding of a
word's prefix is known by its last token alone: without that token's letters,
what is left is a shorter prefix, whose last token is known too. Appending a
letter gives a new last token, namely the longest that ends there and that
the merge rules leave standing beside the last token before it.

Distinct words form a trie whose nodes are prefixes. Visiting it depth first
takes each node's last token from its ancestors, so words that begin alike
share the work for their beginning. Sorted words are in the order of that
visit: a stack of states is cut back to what a word shares with the one
before it.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.common import map_batches

TOKENIZER_FILE = "word_bpe_49k.json"
# The mark of a word's last letter, in tokenizer files and in this module.
FILE_WORD_END, WORD_END = "</w>", "\n"
# Below this code point, Python and the tokenizer library agree on letters,
# numbers and lower case; texts with other characters are split by the library.
SHARED_CHARACTERS = 0x250
# Characters of text that are split at once, and words remembered by a task.
CHUNK_CHARACTERS = 1_000_000
REMEMBERED_WORDS = 300_000


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at `path`, else the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte; the other bytes take
    the characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


class TrieEncoder:
    """Encodes words by the merges of a vocabulary with word ends."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        own = lambda token: token[: -len(FILE_WORD_END)] + WORD_END if token.endswith(FILE_WORD_END) else token
        self.rank = {(own(a), own(b)): i for i, (a, b) in enumerate(merges)}
        letters = byte_letters().values()
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.made = {a + b: i for (a, b), i in self.rank.items()} | {t: -1 for x in letters for t in (x, x + WORD_END)}
        self.ends: dict[str, str | None] = {t[:i]: None for t in self.made for i in range(1, len(t) + 1)}
        self.shorter = {t: next((t[i:] for i in range(1, len(t)) if t[i:] in self.made), None) for t in self.made}
        self.standing: dict[tuple[str, str], bool] = {}

    def stands(self, left: str, right: str) -> bool:
        """Whether the merges keep two tokens apart when their letters meet.

        The merges that made both tokens are undone, the latest first. The
        tokens would have joined if the parts that met at some time have a
        merge that comes before the one undone last.
        """
        key, until = (left, right), sys.maxsize
        found = self.standing.get(key)
        while found is None:
            if self.rank.get((left, right), sys.maxsize) < until:
                found = False
            elif self.made[left] > self.made[right]:
                until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                # Equal merges go from left to right, so this one would have come later.
                until, right = self.made[right] + 1, self.parts[right][0]
            else:
                found = True
        self.standing[key] = found
        return found

    def longest_end(self, head: str) -> str:
        """The longest token that ends like `head`, the beginning of a token."""
        token = self.ends[head] = next(head[i:] for i in range(len(head)) if head[i:] in self.made)
        return token

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its tokens; letters stand for bytes."""
        ends, shorter, standing, stands = self.ends, self.shorter, self.standing, self.stands
        before, states, starts = "", [], []
        for word in sorted({w + WORD_END for w in words}):
            shared, most = 0, min(len(word) - 2, len(states))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[shared:], starts[shared:]
            start = starts[-1] if starts else 0
            # The mark belongs to the last letter, so one state covers both.
            for end in (*range(shared + 1, len(word) - 1), len(word)):
                # No token that begins before `start` reaches this far.
                while (head := word[start:end]) not in ends:
                    start += 1
                starts.append(start)
                token = ends[head] or self.longest_end(head)
                while (at := end - len(token)) and not (standing.get((states[at - 1], token)) or stands(states[at - 1], token)):
                    token = shorter[token]
                states.append(token)
            starts.pop()
            # The state of the whole word holds for this word only.
            tokens = [states.pop()]
            end = len(word) - len(tokens[0])
            while end:
                tokens.append(states[end - 1])
                end -= len(tokens[-1])
            yield word[:-1], tokens[::-1]
            before = word


class TextEncoder:
    """Encodes texts as the tokenizer file says, remembering words between calls."""

    def __init__(self, definition: str):
        self.definition, self.library = definition, None
        loaded = json.loads(definition)
        self.ids = loaded["model"]["vocab"]
        self.trie = TrieEncoder(map(tuple, loaded["model"]["merges"]))
        self.added = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.letters = byte_letters()
        self.bytes = {ord(x): b for b, x in self.letters.items()}
        kinds = {"L": "", "N": "", "other": ""}
        for c in map(chr, range(SHARED_CHARACTERS)):
            if not re.match(r"[\t-\r \x85\xa0]", c):
                kind = unicodedata.category(c)[0]
                kinds[kind if kind in kinds else "other"] += re.escape(c)
        self.words = re.compile(f"[{kinds['L']}]+|[{kinds['N']}]|'(?:s|t|re|ve|m|ll|d)|[{kinds['other']}]+")
        self.rare = re.compile(f"[^\\x00-{chr(SHARED_CHARACTERS - 1)}]")
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, lower-cased."""
        # Some letters below the bound, such as a dotted capital I, have a lower case above it.
        lowered = unicodedata.normalize("NFC", text).lower()
        if self.rare.search(text) or self.rare.search(lowered):
            self.library = self.library or Tokenizer.from_str(self.definition)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [piece.translate(self.bytes).encode("latin-1").decode() for piece, _ in pieces]
        return self.words.findall(lowered)

    @staticmethod
    def pack(*ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: set[str]) -> None:
        """Encode words that aren't remembered yet."""
        by_letters = {
            w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters): w for w in words}
        for letters, tokens in self.trie.encode(by_letters):
            tokens[-1] = tokens[-1][:-1] + FILE_WORD_END
            self.known[by_letters[letters]] = self.pack(*map(self.ids.__getitem__, tokens))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        split: list[list[str]] = []
        for text in texts:
            if "<" in text and self.added_pattern and self.added_pattern.search(text):
                parts = self.added_pattern.split(text)
                split.append([w for p in parts for w in ([p] if p in self.added else self.split(p))])
            else:
                split.append(self.split(text))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.trie.standing.clear()
        self.known |= {t: self.pack(i) for t, i in self.added.items()}
        self.learn({w for words in split for w in words}.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def in_chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with a bounded number of characters, or one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Each document's `doc_id`, `n_tokens` and token `ids`.

    `ids` holds little-endian unsigned 32-bit integers, as training jobs map
    them into memory. `tokenizer` is the content of a tokenizer file. The
    result is the library's own, without special tokens added around a text;
    special tokens written in a text are recognised. A missing or empty text
    has no tokens. Rows are encoded one by one, so repeated rows repeat, and
    other columns are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shipped.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in in_chunks(texts):
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "ids": pa.array(encoder.encode(texts[start:end]), pa.binary()),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    encoded = map_batches(documents, ["doc_id", F.col(f"`{text}`").alias("text")], run, f"doc_id {kind}, ids binary")
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"), "ids")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with the `text` that the library decodes from its `ids`.

    This kind of vocabulary has no decoder, so tokens are joined by spaces.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = json.loads(shipped.value)
        tokens = {i: t for t, i in loaded["model"]["vocab"].items()} | {t["id"]: t["content"] for t in loaded["added_tokens"]}
        for batch in batches:
            for i, ids in enumerate(batch.column("ids")):
                text = " ".join(map(tokens.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist()))
                yield pa.record_batch([*(c.slice(i, 1) for c in batch.columns), pa.array([text], pa.string())], names=[*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, encoded.columns, run, f"{fields}, text string")
