"""The corpus operators on small tables. All texts, keys and pages are made up for the tests."""

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm import bpe, exact_dedup, line_dedup, mixing, ngram_join, quality, secrets, sharding, toxicity, warc

SCHEMA = "doc_id long, text string, source string, row_id string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def edited(text, *places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = prose(1, 120)
# Missing values in every column, blank and very long texts, copies, near copies, a repeated row, and
# extra columns named like those that the operators add.
ROWS = [
    (1, BASE, "a", "x", "y"), (2, "\n" + BASE.replace(" ", "\t"), "b", "x", "y"), (3, edited(BASE, 5), "a", None, None),
    (4, edited(BASE, 5, 60), None, "x", "y"), (5, None, "a", "x", "y"), (6, "", "a", "x", "y"), (7, " \n\t", "b", "x", "y"),
    (8, prose(2, 30_000), "c", "x", "y"), (9, "Two words", "c", "x", "y"), (None, prose(3, 50), "a", "x", "y"),
    (10, prose(4, 40), "b", "x", "y"), (10, prose(4, 40), "b", "x", "y"),
    *[(100 + i, prose(100 + i, 60), "abc"[i % 3], "x", "y") for i in range(40)],
]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(documents, empty):
    mixture = mixing.Mixture(weights=(5, 2, 1), block_words=50, shard_words=4000)
    rows = mixing.taken_words(mixing.deal(documents, mixture)).collect()
    assert len(rows) == len(ROWS)
    assert all(r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    for s in ("a", "b", None):
        assert abs(taken[s] - target[s]) <= 60
    mixed = mixing.mixed(documents, mixture)
    assert mixed.columns == documents.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] == sum(taken.values())
    assert mixing.mixed(empty, mixture).count() == 0


def test_targets_share_what_a_source_cannot_give():
    shares = mixing.share_out({"a": 10, "b": 1000, None: 0}, mixing.Mixture(weights=(5, 2, 1)))
    assert shares == {"a": 30, "b": pytest.approx(980), None: 0}


def test_shards_split_all_blocks():
    runs = [mixing.shard_runs([7, 0, 20], 5, s, seed=3) for s in range(5)]
    for source, n in enumerate([7, 0, 20]):
        assert sorted(b for first, count in runs for b in range(first[source], first[source] + count[source])) == list(range(n))
    assert {sum(count) for _, count in runs} <= {5, 6}


def test_shards_share_one_mixture(documents, empty):
    found = sharding.interleave(documents, 4).collect()
    assert len(found) == len(ROWS) and found[0].asDict().keys() == {"doc_id", "text", "source", "row_id", "shard", "slot"}
    for s in range(4):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(len(ROWS) // 4))
    for source, n in Counter(r[2] for r in ROWS).items():
        assert all(abs(sum(r.shard == s and r.source == source for r in found) - n / 4) <= 1.5 for s in range(4))
    assert sharding.interleave(empty, 4).count() == 0


def test_tokens_are_those_of_the_library(spark, documents):
    definition = bpe.tokenizer_text()
    library = Tokenizer.from_str(definition)
    odd = ["it's DON'T <|endoftext|>x", "ΟΔΟΣ İstanbul é", "\x1c\x00x\x85y\xa0z", "日本 🎉", "</w> a</w>", "!!''s 12½"]
    rows = [(i, t) for i, t in enumerate([*odd, *(r[1] for r in ROWS)])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for r in bpe.decode(bpe.encode(texts, definition), definition).collect():
        want = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in want) and r.n_tokens == len(want)
        assert r.text == library.decode(want, skip_special_tokens=False)


def brute_groups(words, percent):
    sets = []
    for _, text, *_ in ROWS:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return Counter((ROWS[i][0], len(sets[i]), min((ROWS[j][0] for j in range(len(ROWS)) if group[j] == g and ROWS[j][0]), default=None))
                   for i, g in enumerate(group))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_linked_groups_equal_brute_force(documents, empty, words, percent):
    likeness = ngram_join.Likeness(words, percent)
    found = ngram_join.linked_groups(documents, likeness)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_groups(words, percent)
    kept = ngram_join.one_of_each(documents, likeness)
    assert kept.columns == documents.columns and kept.count() == found.where("first_row").count()
    assert ngram_join.linked_groups(empty, likeness).count() == 0


def test_toxic_words_are_learnt(spark, empty):
    # "vile" and "grub" stand for insults; labels cover two thirds of the texts.
    rows = [(i, prose(i, 40) + (" vile grub vile grub" if i % 4 == 0 else "")) for i in range(240)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240) if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.scored(texts, labels).collect())
    assert toxicity.scored(empty, labels).count() == 0
    assert len({r.score for r in toxicity.scored(texts, labels.limit(0)).collect()}) == 1


def test_archives_give_pages_back(spark, tmp_path):
    large = "<p>é</p>" * 300
    pages = [(1, "http://a/", large), (2, "http://b/\r\nX: y", large), (3, None, None), (4, "u", "WARC/1.1\r\n\r\n\r\n\r\n"), (None, "v", "x")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 5 and not any(r.error for r in found.values())
    assert found["<urn:page:2>"].payload.decode() == large and found["<urn:page:1>"].refers_to == "<urn:page:2>"
    for r in (found["<urn:page:1>"], found["<urn:page:2>"]):
        assert (r.payload_bytes, r.payload_digest) == (len(large.encode()), hashlib.sha1(large.encode()).hexdigest())


def test_damaged_archives_are_salvaged():
    record = lambda n: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" % n
    data = record(1) + record(2)[:60] + record(3) + b"junk"
    found = [(f.start, f.end, f.headers and f.headers["warc-record-id"]) for f in warc.salvage(data)]
    a, b = len(record(1)), len(record(1)) + 60
    assert found == [(0, a, "1"), (a, b, None), (b, b + a, "3"), (b + a, len(data), None)]
    members = [gzip.compress(record(i)) for i in range(3)]
    broken = members[0] + members[1][:30] + members[2]
    assert [f.headers and f.headers["warc-record-id"] for f in warc.salvage_members(broken)] == ["0", None, "2"]
    assert list(warc.salvage(b"")) == []


def test_quality_rules(documents, empty):
    assert quality.Text("a b c d e f\na b c d e x\n\na b c d e x").n_repeat_words == 17
    assert quality.Text(None).n_words == 0
    rules = quality.ordered(documents)
    assert set(rules) == set(quality.RULES)
    found = quality.scored(documents, rules)
    assert Counter(r.doc_id for r in found.where("not kept").collect()) == Counter([5, 6, 7, 9])
    kept = quality.passing(documents, rules)
    assert kept.columns == documents.columns and kept.count() == len(ROWS) - 4
    assert quality.scored(empty, quality.ordered(empty)).count() == 0


def test_repeated_lines_equal_brute_force(spark, empty):
    line = prose(5, 40)
    texts = [f"{line}\nown {prose(6, 9)}\n\n{line}", None, "", f"{edited(line, 3)}\n{prose(7, 12)}", edited(line, 3, 9), "b a", "a b"]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    lines = [(i, j, set(x.split())) for i, t in enumerate(texts) if t is not None for j, x in enumerate(t.split("\n"))]
    want = {(i, j) for k, (i, j, w) in enumerate(lines) if any(w and 100 * len(w & v) >= 90 * len(w | v) for *_, v in lines[:k])}
    found = line_dedup.by_document(documents, line_dedup.repeated_lines(documents)).collect()
    assert {(r.doc_id, j) for r in found for j in r.removed} == want and len(found) == len(texts)
    cleaned = {r.doc_id: r.text for r in line_dedup.cleaned(documents).collect()}
    assert cleaned[0] == "\n".join(texts[0].split("\n")[:3]) and cleaned[1] is None and cleaned[6] == ""
    assert line_dedup.cleaned(empty).count() == 0


@pytest.mark.parametrize("bits", [64, 2])
def test_equal_texts_keep_one(documents, empty, bits):
    chunking = exact_dedup.Chunking(16, 64, 256, bits)          # two bits name many chunks alike
    found = exact_dedup.groups(documents, chunking).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    sizes = Counter(bare(r[1]) for r in ROWS)
    assert Counter((r.doc_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (d, sizes[bare(t)], hashlib.sha256(bare(t).encode()).hexdigest()) for d, t, *_ in ROWS)
    assert {r.doc_id: r.keep_id for r in found if r.doc_id in (1, 2, 5, 6, 7)} == {1: 2, 2: 2, 5: 7, 6: 7, 7: 7}
    kept = exact_dedup.deduplicated(documents, chunking)
    assert kept.columns == documents.columns and kept.count() == len(sizes)
    assert exact_dedup.groups(empty, chunking).count() == 0


def test_copied_keys_are_not_live(spark, empty):
    # Keys invented for the test.
    shared, own = "token = 'Zk3Lq9Xv2Bn7Tm4Rw8Yp'", "password: hunter22"
    opaque = "Qx7Zr2Lm9Kp4Vn8Tw3Bs6Yd"
    rows = [(i, f"é {shared} {opaque if i == 0 else ''}", f"owner{i}", f"r{i}") for i in range(4)] + [(9, own, "owner0", "r0"), (10, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    found = {r.doc_id: [(f.kind, f.start, f.end, f.owners, f.live) for f in r.finds] for r in secrets.scan(documents, "owner", "repository").collect()}
    assert found[0] == [("assign", 2, 2 + len(shared) - 1, 4, False), ("random", len(shared) + 3, len(shared) + 3 + len(opaque), 1, True)]
    assert found[9] == [("assign", 0, len(own), 1, True)] and found[10] == []
    assert secrets.scan(empty, "source", "doc_id").count() == 0
