"""Lines that are like earlier ones, found by parts of their word sets."""

import random

from pyspark.sql import functions as F

from feedmart.llm import line_dedup


def test_near_lines_of_all_sizes_equal_brute_force(spark):
    rng, lines = random.Random(3), []
    for n in [*range(1, 60), 90, 150, 400]:
        line = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        lines.append(line)
        for changes in {1, n // 20, n // 19 + 1}:
            kept = rng.sample(line, max(0, n - changes))
            lines += [kept, kept + [f"x{rng.randrange(10**6)}" for _ in range(changes)]]
    rng.shuffle(lines)
    documents = spark.createDataFrame([(i, rng.choice(" \t\r").join(line)) for i, line in enumerate(lines)], "doc_id long, text string").coalesce(1)
    sets = [set(line) for line in lines]
    for percent in (90, 80):
        alike = lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
        want = {i for i, a in enumerate(sets) if any(alike(a, b) for b in sets[:i])}
        found = {r.row_id for r in line_dedup.repeated_lines(documents, percent).collect()}
        assert found == want


def test_lines_meet_on_parts_and_not_on_single_words(spark):
    # Whatever number of lines share a rare word, they are not compared for it.
    lines = ["rare " + " ".join(f"w{i}_{j}" for j in range(40)) for i in range(50)]
    lines.append(lines[0].replace("w0_7", "changed"))
    words = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_dedup.line_words(F.col("line")).alias("words"))
    parts = [set(r.parts) for r in words.select(line_dedup.parts(F.col("words"), 90).alias("parts")).collect()]
    met = {(i, j) for i in range(51) for j in range(i) if parts[i] & parts[j]}
    assert met == {(50, 0)}


def test_loosely_alike_lines_form_few_pairs(spark, monkeypatch):
    rng, base = random.Random(5), [f"w{i}" for i in range(40)]
    lines = [[f"x{i}_{j}" if rng.random() < 0.15 else w for j, w in enumerate(base)] for i in range(120)]
    lines += [[*lines[i][:-1], "changed"] for i in (3, 70)]
    documents = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string").coalesce(1)
    compared, alike = [], line_dedup.alike
    monkeypatch.setattr(line_dedup, "alike", lambda pairs, *others: compared.append(pairs.count()) or alike(pairs, *others))
    found = {r.row_id for r in line_dedup.repeated_lines(documents).collect()}
    sets = [set(line) for line in lines]
    assert found == {i for i, a in enumerate(sets) if any(100 * len(a & b) >= 90 * len(a | b) for b in sets[:i])} >= {120, 121}
    assert sum(compared) < 2 * len(lines)
