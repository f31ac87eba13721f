"""Remove lines that are like an earlier line anywhere in the corpus.

A line is the set of its words. Two alike sets differ in at most k words, a
number that follows from their sizes. So when all possible words are dealt
into k + 1 parts, the two sets are equal in one part at least. Lines meet on
such parts, each of about nine words of a line, which few other lines have.
What meets is verified on the whole sets, so the result is exact.

A line needs one earlier match to be removed. Lines that meet on a part are
first compared with the earliest of them, then with a few more, which settles
large groups of variants; only lines without a match so far are compared with
all others. Short sketches are compared while lines meet, so that few of the
pairs in a large group of loosely alike lines are ever formed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import ROW_ID, numbered, stored

# White space other than the line break and the blank.
OTHER_SPACE = "\t\v\f\r"
# Hashes of words start here and end at twice this number, so all have equally many digits.
LEAST_HASH = 2**62
DIGITS = len(str(LEAST_HASH))
# Up to so many numbers are sent to every executor.
FEW = 2**20
# Lines that meet on a part are compared with so many of them before all are.
HEADS = 8
# Columns of a short sketch, see `odd_buckets`.
BITS = [f"bits_{i}" for i in range(4)]


def line_words(line: Column) -> Column:
    """The distinct words of a line as sorted hashes; none for a blank line."""
    # Spark cuts at a single character much faster than at a pattern.
    spaced = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), OTHER_SPACE, line)
    words = F.array_remove(F.split(spaced, " "), "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 2).bitwiseOR(LEAST_HASH))))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def divisions(n: Column, percent: int) -> Column:
    """The numbers of parts by which a set of `n` words meets the sets it may be like.

    Alike sets of n and m words differ in at most k = (n + m) * (100 - percent) / (100 + percent) words.
    Each lists k + 1 for all sizes that the other can have. Larger k are rounded up, so that the lists stay short.
    Equal sets are not meant to meet here, so there is no division for k = 0, and `n` must be large enough for another k.
    """
    least, most = (F.floor(n * (100 - percent) / whole).cast("int") for whole in (100, percent))
    step = lambda k: F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(k)) - 2))
    rounded = lambda k: (F.ceil(k / step(k)) * step(k)).cast("int") + 1
    return F.array_distinct(F.transform(F.sequence(F.greatest(F.lit(1), least), most), rounded))


def n_below(words: Column, limit: Column, steps: Column) -> Column:
    """How many of the sorted `words` are below `limit`; `steps` are the powers of two up to their number, largest first."""
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(words, low + step - 1) < limit, low + step).otherwise(low))


def parts(words: Column, percent: int) -> Column:
    """Hashes of the parts of a set of sorted words, for each of its `divisions`.

    Two alike sets that aren't equal have one of them in common. An empty part tells
    nothing. As it may be the only one in which two sets are equal, sets with an empty part
    also meet on their first words: alike sets share one of these.
    """
    n = F.size(words)
    # Bytes can be cut out without a look at all others.
    digits = F.array_join(words.cast("array<string>"), "").cast("binary")
    first = F.slice(words, F.lit(1), n - F.ceil(n * percent / 100).cast("int") + 1)

    def of_division(count: Column, steps: Column, digits: Column) -> Column:
        width = F.floor(F.lit(LEAST_HASH) / count)
        ends = F.transform(F.sequence(F.lit(0), count), lambda i: F.when(i == 0, 0).when(i == count, n).otherwise(n_below(words, i * width + LEAST_HASH, steps)))
        part = lambda ends, i: F.substring(digits, F.get(ends, i - 1) * DIGITS + 1, (F.get(ends, i) - F.get(ends, i - 1)) * DIGITS)
        hashes = lambda ends: F.transform(F.sequence(F.lit(1), count), lambda i: F.when(
            F.get(ends, i) > F.get(ends, i - 1), F.xxhash64(count, i, part(ends, i))))
        met = lambda found: F.when(F.array_size(F.array_compact(found)) == count, found).otherwise(
            F.concat(F.array_compact(found), F.transform(first, lambda w: F.xxhash64(count, w))))
        return with_value(with_value(ends, hashes), met)

    powers = F.transform(F.sequence(F.floor(F.log2(n)).cast("int"), F.lit(0), F.lit(-1)), lambda b: F.call_function("shiftleft", F.lit(1), b))
    found = with_value(powers, lambda steps: with_value(digits, lambda digits: F.flatten(
        F.transform(divisions(n, percent), lambda count: of_division(count, steps, digits)))))
    return F.when(n * (100 - percent) >= percent, found)


def odd_buckets(words: Column) -> list[Column]:
    """A short sketch of a set: whether each of 256 buckets holds an odd number of its words, one number for 64 of them."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))
    return [F.aggregate(F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(len(BITS) - 1) == i), F.lit(0).cast("long"),
                        lambda odd, w: odd.bitwiseXOR(bit(w))).alias(column) for i, column in enumerate(BITS)]


def looked_up(numbers: DataFrame) -> DataFrame:
    """`numbers` to join large tables with: if they are few, the large table is not shuffled for it."""
    numbers = stored(numbers)
    return F.broadcast(numbers) if numbers.count() <= FEW else numbers


def numbered_lines(documents: DataFrame) -> DataFrame:
    """Every line with the row and place it stands in, numbered in the order of the table."""
    return (numbered(documents).select(ROW_ID, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("line_id", F.monotonically_increasing_id()))


def repeated_lines(documents: DataFrame, percent: int = 90) -> DataFrame:
    """The lines that are like an earlier one: `row_id`, `line_no` (from 0) and `like`.

    Lines are alike when `percent` of all their distinct words are common to
    both. Earlier is what comes before in the table; `like` is the number of
    such an earlier line, itself repeated or not. Blank lines and missing
    texts have no words and never match.

    The default is above the 80 percent that is usual for five-word shingles,
    as an edited word changes up to five shingles but one word. It is still
    the looser rule: with one word replaced, lines match from 19 words on,
    and texts compared by shingles from about 45.
    """
    lines = numbered_lines(documents)
    sets = stored(lines.withColumn("words", line_words(F.col("line"))).select(
        ROW_ID, "line_no", "line_id", F.size("words").alias("n"), F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("key_2"),
        parts(F.col("words"), percent).alias("parts"))).where("n > 0")

    met = sets.select("line_id", "n", "key", F.explode("parts").alias("part"))
    common = met.groupBy("part").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("part")
    # Of equal lines, the first one stands for all.
    shared = stored(met.join(looked_up(common), "part").groupBy("part", "key", "n").agg(F.min("line_id").alias("node")).drop("key"))
    heads = shared.groupBy("part").agg(F.min(F.struct("node", "n")).alias("head"))
    shared = shared.join(heads, "part").select("part", "node", "n", F.col("head.node").alias("head"), F.col("head.n").alias("n_head"))
    fit = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent

    whole = stored(lines.join(looked_up(shared.select("node").distinct()), F.col("line_id") == F.col("node"), "left_semi")
                   .select(F.col("line_id").alias("node"), line_words(F.col("line")).alias("words")))
    first = stored(alike(shared.where(F.expr("head < node") & fit("n", "n_head")).select("node", F.col("head").alias("earlier")).distinct(), whole, percent))

    sketched = stored(shared.join(whole.select("node", *odd_buckets(F.col("words"))), "node"))
    earliest = (sketched.groupBy("part", F.pmod(F.xxhash64("node"), F.lit(HEADS)).alias("slot"))
                .agg(F.min(F.struct("node", "n", *BITS)).alias("line")).select("part", "line.*"))
    # Each bit that differs stands for a word that only one of the lines has.
    difference = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_earlier"))) for b in BITS), F.lit(0))
    near = difference * (100 + percent) <= (F.col("n") + F.col("n_earlier")) * (100 - percent)
    similar = first
    for lines_before in (earliest, sketched):
        left = sketched.join(similar, "node", "left_anti")
        others = lines_before.select("part", F.col("node").alias("earlier"), *[F.col(c).alias(f"{c}_earlier") for c in ("n", *BITS)])
        pairs = (left.join(others, "part").where(fit("n", "n_earlier") & F.expr("earlier < node and earlier <> head") & near)
                 .select("node", "earlier").distinct())
        similar = stored(similar.union(alike(pairs, whole, percent)))

    distinct = sets.groupBy("key", "key_2").agg(F.min("line_id").alias("node"), F.count("*").alias("n_lines"))
    equal = distinct.join(similar, "node", "left").where("n_lines > 1 or earlier is not null")
    return (sets.join(equal, ["key", "key_2"]).withColumn("like", F.when(F.expr("line_id > node"), F.col("node")).otherwise(F.col("earlier")))
            .where("like is not null").select(ROW_ID, "line_no", "like"))


def alike(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """For each `node` with an `earlier` line that is alike, the earliest such."""
    common = F.size(F.array_intersect("words", "words_earlier"))
    return (pairs.join(whole, "node").join(whole.toDF("earlier", "words_earlier"), "earlier")
            .where(common * 100 >= (F.size("words") + F.size("words_earlier") - common) * percent)
            .groupBy("node").agg(F.min("earlier").alias("earlier")))


def by_document(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each document with its number of lines and the places of its repeated ones."""
    removed = repeated.groupBy(F.col(ROW_ID).alias("of_row")).agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    rows = numbered(documents).select(ROW_ID, "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return (rows.join(removed, F.col(ROW_ID) == F.col("of_row"), "left")
            .select(ROW_ID, "doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def cleaned(documents: DataFrame, percent: int = 90) -> DataFrame:
    """The documents without lines that are like earlier ones, with all their columns.

    A text of repeated lines only becomes empty; a missing one stays missing.
    """
    removed = by_document(documents, repeated_lines(documents, percent)).where("size(removed) > 0").select(F.col(ROW_ID).alias("of_row"), F.col("removed"))
    rows = numbered(documents.select(F.struct("*").alias("document")))
    kept = F.filter(F.split("document.text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(removed, F.col(ROW_ID) == F.col("of_row"), "left")
            .select(F.col("document").withField("text", text).alias("document")).select("document.*"))
