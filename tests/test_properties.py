"""Properties of the typing and cleanup rules over generated values."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.functions.casts import whole_number
from feedmart.functions.json import child_field, json_scalar_text
from feedmart.functions.text import strip_unicode_space

BIG = 2 ** 53


def spellings(n: int) -> list[str]:
    """JSON spellings of one whole number: integer, float, quoted, exponent."""
    out = [str(n), json.dumps(str(n))]
    if abs(n) < BIG:
        out += [f"{n}.0", f"{n:.6E}" if n else "0E0"]
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10 ** 12), max_value=10 ** 12), min_size=1, max_size=40))
def test_value_does_not_depend_on_spelling(spark, values):
    rows = [(i, '{"data":{"x":' + sp + "}}") for i, n in enumerate(values) for sp in spellings(n)
            if float(sp.strip('"')) == n]
    df = spark.createDataFrame(rows, "i int, doc string")
    text = json_scalar_text(child_field(F.parse_json("doc"), "x"))
    got = df.select("i", whole_number(text, "x").alias("n")).collect()
    assert all(r.n == values[r.i] for r in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab c\t\n 　é😀")), max_size=12),
                min_size=1, max_size=30))
def test_trim_is_idempotent_and_keeps_inner_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(strip_unicode_space(F.col("s")).alias("a"))
    rows = once.select("a", strip_unicode_space(F.col("a")).alias("b")).collect()
    for t, r in zip(texts, rows):
        assert r.a == r.b
        assert r.a == t.strip(" \t\n 　")
