"""Edge cases of JSON typing and text cleanup. All values are made up for the tests."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedmart.functions.casts import strict_boolean, whole_number
from feedmart.functions.json import child_field, json_scalar_text, json_type
from feedmart.functions.text import strip_unicode_space, trimmed_or_null
from feedmart.plans import silver, staging
from fixtures import bronze, envelope


def _field(spark, value_json):
    doc = '{"data":' + value_json + "}" if value_json is not None else '{"data":{}}'
    df = spark.createDataFrame([(doc,)], "doc string")
    v = child_field(F.parse_json("doc"), "x")
    return df.select(json_scalar_text(v).alias("t"), json_type(v).alias("k"))


@pytest.mark.parametrize("raw,text,kind", [
    ('{"x":"12"}', "12", "string"), ('{"x":null}', None, "null"), ('{"x":{}}', None, "object"),
    ('{"x":[]}', None, "array"), ('{"x":true}', "true", "boolean"), (None, None, None),
    ('{"x":"  pad "}', "  pad ", "string"),
])
def test_json_scalar(spark, raw, text, kind):
    r = _field(spark, raw).first()
    assert (r.t, r.k) == (text, kind)


@pytest.mark.parametrize("raw", ["12", '"12"', "12.0", "1.2E1"])
def test_whole_number_spellings(spark, raw):
    r = _field(spark, '{"x":' + raw + "}").select(whole_number(F.col("t"), "x").alias("n")).first()
    assert r.n == 12


def test_whole_number_extremes(spark):
    r = _field(spark, '{"x":9223372036854775807}').select(
        whole_number(F.col("t"), "x").alias("n")).first()
    assert r.n == 9223372036854775807


@pytest.mark.parametrize("raw", ["1.5", '"1e-30"', '"5.0000000000000000000001"', "true", '"abc"', "9223372036854775808"])
def test_whole_number_rejects(spark, raw):
    df = _field(spark, '{"x":' + raw + "}").select(whole_number(F.col("t"), "x").alias("n"))
    with pytest.raises(PySparkException):
        df.collect()


@pytest.mark.parametrize("raw,val", [("true", True), ('"TRUE"', True), ('"False"', False)])
def test_boolean(spark, raw, val):
    r = _field(spark, '{"x":' + raw + "}").select(strict_boolean(F.col("t"), "x").alias("b")).first()
    assert r.b is val


@pytest.mark.parametrize("raw", ['"yes"', "1"])
def test_boolean_rejects(spark, raw):
    df = _field(spark, '{"x":' + raw + "}").select(strict_boolean(F.col("t"), "x").alias("b"))
    with pytest.raises(PySparkException):
        df.collect()


def test_unicode_trim(spark):
    df = spark.createDataFrame([("\t  in  ner　\n",), ("　 ",), ("plain",)], "s string")
    got = [r[0] for r in df.select(trimmed_or_null(F.col("s"))).collect()]
    assert got == ["in  ner", None, "plain"]
    twice = df.select(strip_unicode_space(strip_unicode_space(F.col("s"))).alias("a"),
                      strip_unicode_space(F.col("s")).alias("b"))
    assert all(r.a == r.b for r in twice.collect())


def test_children_object_gives_no_rows(spark):
    b = bronze(spark, [envelope("r1", "2024-01-01T00:00:00+00:00", "c",
                                raw={"data": {"children": {"data": {"id": "x"}}}})])
    assert staging.stg_posts(b).count() == 0


def test_null_ids_collapse(spark):
    b = bronze(spark, [envelope("r1", "2024-01-01T00:00:00+00:00", "c",
                                [{"title": "one"}, {"id": None, "title": "two"}])])
    clean = silver.posts_clean(staging.observations(b))
    assert clean.count() == 1 and clean.first().post_id is None


def test_tie_goes_to_greater_run_id(spark):
    child = [{"id": "p", "score": 1}]
    b = bronze(spark, [envelope("r1", "2024-01-01T00:00:00+00:00", "c", child),
                       envelope("r2", "2024-01-01T00:00:00+00:00", "c", [{"id": "p", "score": 2}])])
    assert silver.posts_clean(staging.observations(b)).first().run_id == "r2"


def test_duplicate_json_keys_keep_last(spark):
    text = '{"data":{"children":[{"data":{"id":"p","score":1,"score":2}}]}}'
    b = bronze(spark, [envelope("r1", "2024-01-01T00:00:00+00:00", "c", raw=text)])
    from feedmart.config import configure
    configure(spark)
    assert staging.stg_posts(b).first().score == 2


def test_large_body_kept_whole(spark):
    body = "word " * 80000
    b = bronze(spark, [envelope("r1", "2024-01-01T00:00:00+00:00", "c",
                                [{"id": "p", "selftext": body}])])
    assert staging.stg_posts(b).first().selftext == body.strip()
    assert json.loads(staging.children(b).first().child)["data"]["selftext"] == body
