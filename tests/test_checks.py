"""Each check must fail on bad data (hand-made rows)."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedmart.operators import quality
from feedmart.plans import checks, gold, publish, silver, staging
from fixtures import GOLDEN, bronze

ROWS = [("a", "x", 1), ("a", "x", 1), ("b", None, 1), (None, None, 1), (None, "y", 2), ("c", "z", 2)]


def test_failing_checks(spark):
    df = spark.createDataFrame(ROWS, "id string, grp string, day int")
    parent = spark.createDataFrame([("x",), ("y",)], "grp string")
    nn = quality.not_null_counts(df, "t", ["id"]).first()
    assert nn.failures == 2
    assert quality.unique_failures(df, ["id"], ignore_nulls=True).first().failures == 1
    assert quality.unique_failures(df, ["grp", "day"], ignore_nulls=False).first().failures == 2
    assert quality.relationship_failures(df, "grp", parent, "grp").first().failures == 1
    v = quality.relationship_violations(df, "grp", parent, "grp").select("grp").collect()
    assert [r.grp for r in v] == ["z"]
    assert quality.not_null_violations(df, "id").count() == 2


def test_passing_checks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    assert quality.unique_failures(df, ["id"], True).first().failures == 0
    assert quality.not_null_counts(df, "t", ["id", "n"]).agg(F.sum("failures")).first()[0] == 0


def test_checks_counted_while_writing_equal_those_on_the_stored_table(spark, tmp_path):
    wh = publish.Warehouse(spark, str(tmp_path))
    # Repeated keys, one of them three times, and missing keys that repeat as well.
    fact = [(1, "x", 1), (1, "x", 2), (1, "x", None), (2, "y", 1), (2, "y", 1), (None, "x", 1), (None, "x", 1), (3, None, 4)]
    community = [("a",), ("a",), ("a",), (None,), (None,), ("b",)]
    tables = {
        "fct_daily_activity": spark.createDataFrame(fact, "date_day int, community string, posts_count int"),
        "dim_community": spark.createDataFrame(community, "community string"),
        "dim_date": spark.createDataFrame([(1,), (2,)], "date_day int"),
        "posts_clean": spark.createDataFrame([], "post_id string, community string, ingested_at timestamp"),
    }
    for name, df in tables.items():
        written = wh.write_checked(name, df, "v1")
        assert written.rows == df.count() and written.stored.columns == df.columns
        want = checks.declared_checks(tables, tables={name}).collect()
        assert sorted(written.summary) == sorted(tuple(r) for r in want)
    assert ("fct_daily_activity", "unique_combination", "date_day,community", 3, False) in wh.write_checked(
        "fct_daily_activity", tables["fct_daily_activity"], "v2").summary


def test_counting_moves_no_rows(spark, tmp_path):
    posts = gold.with_creation_day(silver.posts_clean(staging.observations(bronze(spark, GOLDEN)))).drop("date_day")
    for name, df in {"posts_clean": posts, "fct_daily_activity": gold.fct_daily_activity(posts)}.items():
        counted = checks.count_failing_rows(name, df, Observation())
        shuffles = [d._jdf.queryExecution().executedPlan().toString().count("Exchange ") for d in (df, counted)]
        assert shuffles[0] == shuffles[1] > 0
