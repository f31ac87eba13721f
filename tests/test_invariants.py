"""Laws of the models: repeats and order of bronze do not matter; totals agree."""

from pyspark.sql import functions as F

import compare
from feedmart.plans import gold, silver, staging
from feedmart.sources.tables import read_bronze


def _models(b):
    posts = silver.posts_clean(staging.observations(b))
    return posts, gold.dim_date(posts), gold.dim_community(posts), gold.fct_daily_activity(posts)


def test_appending_twice_changes_nothing(spark, sf001):
    b = read_bronze(spark, sf001)
    once = _models(b)
    twice = _models(b.unionByName(b).orderBy(F.rand(3)))
    for a, c in zip(once, twice):
        assert compare.spark_rows(a) == compare.spark_rows(c)


def test_totals_agree(spark, sf001):
    posts, cal, dims, fact = _models(read_bronze(spark, sf001))
    n = posts.count()
    assert fact.agg(F.sum("posts_count")).first()[0] == n
    assert dims.agg(F.sum("posts_total")).first()[0] == n
    lo, hi = gold.date_bounds(posts).first()
    assert cal.count() == (hi - lo).days + 1
