"""Checked publishing: a failed check publishes nothing and keeps the last version."""

from datetime import datetime

from feedmart.plans import publish
from fixtures import GOLDEN, bronze, envelope

AS_OF = datetime(2024, 1, 3, 7, 0, 0)


def test_publish_then_hold_back(spark, tmp_path):
    wh = publish.Warehouse(spark, str(tmp_path / "wh"))
    ok = {r.table_name: r for r in publish.checked_publish(spark, bronze(spark, GOLDEN), wh,
                                                           AS_OF).collect()}
    assert all(r.published and r.checks_failed == 0 for r in ok.values())
    assert ok["posts_clean"].rows == 5 and ok["fct_daily_activity"].rows == 4
    before = sorted(r.post_id for r in wh.current("posts_clean").collect())

    # A made-up child without an id makes posts_clean fail its not-null check.
    bad = GOLDEN + [envelope("r9", "2024-01-03T06:30:00+00:00", "news",
                             [{"title": "no id", "created_utc": 1704200000}])]
    res = {r.table_name: r for r in publish.checked_publish(spark, bronze(spark, bad), wh,
                                                            AS_OF).collect()}
    assert not any(r.published for r in res.values())
    assert res["posts_clean"].checks_failed == 1
    assert sorted(r.post_id for r in wh.current("posts_clean").collect()) == before
    assert wh.current("fct_daily_activity").count() == 4


def test_stale_bronze_publishes_nothing(spark, tmp_path):
    wh = publish.Warehouse(spark, str(tmp_path / "wh"))
    res = publish.checked_publish(spark, bronze(spark, GOLDEN), wh, datetime(2024, 2, 1)).collect()
    assert not any(r.published for r in res)
    assert wh.current("posts_clean") is None


def test_build_models_sizes(spark, tmp_path):
    wh = publish.Warehouse(spark, str(tmp_path / "wh"))
    report, models = publish.build_models(spark, bronze(spark, GOLDEN), wh)
    sizes = {r.model: r.rows for r in report.collect()}
    assert sizes == {"stg_posts": 6, "posts_clean": 5, "dim_date": 5, "dim_community": 2,
                     "fct_daily_activity": 4}
    assert spark.table("stg_posts").count() == 6
