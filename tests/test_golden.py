"""A small bronze table whose every model output was worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedmart.plans import checks, gold, silver, staging
from fixtures import GOLDEN, bronze


@pytest.fixture(scope="module")
def posts(spark):
    return silver.posts_clean(staging.observations(bronze(spark, GOLDEN))).cache()


def test_flatten_counts(spark):
    b = bronze(spark, GOLDEN)
    assert staging.stg_posts(b).count() == 6
    raw = staging.posts_raw_flat(b)
    assert raw.count() == 6
    assert raw.where(F.col("community") == "News").count() == 2
    assert raw.where(F.col("title") == "   ").count() == 1


def test_posts_clean(posts):
    got = {r.post_id: r for r in posts.collect()}
    assert sorted(got) == ["a1", "a2", "a3", "a4", "b1"]
    a1 = got["a1"]
    assert (a1.run_id, a1.title, a1.selftext, a1.score, a1.num_comments) == ("r2", "Café", None, 25, 5)
    assert a1.post_url == "https://www.reddit.comhttps://example.org/a1"
    assert got["a2"].title is None and got["a2"].score is None
    assert got["a3"].post_url == "https://www.reddit.com/r/news/comments/a3/"
    assert got["a3"].num_comments == 1
    assert got["a4"].title is None and got["a4"].post_url is None
    assert got["b1"].created_ts == datetime(2024, 1, 1, 10, 0, 0)
    assert got["a1"].created_ts == datetime(2023, 12, 30, 23, 59, 59)


def test_dim_date(posts):
    rows = gold.order_dim_date(gold.dim_date(posts)).collect()
    assert [r.date_day for r in rows] == [date(2023, 12, 30), date(2023, 12, 31), date(2024, 1, 1),
                                          date(2024, 1, 2), date(2024, 1, 3)]
    assert [r.is_weekend for r in rows] == [True, True, False, False, False]


def test_dim_community(posts):
    rows = gold.order_dim_community(gold.dim_community(posts)).collect()
    news, science = rows
    assert news.community == "news" and news.posts_total == 4
    assert news.avg_score_all_time == pytest.approx(26 / 3)
    assert news.avg_comments_all_time == 2.5
    assert (news.first_seen_date, news.last_seen_date) == (date(2023, 12, 30), date(2024, 1, 3))
    assert science.avg_score_all_time is None and science.avg_comments_all_time == 7.0


def test_fact(posts):
    rows = gold.order_fact(gold.fct_daily_activity(posts)).collect()
    got = [(r.date_day, r.community, r.posts_count, r.total_score, r.posts_dod_change,
            r.posts_7d_avg, r.posts_vs_7d_avg) for r in rows]
    assert got == [
        (date(2024, 1, 3), "news", 1, 4, -1, pytest.approx(4 / 3), pytest.approx(1 - 4 / 3)),
        (date(2024, 1, 1), "science", 1, None, None, 1.0, 0.0),
        (date(2023, 12, 31), "news", 2, -3, 1, 1.5, 0.5),
        (date(2023, 12, 30), "news", 1, 25, None, 1.0, 0.0),
    ]


def test_freshness_bounds(spark):
    b = bronze(spark, GOLDEN)
    for at, cnt, ok in [("2024-01-03 07:00:00", 5, True), ("2024-01-04 08:00:03", 1, True),
                        ("2024-01-04 08:00:04", 0, False)]:
        r = checks.freshness_check(b, datetime.fromisoformat(at)).first()
        assert (r.cnt, r.passed) == (cnt, ok)
    with pytest.raises(checks.CheckFailed):
        checks.raise_if_stale(checks.freshness_check(b, datetime(2024, 1, 4, 8, 0, 4)))
