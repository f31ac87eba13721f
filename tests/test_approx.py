"""Approximate reports within their error bounds, against exact answers."""

from pyspark.sql import functions as F

from feedmart.plans import reports, silver, staging
from feedmart.sources.tables import read_bronze


def _posts(spark, d):
    return silver.posts_clean(staging.observations(read_bronze(spark, d)))


def test_distinct_authors_error(spark, sf001):
    posts = _posts(spark, sf001)
    est = reports.approx_distinct_authors(posts)
    exact = (posts.where("created_ts is not null and community is not null and author is not null")
             .groupBy(F.to_date("created_ts").alias("date_day"), "community")
             .agg(F.count_distinct("author").alias("n")))
    rows = est.join(exact, ["date_day", "community"], "full_outer").collect()
    assert all(r.n is not None and r.authors_est is not None for r in rows)
    assert all(abs(r.authors_est - r.n) <= 0.15 * r.n + 1 for r in rows)
    close = sum(abs(r.authors_est - r.n) <= 0.05 * r.n + 1 for r in rows)
    assert close >= 0.95 * len(rows)


def test_score_quantile_ranks(spark, sf001):
    posts = _posts(spark, sf001)
    got = {r.community: r for r in reports.approx_score_quantiles(posts).collect()}
    scores = {}
    for r in posts.where("score is not null").select("community", "score").collect():
        scores.setdefault(r.community, []).append(r.score)
    for c, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_top_authors_exact(spark, sf001):
    posts = _posts(spark, sf001)
    top = reports.approx_top_authors(posts).collect()
    counts = {}
    for r in posts.where("author is not null and author != '[deleted]'").collect():
        counts[(r.community, r.author)] = counts.get((r.community, r.author), 0) + 1
    assert all(counts[(r.community, r.author)] == r.posts_est for r in top)
    per = {}
    for r in top:
        per.setdefault(r.community, []).append(r.posts_est)
    assert all(len(v) <= 10 for v in per.values())


def test_forecast_shape(spark, sf001):
    f = reports.posts_count_forecast(_posts(spark, sf001)).collect()
    per = {}
    for r in f:
        per.setdefault(r.community, []).append(r.horizon)
        assert r.posts_forecast >= 0 and r.lower <= r.posts_forecast <= r.upper
    assert per and all(sorted(v) == list(range(1, 8)) for v in per.values())
