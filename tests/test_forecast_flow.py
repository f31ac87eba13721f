"""The forecast against a brute-force restatement, and the daily flow's stop on failure."""

from datetime import date, datetime, timedelta, timezone

import pytest

from feedmart.jobs import flow
from feedmart.plans import reports
from fixtures import bronze, envelope


def _posts_for(spark, counts):
    """Made-up posts: counts[i] posts on day i of community 'c'."""
    rows, n = [], 0
    start = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    for i, k in enumerate(counts):
        kids = []
        for _ in range(k):
            n += 1
            kids.append({"id": f"p{n}", "created_utc": int((start + timedelta(days=i)).timestamp())})
        if kids:
            rows.append(envelope(f"r{i}", (start + timedelta(days=i, hours=1)).isoformat(), "c", kids))
    from feedmart.plans import silver, staging
    return silver.posts_clean(staging.observations(bronze(spark, rows)))


def test_forecast_is_mean_of_last_two_weeks(spark):
    counts = [(i * 7) % 5 + (3 if i % 7 == 0 else 0) for i in range(40)]
    counts[-1] = max(counts[-1], 1)
    got = {r.horizon: r for r in reports.posts_count_forecast(_posts_for(spark, counts)).collect()}
    last = date(2024, 1, 1) + timedelta(days=len(counts) - 1)
    window = counts[-14:]
    mean = sum(window) / 14
    std = (sum((c - mean) ** 2 for c in window) / 14) ** 0.5
    assert sorted(got) == list(range(1, 8))
    for h in range(1, 8):
        assert got[h].forecast_date == last + timedelta(days=h)
        assert got[h].posts_forecast == pytest.approx(mean)
        assert got[h].upper == pytest.approx(mean + std)
        assert got[h].lower == pytest.approx(max(mean - std, 0.0))


def test_daily_refresh_stops_when_stale(spark, sf001):
    steps = flow.daily_refresh(spark, sf001, as_of=datetime(2030, 1, 1)).collect()
    assert [(s.step, s.status) for s in steps] == [
        ("ingest", "ok"), ("freshness", "failed"), ("publish", "skipped")]


def test_daily_refresh_publishes_or_holds(spark, sf001):
    steps = {s.step: s for s in flow.daily_refresh(spark, sf001).collect()}
    assert steps["freshness"].status == "ok"
    assert {k for k in steps if k.startswith("publish ")} == {
        "publish posts_clean", "publish dim_date", "publish dim_community",
        "publish fct_daily_activity"}


def test_backtest_scores_the_hidden_week(spark):
    counts = [1 + (i % 3) for i in range(40)]
    bt = reports.forecast_backtest(_posts_for(spark, counts)).collect()
    assert len(bt) == 1 and bt[0].days_scored == 7
    hist, hidden = counts[:-7], counts[-7:]
    mean = sum(hist[-14:]) / 14
    mae = sum(abs(mean - c) for c in hidden) / 7
    naive = sum(abs(hist[-1] - c) for c in hidden) / 7
    assert bt[0].mae_forecast == pytest.approx(mae)
    assert bt[0].mae_naive == pytest.approx(naive)
    assert bt[0].skill == pytest.approx(1 - mae / naive)
