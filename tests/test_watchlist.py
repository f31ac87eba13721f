"""Runs of the watchlist that go on after a stop. Replies and communities are made up for the tests."""

import time
from datetime import datetime, timedelta, timezone

import pytest

import compare
from feedmart.jobs import ingest as jobs
from feedmart.sources import listing_api
from feedmart.sources.tables import read_fetch_replies, read_watchlist
from feedmart.streaming import watchlist

LISTING = '{"data":{"children":[]}}'
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def reply(request, batch, community, attempt, status):
    return (request, batch, community, attempt, status, LISTING if status == 200 else None, T0 + timedelta(hours=batch))


REPLIES = [
    reply(1, 1, "News", 1, 429), reply(1, 1, "News", 2, 200), reply(2, 1, "arts", 1, 200), reply(3, 1, "gone", 1, 500),
    reply(4, 2, "news", 1, 200), reply(5, 2, "Arts", 1, 404), reply(6, 3, "news", 1, 200), reply(6, 3, "news", 1, 200),
]
WATCHED = [("news", 5, True), ("NEWS", 25, True), ("Arts", 10, True), ("gone", 5, False), ("quiet", 5, True)]


@pytest.fixture
def tables(spark):
    replies = spark.createDataFrame(REPLIES, "request_id long, batch_id long, community string, attempt int, status int, body string, responded_at timestamp")
    return replies, spark.createDataFrame(WATCHED, "community string, listing_limit int, active boolean")


def bronze(spark, folder):
    return sorted((r.community, r.ingested_at.astimezone(timezone.utc), r.params) for r in watchlist.read_bronze(spark, folder).collect())


def test_stopped_runs_repeat_no_request(spark, tables, tmp_path, monkeypatch):
    replies, watched = tables
    folder, calls = f"{tmp_path}/state", tmp_path / "calls"
    calls.mkdir()

    def counted(row, real=listing_api.recorded_transport):
        # Each call leaves a file, as it is made in another process. The fifth request stops the job once.
        name = calls / f"{row['request_id']}-{len(list(calls.glob(str(row['request_id']) + '-*')))}"
        if row["request_id"] == 5 and not (calls / "stopped").exists():
            while len(list(calls.glob("*-*"))) < 4:
                time.sleep(0.1)
            time.sleep(3)
            (calls / "stopped").touch()
            raise RuntimeError("stopped")
        name.touch()
        return real(row)

    monkeypatch.setattr(listing_api, "recorded_transport", counted)
    run = lambda found: sorted(map(tuple, watchlist.ingest_watchlist(spark, watched, folder, found).collect()))
    with pytest.raises(Exception):
        run(replies)
    assert bronze(spark, folder) == []
    want = [(1, 1, "news", 25, 2, True, True), (2, 1, "arts", 10, 1, True, True), (4, 2, "news", 25, 1, True, False),
            (5, 2, "arts", 10, 1, False, False), (6, 3, "news", 25, 1, True, True)]
    assert run(replies) == want
    assert len(list(calls.glob("5-*"))) == 1
    appended = [("News", T0 + timedelta(hours=1), '{"limit":25,"raw_json":1}'), ("arts", T0 + timedelta(hours=1), '{"limit":10,"raw_json":1}'),
                ("news", T0 + timedelta(hours=3), '{"limit":25,"raw_json":1}')]
    assert bronze(spark, folder) == appended
    made = len(list(calls.glob("*-*")))
    ids = {r.run_id for r in watchlist.read_bronze(spark, folder).collect()}
    assert run(replies) == want and len(list(calls.glob("*-*"))) == made
    assert {r.run_id for r in watchlist.read_bronze(spark, folder).collect()} == ids

    later = replies.union(spark.createDataFrame([reply(7, 4, "arts", 1, 200)], replies.schema))
    assert run(later) == want + [(7, 4, "arts", 10, 1, True, True)]
    assert len(list(calls.glob("*-*"))) == made + 1 and len(bronze(spark, folder)) == 4


@pytest.mark.parametrize("group_size, jobs", [(4096, 1), (30, 3)])
def test_recorded_requests_are_answered_in_few_jobs(spark, tables, tmp_path, monkeypatch, group_size, jobs):
    replies = spark.createDataFrame([reply(i, i // 10, "news", 1, 200) for i in range(70)], tables[0].schema)
    calls = []

    def counted(*args, real=listing_api.resolve):
        calls.append(args)
        return real(*args)

    monkeypatch.setattr(listing_api, "resolve", counted)
    monkeypatch.setattr(watchlist, "GROUP_SIZE", group_size)
    made = watchlist.ingest_watchlist(spark, tables[1], f"{tmp_path}/state", replies).collect()
    assert sorted(r.request_id for r in made) == list(range(70)) and all(r.appended for r in made)
    assert len(calls) == jobs and watchlist.read_bronze(spark, f"{tmp_path}/state").count() == 70


def test_live_runs_are_made_once_a_period(spark, tables, tmp_path, monkeypatch):
    class Api:
        """Stands for the listing API."""

        def __init__(self, *_):
            pass

        def get(self, community, params, attempt):
            return listing_api.Reply(200, '{"data":{"limit":%d}}' % params["limit"], T0)

    monkeypatch.setattr(listing_api, "HttpTransport", Api)
    folder = f"{tmp_path}/state"
    for _ in range(2):
        made = watchlist.ingest_watchlist(spark, tables[1], folder, every=10**9).collect()
        assert sorted((r.community, r.listing_limit, r.appended) for r in made) == [("arts", 10, True), ("news", 25, True), ("quiet", 5, True)]
    assert sorted(r.raw_response for r in watchlist.read_bronze(spark, folder).collect()) == [
        '{"data":{"limit":%d}}' % n for n in (10, 25, 5)]


def test_recorded_runs_equal_sql(spark, sf001):
    con = compare.duck(sf001)
    compare.assert_same(jobs.watchlist_runs(spark, sf001), con, watchlist.WATCHLIST_INGEST_SQL)
    assert read_fetch_replies(spark, sf001).count() and read_watchlist(spark, sf001).count()
