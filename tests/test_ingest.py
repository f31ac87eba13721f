"""The retry policy and batch atomicity, over replies made up for the tests."""

import glob
import os

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedmart.plans import ingest
from feedmart.sources import listing_api
from feedmart.sources.listing_api import Reply, ReplayTransport, fetch_with_retries

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
LISTING = '{"kind":"Listing","data":{"children":[]}}'


def _run(statuses):
    replies = {i + 1: Reply(s, LISTING if s == 200 else '{"error":1}', T0)
               for i, s in enumerate(statuses)}
    slept = []
    out = fetch_with_retries(ReplayTransport(replies), "c", {"limit": 5}, slept.append)
    return out, slept


@pytest.mark.parametrize("statuses,ok,used,final,sleeps", [
    ([200], True, 1, 200, []),
    ([429, 403, 200], True, 3, 200, [1, 2]),
    ([429, 429, 429], False, 3, 429, [1, 2]),
    ([429, 429, 429, 200], False, 3, 429, [1, 2]),
    ([404], False, 1, 404, []),
    ([500, 200], False, 1, 500, []),
    ([429], False, 1, 429, [1]),
])
def test_retry_policy(statuses, ok, used, final, sleeps):
    out, slept = _run(statuses)
    assert (out.succeeded, out.attempts_used, out.final_status, slept) == (ok, used, final, sleeps)
    assert out.backoff_seconds == sum(sleeps)
    assert (out.body is not None) == ok


REPLIES_SCHEMA = ("request_id bigint, batch_id bigint, community string, attempt int, "
                  "status int, body string, responded_at timestamp")


def _replies(spark):
    rows = [
        (1, 10, "Alpha", 1, 200, LISTING, T0),
        (2, 10, "beta", 1, 429, '{"error":429}', T0),
        (2, 10, "beta", 2, 200, LISTING, T0),
        (2, 10, "beta", 2, 200, LISTING, T0),          # logged twice
        (3, 11, "alpha", 1, 429, '{"error":429}', T0),
        (3, 11, "alpha", 2, 429, '{"error":429}', T0),
        (3, 11, "alpha", 3, 429, '{"error":429}', T0),
        (3, 11, "alpha", 4, 200, LISTING, T0),          # never served
        (4, 11, "gamma", 1, 200, LISTING, T0),
    ]
    return spark.createDataFrame(rows, REPLIES_SCHEMA)


def test_replay_and_batches(spark):
    resolved = listing_api.replay(_replies(spark), 2)
    got = {r.request_id: r for r in resolved.collect()}
    assert got[2].attempts_used == 2 and got[2].backoff_seconds == 1 and got[2].succeeded
    assert not got[3].succeeded and got[3].attempts_used == 3 and got[3].backoff_seconds == 3
    out = {r.batch_id: r for r in ingest.batch_outcome(resolved).collect()}
    assert (out[10].requests, out[10].failed, out[10].envelopes, out[10].appended) == (2, 0, 2, True)
    assert (out[11].requests, out[11].failed, out[11].envelopes, out[11].appended) == (2, 1, 0, False)


def test_daily_ingest_lands_once(spark, tmp_path):
    paths = ingest.IngestPaths(str(tmp_path / "fetched"), str(tmp_path / "landing"),
                               str(tmp_path / "bronze"))
    landed, audit = ingest.daily_ingest(spark, _replies(spark), paths, partitions=2)
    rows = landed.collect()
    assert sorted(r.request_id for r in rows) == [1, 2]
    assert {r.community for r in rows} == {"Alpha", "beta"}
    assert all(r.params == '{"limit":5,"raw_json":1}' for r in rows)
    # The returned rows are read from the landed files: reading again gives the same ids.
    assert sorted(r.run_id for r in landed.collect()) == sorted(r.run_id for r in rows)
    bronze = spark.read.parquet(paths.bronze)
    assert sorted(r.run_id for r in bronze.collect()) == sorted(r.run_id for r in rows)
    a = {r.batch_id: (r.rows_built, r.lines_written, r.rows_loaded) for r in audit.collect()}
    assert a == {10: (2, 2, 2), 11: (0, 0, 0)}
    assert len(glob.glob(os.path.join(paths.landing, "batch_id=10", "*.json"))) == 1


def test_ingest_with_failed_batches_only(spark, tmp_path):
    paths = ingest.IngestPaths(str(tmp_path / "fetched"), str(tmp_path / "landing"), str(tmp_path / "bronze"))
    landed, audit = ingest.daily_ingest(spark, _replies(spark).where("batch_id = 11"), paths, partitions=2)
    assert landed.count() == 0
    assert [tuple(r) for r in audit.collect()] == [(11, 0, 0, 0)]


def test_invalid_body_fails(spark):
    rows = [(1, 10, "c", 1, 200, "<html>oops</html>", T0)]
    resolved = listing_api.replay(spark.createDataFrame(rows, REPLIES_SCHEMA), 1)
    with pytest.raises(Exception):
        ingest.wrap_envelopes(resolved).select(F.col("raw_response")).collect()
