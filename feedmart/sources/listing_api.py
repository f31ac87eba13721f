"""The listing API as a Spark source, with a pluggable transport.

A fetch asks one community's newest posts. Refusals (HTTP 403 and 429)
are retried after waiting 1, 2, 4 ... seconds, up to three attempts with no
wait after the last; 200 succeeds whatever the body; any other status
fails at once. The policy lives in `fetch_with_retries`; what answers a
request is a `Transport`:

* `HttpTransport` calls the live endpoint (used only in production).
* `ReplayTransport` serves recorded replies, so tests and backfills run
  the same policy with no socket opened.

`resolve` runs the policy on executors over a DataFrame of requests. The
number of partitions caps how many requests are in flight at once, which
is how a rate limit is respected.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFUSED = (403, 429)
MAX_ATTEMPTS = 3

# The parameters of a request as envelopes keep them.
PARAMS_TEXT = '{"limit":%d,"raw_json":1}'

RESULT_SCHEMA = (
    "request_id bigint, batch_id bigint, community string, attempts_used int, "
    "final_status int, succeeded boolean, backoff_seconds bigint, body string, "
    "responded_at timestamp")
RESULT_COLUMNS = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]


@dataclass
class Reply:
    status: int
    body: str | None
    responded_at: datetime | None


class Transport(Protocol):
    def get(self, community: str, params: dict, attempt: int) -> Reply | None:
        """The reply to one attempt, or None when no reply comes."""


@dataclass
class Outcome:
    attempts_used: int
    final_status: int | None
    succeeded: bool
    backoff_seconds: int
    body: str | None
    responded_at: datetime | None


def fetch_with_retries(transport: Transport, community: str, params: dict,
                       sleep: Callable[[float], None] = time.sleep,
                       max_attempts: int = MAX_ATTEMPTS) -> Outcome:
    """Run the retry policy for one request against `transport`."""
    waited = 0
    used = 0
    last: Reply | None = None
    for attempt in range(1, max_attempts + 1):
        reply = transport.get(community, params, attempt)
        if reply is None:
            break
        used, last = attempt, reply
        if reply.status == 200:
            return Outcome(used, 200, True, waited, reply.body, reply.responded_at)
        if reply.status not in REFUSED or attempt == max_attempts:
            break
        pause = 2 ** (attempt - 1)
        sleep(pause)
        waited += pause
    return Outcome(used, last.status if last else None, False, waited, None, None)


class ReplayTransport:
    """Serves recorded replies of one request, keyed by attempt number."""

    def __init__(self, replies: dict[int, Reply]):
        self._replies = replies

    def get(self, community: str, params: dict, attempt: int) -> Reply | None:
        return self._replies.get(attempt)


class HttpTransport:
    """Calls the live listing endpoint `<base>/r/<community>/new.json`."""

    def __init__(self, base_url: str, user_agent: str, timeout: float = 20.0):
        self.base_url, self.user_agent, self.timeout = base_url.rstrip("/"), user_agent, timeout

    def get(self, community: str, params: dict, attempt: int) -> Reply | None:
        url = (f"{self.base_url}/r/{urllib.parse.quote(community)}/new.json?"
               + urllib.parse.urlencode(params))
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                status, body = resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            status, body = e.code, e.read().decode("utf-8", "replace")
        return Reply(status, body, datetime.now(timezone.utc))


def _no_sleep(_: float) -> None:
    """Replayed replies are already recorded; waiting changes nothing."""


def resolve(requests: DataFrame, make_transport: Callable[[dict], Transport], params: dict,
            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Resolve every request row on executors; one outcome row per request.

    `requests` has request_id, batch_id, community and whatever
    `make_transport` needs from the row. A `listing_limit` in the row is
    asked for instead of the one in `params`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                asked = params | ({"limit": int(row["listing_limit"])} if "listing_limit" in row else {})
                o = fetch_with_retries(make_transport(row), row["community"], asked, sleep)
                out.append({"request_id": row["request_id"], "batch_id": row["batch_id"],
                            "community": row["community"], "attempts_used": o.attempts_used,
                            "final_status": o.final_status, "succeeded": o.succeeded,
                            "backoff_seconds": o.backoff_seconds, "body": o.body,
                            "responded_at": o.responded_at})
            yield pd.DataFrame(out, columns=RESULT_COLUMNS)

    return requests.mapInPandas(run, RESULT_SCHEMA)


def recorded_attempts(replies: DataFrame) -> DataFrame:
    """One row for each recorded request, with the status of its attempts.

    Exact repeats collapse, and attempts past the third are never served.
    """
    served = F.when(F.col("attempt") <= MAX_ATTEMPTS, F.struct("attempt", "status"))
    return replies.dropDuplicates(["request_id", "attempt"]).groupBy("request_id").agg(
        F.first("batch_id").alias("batch_id"), F.first("community").alias("community"),
        F.collect_list(served).alias("replies"))


def recorded_transport(row: dict) -> Transport:
    """Answers a row of `recorded_attempts`; `with_bodies` adds what was served."""
    return ReplayTransport({int(x["attempt"]): Reply(int(x["status"]), None, None) for x in row["replies"]})


def with_bodies(outcomes: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcomes of recorded requests with the body and time of the reply that succeeded.

    Bodies so go from storage to where they are used without passing Python.
    """
    won = replies.where("status = 200").dropDuplicates(["request_id", "attempt"]).select(
        F.col("request_id").alias("_request"), F.col("attempt").alias("_attempt"), "body", "responded_at")
    same = (F.col("request_id") == F.col("_request")) & (F.col("attempts_used") == F.col("_attempt")) & F.col("succeeded")
    return outcomes.drop("body", "responded_at").join(won, same, "left").drop("_request", "_attempt")


def replay(replies: DataFrame, partitions: int, params: dict | None = None) -> DataFrame:
    """Resolve recorded replies (`fetch_replies` rows) through `ReplayTransport`.

    Each request's statuses travel together as one row (at most three), so
    no request is split across tasks.
    """
    requests = recorded_attempts(replies).repartition(partitions)
    return with_bodies(resolve(requests, recorded_transport, params or {}, _no_sleep), replies).select(*RESULT_COLUMNS)


def listing_params(limit: int) -> dict:
    return {"limit": limit, "raw_json": 1}
