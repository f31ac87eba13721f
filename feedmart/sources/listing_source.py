"""`spark.read.format("listing_api")`: fetch communities' newest posts on executors.

A PySpark Python Data Source. The community list is split into
`partitions` input partitions; each executor task fetches its communities
one after another through the retry policy of `listing_api`, so the
partition count is the number of requests in flight at once (keep
speculative execution off for this read: a speculative copy would fetch
again).

Options:
  communities   JSON list of community names (the configured watchlist)
  limit         posts asked per request (default 5)
  partitions    concurrent requests (default 4)
  transport     "http" (default) or "replay"
  base_url, user_agent, timeout        for "http"
  replay_path, batch_id                for "replay": a Parquet file of
                recorded replies (community, attempt, status, body,
                responded_at), read on the executor for its communities
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedmart.config import SITE_ORIGIN
from feedmart.sources import listing_api

SCHEMA = ("community string, attempts_used int, final_status int, succeeded boolean, "
          "backoff_seconds bigint, body string, responded_at timestamp")


class CommunityPartition(InputPartition):
    def __init__(self, communities: list[str]):
        super().__init__(communities)
        self.communities = communities


def _replay_transport(options: dict, communities: list[str]) -> listing_api.Transport:
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(options["replay_path"],
                          columns=["batch_id", "community", "attempt", "status", "body",
                                   "responded_at"])
    mask = pc.is_in(table["community"], value_set=pa.array(communities))
    if "batch_id" in options:
        mask = pc.and_(mask, pc.equal(table["batch_id"], int(options["batch_id"])))
    rows = table.filter(mask).to_pylist()
    by_community: dict[str, dict[int, listing_api.Reply]] = {}
    for r in rows:
        by_community.setdefault(r["community"], {})[int(r["attempt"])] = listing_api.Reply(
            int(r["status"]), r["body"], r["responded_at"])

    class _PerCommunity:
        def get(self, community, params, attempt):
            return by_community.get(community, {}).get(attempt)

    return _PerCommunity()


def _recorded(_: float) -> None:
    """Recorded replies need no real wait; the policy still counts it."""


class ListingReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.communities = json.loads(options.get("communities", "[]"))
        self.limit = int(options.get("limit", 5))
        self.n = max(1, int(options.get("partitions", 4)))

    def partitions(self) -> list[InputPartition]:
        groups = [self.communities[i::self.n] for i in range(self.n)]
        return [CommunityPartition(g) for g in groups if g]

    def read(self, partition: CommunityPartition) -> Iterator[tuple]:
        import time

        params = listing_api.listing_params(self.limit)
        if self.options.get("transport", "http") == "replay":
            transport = _replay_transport(self.options, partition.communities)
            sleep = _recorded
        else:
            transport = listing_api.HttpTransport(
                self.options.get("base_url", SITE_ORIGIN),
                self.options.get("user_agent", "feedmart/0.1"),
                float(self.options.get("timeout", 20)))
            sleep = time.sleep
        for community in partition.communities:
            o = listing_api.fetch_with_retries(transport, community, params, sleep)
            yield (community, o.attempts_used, o.final_status, o.succeeded,
                   o.backoff_seconds, o.body, o.responded_at)


class ListingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "listing_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ListingReader(dict(self.options))


def fetch_communities(spark: SparkSession, communities: list[str], limit: int = 5,
                      partitions: int = 4, **options: str) -> DataFrame:
    """One outcome row per community, fetched on executors through the data source."""
    spark.dataSource.register(ListingSource)
    reader = (spark.read.format("listing_api")
              .option("communities", json.dumps(communities))
              .option("limit", str(limit)).option("partitions", str(partitions)))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
