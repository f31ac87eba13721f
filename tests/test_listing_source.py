"""The listing data source, replaying one recorded fetch run, against the replay job."""

import os

from pyspark.sql import functions as F

import compare
from feedmart.sources import listing_api, listing_source
from feedmart.sources.tables import read_fetch_replies, table_path


def test_data_source_replays_a_batch(spark, sf001):
    replies = read_fetch_replies(spark, sf001)
    expected = listing_api.replay(replies, 2)
    for batch_id in [r.batch_id for r in replies.select("batch_id").distinct().collect()]:
        communities = [r.community for r in replies.where(F.col("batch_id") == batch_id)
                       .select("community").distinct().collect()]
        got = listing_source.fetch_communities(
            spark, communities, partitions=3, transport="replay",
            replay_path=table_path(sf001, "fetch_replies"), batch_id=batch_id)
        assert got.rdd.getNumPartitions() == min(3, len(communities))
        want = expected.where(F.col("batch_id") == batch_id).select(
            "community", "attempts_used", "final_status", "succeeded", "backoff_seconds",
            "body", "responded_at")
        assert compare.spark_rows(got) == compare.spark_rows(want)
    assert os.path.exists(table_path(sf001, "fetch_replies"))
