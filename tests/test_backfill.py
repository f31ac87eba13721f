"""A backfill keeps every good line. The envelopes are made up; one post has a broken score on purpose."""

import json

from feedmart.jobs import loading
from feedmart.plans import loading as plans
from fixtures import GOLDEN, bronze


def test_one_bad_post_leaves_the_others_of_its_line(spark, tmp_path, monkeypatch):
    posts = [{"data": {"id": i, "score": s, "created_utc": 1577880000}} for i, s in (("old1", 3), ("old2", "abc"), ("old3", 4))]
    text = json.dumps({"run_id": "b1", "ingested_at": "2024-03-01T10:00:00Z", "source": "listing_api", "community": "Old",
                       "raw_response": {"data": {"children": posts}}})
    bronze(spark, GOLDEN).write.parquet(str(tmp_path / "listing_envelopes.parquet"))
    spark.createDataFrame([("a", 1, text), ("a", 2, text[:50])], "file_name string, line_no bigint, line string") \
        .write.parquet(str(tmp_path / "landing_lines.parquet"))
    paths = {k: str(tmp_path / k) for k in ("appends", "quarantine", "post_quarantine", "staging")}
    monkeypatch.setattr(loading, "_load_paths", lambda spark: paths)
    fact = loading.historical_backfill(spark, str(tmp_path))
    assert [(r.posts_count, r.total_score) for r in fact.where("community = 'old'").collect()] == [(2, 7)]
    assert [len(json.loads(r.raw_response)["data"]["children"]) for r in plans.read_appends(spark, paths["appends"]).collect()] == [3]
    left_out = spark.read.parquet(paths["post_quarantine"]).collect()
    assert [(r.run_id, r.post_id, r.field, r.raw_value) for r in left_out] == [("b1", "old2", "score", "abc")]
