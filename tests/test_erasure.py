"""Erasing deleted posts: the right fields go, everything else keeps its value."""

import json
import os
from decimal import Decimal

from feedmart.jobs import erasure as job
from feedmart.plans import erasure, gold, silver, staging
from feedmart.plans.parts import PartedTables
from feedmart.schemas import ENVELOPE
from feedmart.sources.tables import read_bronze
from fixtures import bronze, envelope

# All posts are made up for the test. `d` is deleted in its latest observation, `k` was only for a while.
POST = {"id": "d", "title": "Té 😀", "selftext": "text", "author": "ann", "permalink": "/p", "url": "/u", "score": 3,
        "created_utc": 1704024000, "extra": {"n": [1, None, {"x": None}], "big": 12345678901234567890123}, "none": None}
KEPT = POST | {"id": "k", "author": "[deleted]"}
ROWS = [
    envelope("r1", "2024-01-02T06:00:00+00:00", "news", [POST, KEPT]),
    envelope("r1", "2024-01-02T06:00:00+00:00", "news", [POST, KEPT]),
    envelope("r2", "2024-01-03T06:00:00+00:00", "news", [{"id": "d", "author": "[deleted]", "title": "left", "created_utc": 1704024000}]),
    envelope("r3", "2024-01-04T06:00:00+00:00", "news", [KEPT | {"author": "bob"}, {"author": "[deleted]", "title": "no id"}]),
    envelope("r4", "2024-01-05T06:00:00+00:00", "news", raw={"message": "no listing"}),
]


def erased(rows, deleted):
    """What is expected, worked out row by row; numbers may be spelled in any way."""
    out = []
    for row in rows:
        reply = json.loads(row[5], parse_int=Decimal, parse_float=Decimal)
        data = reply.get("data") if isinstance(reply, dict) else None
        children = data.get("children") if isinstance(data, dict) else None
        for child in children if isinstance(children, list) else []:
            post = child.get("data") if isinstance(child, dict) else None
            if isinstance(post, dict) and post.get("id") is not None and str(post["id"]) in deleted:
                post |= {k: None for k in ("title", "selftext", "permalink", "url") if k in post}
                post |= {"author": "[deleted]"} if "author" in post else {}
        out.append((*row[:5], json.dumps(reply, sort_keys=True, default=lambda n: str(n.normalize()))))
    return sorted(out, key=str)


def values(df):
    return erased([tuple(r) for r in df.collect()], set())


def test_fields_of_deleted_posts_go_and_a_second_run_changes_nothing(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    source = bronze(spark, ROWS)
    tables.switch(tables.write(erasure.BRONZE, source, erasure.ingest_day()))
    assert erasure.erase_deleted_posts(tables) == ["2024-01-02", "2024-01-03"]
    stored = tables.read(erasure.BRONZE, ENVELOPE)
    assert values(stored) == erased([tuple(r) for r in source.collect()], {"d"})
    state = tables.current()
    assert erasure.erase_deleted_posts(tables) == [] and tables.current() == state
    # No file of the table still holds the erased text of the first day.
    assert len([d for d, _, files in os.walk(tmp_path / "parts") if "part=2024-01-02" in d and files]) == 1


def test_job_equals_row_by_row_version_and_keeps_the_fact(spark, sf001):
    before, after = read_bronze(spark, sf001), job.erase_deleted_posts(spark, sf001)
    deleted = {r.post_id for r in erasure.deleted_posts(silver.posts_clean(staging.observations(before))).collect()}
    assert deleted
    assert values(after) == erased([tuple(r) for r in before.collect()], deleted)
    facts = [sorted(map(str, gold.fct_daily_activity(silver.posts_clean(staging.observations(b))).collect())) for b in (before, after)]
    assert facts[0] == facts[1]
