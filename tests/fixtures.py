"""Small hand-made bronze inputs. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from feedmart.schemas import ENVELOPE

PARAMS = json.dumps({"limit": 5, "raw_json": 1})


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).astimezone(timezone.utc)


def envelope(run_id, ingested_at, community, children=None, raw=None):
    if raw is None:
        raw = {"data": {"children": [{"data": c} for c in (children or [])]}}
    text = raw if isinstance(raw, str) else json.dumps(raw, ensure_ascii=False)
    return (run_id, ts(ingested_at), "listing_api", community, PARAMS, text)


GOLDEN = [
    envelope("r1", "2024-01-02T06:00:00.123456+00:00", "News", [
        {"id": "a1", "title": "Old title", "selftext": "", "score": 10, "num_comments": 2,
         "author": "u1", "permalink": "/r/news/comments/a1/", "url": "https://example.org/a1",
         "is_self": False, "created_utc": 1703980799.0},
        {"id": "a2", "title": "   ", "selftext": "body", "score": None, "num_comments": 0,
         "author": "u2", "permalink": "/r/news/comments/a2/", "is_self": True,
         "created_utc": 1703980800.0},
    ]),
    envelope("r2", "2024-01-03T06:00:00+00:00", "news", [
        {"id": "a1", "title": "  Café\t\n", "selftext": "", "score": 25, "num_comments": 5,
         "author": "u1", "permalink": "/r/news/comments/a1/", "url": "https://example.org/a1",
         "is_self": False, "created_utc": 1703980799.0},
        {"id": "a3", "title": "Third", "score": -3, "num_comments": "1", "author": "[deleted]",
         "url": "/r/news/comments/a3/", "is_self": "TRUE", "created_utc": 1704024000},
        {"id": "a4", "title": {"x": 1}, "score": 4, "num_comments": 4, "author": "u1",
         "created_utc": 1704243600},
    ]),
    envelope("r3", "2024-01-03T06:00:01+00:00", "science", raw=(
        '{"data":{"children":[{"data":{"id":"b1","title":"Solo","num_comments":7,'
        '"author":"u3","created_utc":1.7041032E9}}]}}')),
    envelope("r4", "2024-01-03T06:00:02+00:00", "gaming", raw={"data": {"children": []}}),
    envelope("r5", "2024-01-03T06:00:03+00:00", "sports", raw={"message": "no listing"}),
]


def bronze(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
