"""Validation of landed lines. All lines are made up; the broken ones are deliberately corrupted."""

import json

from feedmart.plans import loading
from feedmart.sources import landing

GOOD = {"run_id": "r1", "ingested_at": "2024-03-01T10:00:00+00:00", "source": "listing_api",
        "community": "Alpha", "params": {"limit": 5, "raw_json": 1},
        "raw_response": {"data": {"children": [{"data": {"id": "p1", "score": "7"}}]}}}


def line(**over):
    d = dict(GOOD, **over)
    return json.dumps({k: v for k, v in d.items() if v is not ...}, ensure_ascii=False)


LINES = [
    ("a.ndjson", 1, line()),
    ("a.ndjson", 2, line(run_id="r2") + "   "),
    ("a.ndjson", 2, line(run_id="r2") + "   "),                 # delivered twice
    ("a.ndjson", 3, ""),
    ("b.ndjson", 1, "﻿" + line(run_id="r3")),              # byte-order mark
    ("b.ndjson", 2, line(run_id="r4")),
    ("c.ndjson", 1, line(run_id="r5")[:40]),                    # truncated
    ("d.ndjson", 1, line(run_id="r6") + " trailing"),           # text after the object
    ("e.ndjson", 1, line(run_id="r7", ingested_at="yesterday")),
    ("f.ndjson", 1, line(run_id="r8", ingested_at=None)),
    ("f.ndjson", 2, line(run_id=..., extra=1)),
    ("g.ndjson", 1, "  \t "),
    ("h.ndjson", 1, line(run_id="r9", ingested_at="2024-03-01T10:00:00.5Z")),
    ("h.ndjson", 2, "[1, 2]"),
    ("i.ndjson", 1, '{"a":' * 100_000),                         # nested without end
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_file_verdicts(spark):
    v = landing.file_load(_lines(spark))
    rep = {r.file_name: (r.lines, r.bad_lines, r.loaded, r.loaded_rows)
           for r in landing.file_report(_lines(spark), v).collect()}
    assert rep == {"a.ndjson": (2, 0, True, 2), "b.ndjson": (2, 1, False, 0),
                   "c.ndjson": (1, 1, False, 0), "d.ndjson": (1, 1, False, 0),
                   "e.ndjson": (1, 1, False, 0), "f.ndjson": (2, 0, True, 2),
                   "g.ndjson": (0, 0, True, 0), "h.ndjson": (2, 1, False, 0),
                   "i.ndjson": (1, 1, False, 0)}
    rows = {r.run_id: r for r in landing.file_rows(v).collect()}
    assert set(rows) == {"r1", "r2", "r8", None}
    assert rows["r1"].ingested_at is not None and rows["r8"].ingested_at is None
    assert json.loads(rows["r1"].raw_response) == GOOD["raw_response"]


def test_quarantine_reasons(spark):
    q = {(r.file_name, r.line_no): (r.status, r.reason)
         for r in landing.quarantine(_lines(spark)).collect()}
    assert q[("a.ndjson", 1)] == ("loaded", None)
    assert q[("b.ndjson", 1)] == ("quarantined", "not_json")
    assert q[("c.ndjson", 1)] == ("quarantined", "not_json")
    assert q[("d.ndjson", 1)] == ("quarantined", "not_json")
    assert q[("e.ndjson", 1)] == ("quarantined", "bad_ingested_at")
    assert q[("f.ndjson", 1)] == ("quarantined", "bad_ingested_at")
    assert q[("f.ndjson", 2)] == ("quarantined", "missing_run_id")
    assert q[("h.ndjson", 1)] == ("loaded", None)
    assert q[("h.ndjson", 2)] == ("quarantined", "not_json")
    assert ("a.ndjson", 3) not in q and ("g.ndjson", 1) not in q
    assert q[("i.ndjson", 1)] == ("quarantined", "not_json")
    assert len(q) == 12  # 15 lines, one repeated, two blank


def test_typed_cast_failures(spark):
    bad = {"data": {"children": [
        {"data": {"id": "ok", "score": 12.0, "num_comments": "3", "is_self": "False",
                  "created_utc": 1.7E9}},
        {"data": {"id": "s", "score": "abc", "is_self": "yes"}},
        {"data": {"id": "f", "score": 1, "num_comments": 1.5}},
        {"data": {"id": "b", "is_self": "yes"}},
    ]}}
    rows = [("x.ndjson", 1, line(raw_response=bad))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r.child_index, r.post_id, r.field, r.raw_value)
                 for r in loading.typed_cast_failures(lines).collect())
    assert got == [(1, "s", "score", "abc"), (2, "f", "num_comments", "1.5"),
                   (3, "b", "is_self", "yes")]
