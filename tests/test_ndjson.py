"""NDJSON landing: write then read is the identity; a malformed line fails the read."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from feedmart.sources import ndjson
from fixtures import GOLDEN, bronze, envelope


def test_roundtrip_identity(spark, tmp_path):
    rows = GOLDEN + [
        envelope("r6", "2024-01-03T06:00:04.000001+00:00", "Ünïcode 😀", [{"id": "z", "title": None}]),
        ("r7", GOLDEN[0][1], None, "nosrc", None, '{"data":{"children":[]}}'),
    ]
    df = bronze(spark, rows + rows[:1])
    path = str(tmp_path / "out")
    ndjson.write(df, path)
    back = ndjson.read(spark, path).collect()

    def norm(r):
        return (r[0], r[1], r[2], r[3], None if r[4] is None else json.loads(r[4]),
                json.loads(r[5]))
    assert sorted(map(norm, back), key=repr) == sorted(map(norm, df.collect()), key=repr)
    text = "".join(open(f, encoding="utf-8").read()
                   for f in sorted(glob.glob(os.path.join(path, "*.json"))))
    assert "😀" in text and '"source":null' in text and ".123456+00:00" in text


def test_malformed_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # A made-up landed file whose second line is cut off.
    (path / "part-0.json").write_text(
        '{"run_id":"a","ingested_at":"2024-01-01T00:00:00.000000+00:00"}\n{"run_id":"b",\n',
        encoding="utf-8")
    with pytest.raises(Exception):
        ndjson.read(spark, str(path)).select(F.col("run_id")).collect()
