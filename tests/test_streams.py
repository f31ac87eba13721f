"""Streams over bronze split into files that arrive in shuffled order."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

import compare
from feedmart.plans import gold, incremental, silver, staging
from feedmart.sources.tables import read_bronze
from feedmart.streaming import bronze as bronze_streams
from feedmart.streaming import landing as landing_streams
from feedmart.streaming import runner


@pytest.fixture(scope="module")
def bronze_parts(spark, sf001, tmp_path_factory):
    """The sf0.01 bronze rows (with a few repeated) written as shuffled, separate files."""
    base = read_bronze(spark, sf001)
    rows = base.collect()
    rows = rows + rows[:5]
    random.Random(7).shuffle(rows)
    root = tmp_path_factory.mktemp("bronze_parts")
    for i in range(0, len(rows), 12):
        spark.createDataFrame(rows[i:i + 12], base.schema).coalesce(1).write.parquet(
            str(root / f"part{i:04d}"))
    folder = root / "all"
    folder.mkdir()
    for i, f in enumerate(sorted(glob.glob(str(root / "part*" / "*.parquet")))):
        os.link(f, folder / f"f{i:04d}.parquet")
    return str(folder), base.schema, base


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash after the sink wrote, before the commit was logged."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _tables(root):
    return incremental.IncrementalTables(f"{root}/tables")


def test_stream_clean_posts_and_fact(spark, bronze_parts, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 200_000)      # several batches
    folder, schema, base = bronze_parts
    tables = _tables(tmp_path)
    ck = str(tmp_path / "ck")
    fact = bronze_streams.daily_activity(spark, folder, schema, tables, ck)
    expect_posts = silver.posts_clean(staging.observations(base))
    expect_fact = gold.fct_daily_activity(expect_posts)
    assert compare.spark_rows(tables.read_posts(spark)) == compare.spark_rows(expect_posts)
    assert compare.spark_rows(fact) == compare.spark_rows(expect_fact)
    # Restart: nothing new arrives, nothing changes.
    again = bronze_streams.daily_activity(spark, folder, schema, tables, ck)
    assert compare.spark_rows(again) == compare.spark_rows(expect_fact)
    # Crash after the last batch wrote but before it committed: it is replayed.
    _forget_last_commit(ck)
    replayed = bronze_streams.daily_activity(spark, folder, schema, tables, ck)
    assert compare.spark_rows(replayed) == compare.spark_rows(expect_fact)


def test_hourly_counts(spark, bronze_parts, tmp_path):
    folder, schema, base = bronze_parts
    got = bronze_streams.hourly_ingest_counts(spark, folder, schema, str(tmp_path / "out"),
                                              str(tmp_path / "ck"))
    every = spark.read.parquet(folder)
    kids = F.try_variant_get(F.parse_json("raw_response"), "$.data.children", "array<variant>")
    want = every.groupBy(F.date_trunc("hour", "ingested_at").alias("window_start"),
                         F.lower("community").alias("community")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum(F.coalesce(F.size(kids), F.lit(0))).cast("bigint").alias("children"))
    assert compare.spark_rows(got) == compare.spark_rows(want)


def test_append_files_exactly_once(spark, tmp_path, monkeypatch):
    # Lines made up for the test; one file is deliberately corrupted.
    good = '{"run_id":"r","ingested_at":"2024-03-01T10:00:00Z","source":"s","community":"c","params":{},"raw_response":{}}'
    schema = "file_name string, line_no bigint, line string"
    first = spark.createDataFrame([("f", 1, good), ("g", 1, good)], schema)
    rest = spark.createDataFrame([("f", 2, good), ("g", 2, "cut off {")], schema)
    lines = first.union(rest)                                   # both files lie in two parts
    appends, record = str(tmp_path / "appends"), str(tmp_path / "record")
    count = lambda: spark.read.parquet(appends).count()
    run = lambda rows: {r.file_name: r.rows_appended for r in landing_streams.append_files_once(spark, rows, appends, record).collect()}
    # A stop after the files were taken, before they were written.
    write, stop = landing_streams.write_load, RuntimeError("stopped")
    def fail(*_):
        raise stop
    monkeypatch.setattr(landing_streams, "write_load", fail)
    with pytest.raises(RuntimeError):
        run(lines)
    monkeypatch.setattr(landing_streams, "write_load", write)
    assert run(lines) == {"f": 2} and count() == 2
    assert run(lines) == {"f": 2} and count() == 2
    later = lines.union(spark.createDataFrame([("h", 1, good)], schema))
    assert run(later) == {"f": 2, "h": 1} and count() == 3
