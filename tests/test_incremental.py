"""Merges of posts that change their day or community. The replies are made up for the tests."""

import pytest

import compare
import fixtures
from feedmart.plans import gold, incremental, parts, silver, staging


def post(created, **fields):
    return {"id": "p", "title": "t", "score": 1, "num_comments": 1, "author": "u", "created_utc": created} | fields


def tables_below(root):
    return incremental.IncrementalTables(str(root))


def expect_full_build(spark, bronze, tables):
    posts = silver.posts_clean(staging.observations(bronze))
    assert compare.spark_rows(tables.read_posts(spark)) == compare.spark_rows(posts)
    assert compare.spark_rows(tables.read_fact(spark)) == compare.spark_rows(gold.fct_daily_activity(posts))


@pytest.mark.parametrize("first, second", [(1704067200, 1704153600), (None, 1704153600)])
def test_post_that_empties_its_day(spark, tmp_path, first, second):
    bronze = fixtures.bronze(spark, [
        fixtures.envelope("r1", "2024-01-03T06:00:00+00:00", "news", [post(first)]),
        fixtures.envelope("r2", "2024-01-04T06:00:00+00:00", "news", [post(second)])])
    tables = tables_below(tmp_path)
    incremental.run_daily_batches(spark, bronze, tables, with_fact=True)
    expect_full_build(spark, bronze, tables)
    assert tables.read_posts(spark).count() == 1


@pytest.mark.parametrize("step", range(1, 7))
def test_stop_at_any_write(spark, tmp_path, monkeypatch, step):
    """A post that moves to another community and leaves one behind, with a stop before or after each write."""
    bronze = fixtures.bronze(spark, [
        fixtures.envelope("r1", "2024-01-03T06:00:00+00:00", "news", [post(1704067200), post(1704067200, id="q")]),
        fixtures.envelope("r2", "2024-01-04T06:00:00+00:00", "science", [post(1704067200)])])
    tables, calls = tables_below(tmp_path), []
    first_day = bronze.where("run_id = 'r1'")
    incremental.run_daily_batches(spark, first_day, tables, with_fact=True)

    def stopping(name):
        write = getattr(parts.PartedTables, name)

        def wrapped(*args):
            for before in (True, False):
                calls.append(name)
                if len(calls) == step:
                    raise RuntimeError("stopped")
                if before:
                    result = write(*args)
            return result
        monkeypatch.setattr(parts.PartedTables, name, wrapped)

    with monkeypatch.context() as monkeypatch:
        stopping("write")
        stopping("switch")
        with pytest.raises(RuntimeError):
            incremental.run_daily_batches(spark, bronze, tables, with_fact=True)
    expect_full_build(spark, bronze if step == 6 else first_day, tables)
    incremental.run_daily_batches(spark, bronze, tables, with_fact=True)
    expect_full_build(spark, bronze, tables)


def test_days_due_together_share_their_writes(spark, tmp_path, monkeypatch):
    """Each day still leaves the tables as a full build up to that day would, whatever its posts change."""
    first = fixtures.envelope("r5", "2024-01-05T06:00:00+00:00", "news", [post(1704067200, id="late", score=5)])
    days = [
        fixtures.envelope("r1", "2024-01-01T06:00:00+00:00", "news", [post(1704067200), post(1704067200, id="q"), post(None, id=None)]),
        fixtures.envelope("r2", "2024-01-02T06:00:00+00:00", "science", [post(1704067200, score=7), post(1704153600, id="late")]),
        fixtures.envelope("r3", "2024-01-03T06:00:00+00:00", "news", [post(1704153600), post(1704153600, id=None)]),
        fixtures.envelope("r4", "2024-01-04T06:00:00+00:00", "art", [post(1704067200, id="new"), post(None, id="q")])]
    tables, writes, write = tables_below(tmp_path), [], parts.PartedTables.write
    incremental.run_daily_batches(spark, fixtures.bronze(spark, [first]), tables, with_fact=True)
    monkeypatch.setattr(parts.PartedTables, "write", lambda self, table, *args: writes.append(table) or write(self, table, *args))
    incremental.run_daily_batches(spark, fixtures.bronze(spark, [first, *days]), tables, with_fact=True)
    assert writes == ["posts", "fact"] * 2      # for the first day, and for the other three
    for n in range(len(days) + 1):
        state = spark.read.parquet(str(tmp_path / "states" / f"{n + 1:012d}")).collect()
        monkeypatch.setattr(parts.PartedTables, "current", lambda self: {(r.table_name, r.part): r.folder for r in state})
        expect_full_build(spark, fixtures.bronze(spark, [first, *days[:n]]), tables)
