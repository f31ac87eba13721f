"""Point-in-time views and incremental maintenance, against full rebuilds."""

import pytest

import compare
from feedmart.jobs import reports as report_jobs
from feedmart.plans import gold, history, incremental, silver, staging
from feedmart.sources.tables import read_bronze
from fixtures import GOLDEN, bronze


def test_as_of_after_everything_is_current(spark, sf001):
    obs = staging.observations(read_bronze(spark, sf001))
    assert compare.spark_rows(silver.posts_as_of(obs, "2030-01-01T00:00:00")) == \
        compare.spark_rows(silver.posts_clean(obs))


def test_fact_change_audit_matches_brute_force(spark):
    obs = staging.observations(bronze(spark, GOLDEN))
    t1, t2 = "2024-01-02T12:00:00", "2024-01-04T00:00:00"
    a = {(r.date_day, r.community): r for r in history.fact_as_of(obs, t1).collect()}
    b = {(r.date_day, r.community): r for r in history.fact_as_of(obs, t2).collect()}
    want = set()
    for k in set(a) | set(b):
        if k not in b:
            want.add((k, "removed"))
        elif k not in a:
            want.add((k, "added"))
        elif tuple(a[k]) != tuple(b[k]):
            want.add((k, "changed"))
    got = {((r.date_day, r.community), r.change)
           for r in history.fact_change_audit(obs, t1, t2).collect()}
    assert got == want and want


def finished(spark, tables):
    return sum(table == "done" for table, _ in tables.parted(spark).current())


def test_daily_batches_equal_full_build_and_resume(spark, tmp_path):
    b = bronze(spark, GOLDEN)
    tables = incremental.IncrementalTables(str(tmp_path))
    incremental.run_daily_batches(spark, b, tables, with_fact=True)
    posts = silver.posts_clean(staging.observations(b))
    assert compare.spark_rows(tables.read_posts(spark)) == compare.spark_rows(posts)
    assert compare.spark_rows(tables.read_fact(spark)) == \
        compare.spark_rows(gold.fct_daily_activity(posts))
    incremental.run_daily_batches(spark, b, tables, with_fact=True)
    assert finished(spark, tables) == 2


def test_default_cutoffs_run(spark, sf001):
    assert report_jobs.fact_change_audit(spark, sf001).count() >= 0


def test_resume_after_a_crash_mid_batch(spark, tmp_path, monkeypatch):
    b = bronze(spark, GOLDEN)
    tables = incremental.IncrementalTables(str(tmp_path))
    real = incremental._refreshed_fact
    calls = []

    def crash_on_second(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("executor lost")  # made up for the test
        return real(*args, **kwargs)

    monkeypatch.setattr(incremental, "_refreshed_fact", crash_on_second)
    with pytest.raises(RuntimeError):
        incremental.run_daily_batches(spark, b, tables, with_fact=True)
    assert finished(spark, tables) == 1
    monkeypatch.setattr(incremental, "_refreshed_fact", real)
    incremental.run_daily_batches(spark, b, tables, with_fact=True)
    posts = silver.posts_clean(staging.observations(b))
    assert compare.spark_rows(tables.read_posts(spark)) == compare.spark_rows(posts)
    assert compare.spark_rows(tables.read_fact(spark)) == \
        compare.spark_rows(gold.fct_daily_activity(posts))
