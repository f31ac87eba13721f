"""Plan shapes that matter at scale."""

import io
from contextlib import redirect_stdout

from feedmart.plans import gold, silver, staging
from feedmart.sources.tables import read_bronze


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_post_limits_before_shuffle(spark, sf001):
    p = plan(silver.posts_clean(staging.observations(read_bronze(spark, sf001))))
    assert p.count("WindowGroupLimit") >= 2 and "Partial" in p
    exchanges = [block for block in p.split("\n\n") if ") Exchange" in block.split("\n")[0]]
    assert exchanges and all("raw_response" not in block for block in exchanges)


def test_fact_has_one_window_and_no_python(spark, sf001):
    posts = silver.posts_clean(staging.observations(read_bronze(spark, sf001)))
    p = plan(gold.fct_daily_activity(posts))
    assert p.count("Window (") == 2  # the latest-post window and the trend window
    for df in (staging.stg_posts(read_bronze(spark, sf001)), gold.dim_date(posts),
               gold.dim_community(posts), gold.fct_daily_activity(posts)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(gold.fct_daily_activity(silver.posts_clean(staging.observations(
        read_bronze(spark, sf001)))))
    scan = p.split("Scan parquet")[1].split("\n\n")[0]
    assert "params" not in scan and "source" not in scan


def test_freshness_prunes_old_partitions(spark, sf001, tmp_path):
    from feedmart.plans import checks
    from feedmart.sources import bronze as bronze_table
    path = str(tmp_path / "bronze")
    bronze_table.rewrite_partitioned(read_bronze(spark, sf001), path)
    f = checks.freshness_check(bronze_table.read(spark, path), "2024-08-16T00:00:00",
                               partition_column=bronze_table.PARTITION_COLUMN)
    p = plan(f)
    assert "PartitionFilters: [isnotnull(ingest_date" in p and "2024-08-14" in p
    assert "GreaterThanOrEqual(ingested_at" in p
    assert f.first().passed
