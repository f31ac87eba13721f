"""Every query that has reference SQL, against it, on sf0.01 and the odd copy."""

import os

import pytest

import compare
from feedmart.jobs import incremental, ingest, loading, models, reports
from feedmart.plans import capture, checks, gold, silver, staging, terms
from feedmart.plans import ingest as ingest_plans
from feedmart.plans import reports as report_plans
from feedmart.sources import landing

PAIRS = {
    "stg_posts": (models.stg_posts, staging.STG_POSTS_SQL),
    "posts_clean": (models.posts_clean, staging.POSTS_CLEAN_SQL),
    "daily_activity": (models.daily_activity, gold.DAILY_ACTIVITY_SQL),
    "fct_daily_activity": (models.fct_daily_activity, gold.FCT_DAILY_ACTIVITY_SQL),
    "dod_change": (models.dod_change, gold.DOD_CHANGE_SQL),
    "moving_avg": (models.moving_avg, gold.MOVING_AVG_SQL),
    "vs_moving_avg": (models.vs_moving_avg, gold.VS_MOVING_AVG_SQL),
    "date_bounds": (models.date_bounds, gold.DATE_BOUNDS_SQL),
    "date_spine": (models.date_spine, gold.DATE_SPINE_SQL),
    "dim_date": (models.dim_date, gold.DIM_DATE_SQL),
    "dim_community": (models.dim_community, gold.DIM_COMMUNITY_SQL),
    "weekly_activity": (reports.weekly_activity, report_plans.WEEKLY_ACTIVITY_SQL),
    "monthly_activity": (reports.monthly_activity, report_plans.MONTHLY_ACTIVITY_SQL),
    "weekday_weekend_profile": (reports.weekday_weekend_profile,
                                report_plans.WEEKDAY_WEEKEND_PROFILE_SQL),
    "top_posts_daily": (reports.top_posts_daily, report_plans.TOP_POSTS_DAILY_SQL),
    "author_activity": (reports.author_activity, report_plans.AUTHOR_ACTIVITY_SQL),
    "shared_authors": (reports.shared_authors, report_plans.SHARED_AUTHORS_SQL),
    "ingest_volume": (reports.ingest_volume, report_plans.INGEST_VOLUME_SQL),
    "community_name_variants": (reports.community_name_variants,
                                report_plans.COMMUNITY_NAME_VARIANTS_SQL),
    "watchlist_coverage": (reports.watchlist_coverage, report_plans.WATCHLIST_COVERAGE_SQL),
    "zero_filled_daily_activity": (reports.zero_filled_daily_activity,
                                   report_plans.ZERO_FILLED_DAILY_ACTIVITY_SQL),
    "activity_anomalies": (reports.activity_anomalies, report_plans.ACTIVITY_ANOMALIES_SQL),
    "ingest_lag": (reports.ingest_lag, report_plans.INGEST_LAG_SQL),
    "payload_field_profile": (reports.payload_field_profile, report_plans.PAYLOAD_FIELD_PROFILE_SQL),
    "partitioned_bronze": (reports.partitioned_bronze, report_plans.PARTITIONED_BRONZE_SQL),
    "post_growth": (models.post_growth, silver.POST_GROWTH_SQL),
    "post_version_history": (models.post_version_history, silver.POST_VERSION_HISTORY_SQL),
    "bronze_dedup": (models.bronze_dedup, silver.BRONZE_DEDUP_SQL),
    "author_first_seen": (reports.author_first_seen, report_plans.AUTHOR_FIRST_SEEN_SQL),
    "author_retention": (reports.author_retention, report_plans.AUTHOR_RETENTION_SQL),
    "capture_gaps": (reports.capture_gaps, capture.CAPTURE_GAPS_SQL),
    "trending_terms": (reports.trending_terms, terms.TRENDING_TERMS_SQL),
    "check_not_null": (models.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique": (models.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_unique_combination": (models.check_unique_combination,
                                 checks.CHECK_UNIQUE_COMBINATION_SQL),
    "check_relationships": (models.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "test_models": (models.test_models, checks.TEST_MODELS_SQL),
    "check_freshness": (models.check_freshness, checks.CHECK_FRESHNESS_SQL),
    "quality_summary": (models.quality_summary, checks.QUALITY_SUMMARY_SQL),
    "listing_fetch": (ingest.listing_fetch, ingest_plans.LISTING_FETCH_SQL),
    "fetch_batch_outcome": (ingest.fetch_batch_outcome, ingest_plans.FETCH_BATCH_OUTCOME_SQL),
    "ndjson_file_load": (loading.ndjson_file_load, landing.NDJSON_FILE_LOAD_SQL),
    "ndjson_quarantine": (loading.ndjson_quarantine, landing.NDJSON_QUARANTINE_SQL),
    "typed_cast_quarantine": (loading.typed_cast_quarantine, landing.TYPED_CAST_QUARANTINE_SQL),
    "stream_clean_posts": (incremental.stream_clean_posts, staging.POSTS_CLEAN_SQL),
    "stream_daily_activity": (incremental.stream_daily_activity, gold.FCT_DAILY_ACTIVITY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return d


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, name):
    job, sql = PAIRS[name]
    compare.assert_same(job(spark, data_dir), compare.duck(data_dir), sql)
