"""Declared schemas. Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# Bronze envelope: one row per listing request, JSON payloads kept as text.
ENVELOPE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("raw_response", T.StringType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Landed NDJSON line: envelope with nested JSON objects, as written to files.
LANDED_LINE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("params", T.VariantType()),
    T.StructField("raw_response", T.VariantType()),
])

STG_POSTS_COLUMNS = [
    "run_id", "ingested_at", "source", "community", "post_id", "title",
    "selftext", "score", "num_comments", "author", "permalink", "post_url",
    "is_self", "created_ts",
]

POSTS_CLEAN_COLUMNS = [
    "run_id", "post_id", "community", "created_ts", "ingested_at", "title",
    "selftext", "score", "num_comments", "author", "post_url",
]

# The stored tables that are maintained part by part.
POSTS_CLEAN = (
    "run_id string, post_id string, community string, created_ts timestamp, ingested_at timestamp, title string, "
    "selftext string, score bigint, num_comments bigint, author string, post_url string")

FACT = (
    "date_day date, community string, posts_count bigint, total_score bigint, total_comments bigint, avg_score double, "
    "avg_comments double, posts_dod_change bigint, posts_7d_avg double, posts_vs_7d_avg double")

FACT_COLUMNS = [
    "date_day", "community", "posts_count", "total_score", "total_comments",
    "avg_score", "avg_comments", "posts_dod_change", "posts_7d_avg",
    "posts_vs_7d_avg",
]

CHECK_SUMMARY = "table_name string, check_name string, columns string, failures bigint, passed boolean"
