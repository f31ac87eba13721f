"""Staging: flatten every child of every bronze envelope, then type and clean.

Nothing here shuffles. The listing text is parsed once per envelope into a
variant, children are generated in place, and the ten post fields are
sliced out of each child; the reply text itself is never carried further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.config import SITE_ORIGIN
from feedmart.functions.casts import is_boolean_text, is_whole_number, strict_boolean, whole_number
from feedmart.functions.json import child_field, json_scalar_text
from feedmart.functions.text import prefix_origin, trimmed_or_null
from feedmart.operators.flatten import explode_children

# The post fields read from each child's `data` object, in output order.
POST_FIELDS = [
    "id", "title", "selftext", "score", "num_comments", "author",
    "permalink", "url", "is_self", "created_utc",
]

ENVELOPE_KEEP = ["run_id", "ingested_at", "source", "community"]


def children(bronze: DataFrame) -> DataFrame:
    """One row per child: envelope columns, `child_index` and the child as JSON text."""
    return (explode_children(bronze, keep=["run_id", "ingested_at", "community"])
            .select("run_id", "ingested_at", "community",
                    F.col("child_index").cast("int").alias("child_index"),
                    F.to_json("child").alias("child")))


def child_scalars(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope columns, `child_index`, and the ten post fields as JSON scalar text.

    A missing field, JSON null, an object or an array all give NULL.
    """
    keep = ENVELOPE_KEEP if keep is None else keep
    exploded = explode_children(bronze, keep=keep)
    # Each field's variant is sliced out once, then typed by column reference.
    fields = exploded.select(
        *keep, F.col("child_index").cast("int").alias("child_index"),
        *[child_field(F.col("child"), f).alias(f"_v_{f}") for f in POST_FIELDS])
    return fields.select(
        *keep, "child_index",
        *[json_scalar_text(F.col(f"_v_{f}")).alias(f) for f in POST_FIELDS],
    )


# Order in which typed fields are checked, and the rule each must pass.
TYPED_FIELDS = {"score": is_whole_number, "num_comments": is_whole_number,
                "is_self": is_boolean_text, "created_utc": is_whole_number}


def breaks_rule(field: str, text: Column) -> Column:
    """True when a typed field has a value that `typed_fields` would fail on."""
    return text.isNotNull() & ~TYPED_FIELDS[field](text)


def typed_fields(scalars: DataFrame) -> DataFrame:
    """Adds typed score, num_comments, is_self and created_ts to `child_scalars`."""
    return scalars.withColumns({
        "score_n": whole_number(F.col("score"), "score"),
        "num_comments_n": whole_number(F.col("num_comments"), "num_comments"),
        "is_self_b": strict_boolean(F.col("is_self"), "is_self"),
        "created_ts": F.timestamp_seconds(whole_number(F.col("created_utc"), "created_utc")),
    })


def observations(bronze: DataFrame, origin: str = SITE_ORIGIN,
                 leave_out_failing: bool = False) -> DataFrame:
    """The staged posts plus `child_index`, the post's position in its listing.

    The position is a cheap, deterministic last tie-break when one envelope
    lists the same post twice. A post whose typed fields break the rules
    fails the job, or is left out with `leave_out_failing`.
    """
    scalars = child_scalars(bronze)
    if leave_out_failing:
        for field in TYPED_FIELDS:
            scalars = scalars.where(~breaks_rule(field, F.col(field)))
    t = typed_fields(scalars)
    return t.select(
        "run_id", "ingested_at", "source", "child_index",
        F.lower("community").alias("community"),
        F.col("id").alias("post_id"),
        trimmed_or_null(F.col("title")).alias("title"),
        trimmed_or_null(F.col("selftext")).alias("selftext"),
        F.col("score_n").alias("score"),
        F.col("num_comments_n").alias("num_comments"),
        "author", "permalink",
        prefix_origin(F.col("url"), origin).alias("post_url"),
        F.col("is_self_b").alias("is_self"),
        "created_ts",
    )


def stg_posts(bronze: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Every post observation, flattened, typed and normalised (one row per child).

    Community names are lower-cased so case variants merge; title and body
    lose edge white space and become NULL when empty; `post_url` is the
    origin followed by `url`.
    """
    return observations(bronze, origin).drop("child_index")


def posts_raw_flat(bronze: DataFrame) -> DataFrame:
    """Flattened and typed posts only: original case, verbatim text, raw url."""
    t = typed_fields(child_scalars(bronze))
    return t.select(
        "run_id", "ingested_at", "source", "community",
        F.col("id").alias("post_id"), "title", "selftext",
        F.col("score_n").alias("score"),
        F.col("num_comments_n").alias("num_comments"),
        "author", "permalink", "url",
        F.col("is_self_b").alias("is_self"),
        F.col("created_ts").alias("created_at_utc"),
    )


def json_scalars(bronze: DataFrame) -> DataFrame:
    """run_id, child_index and the ten post fields as text."""
    return child_scalars(bronze, keep=["run_id"])


def typed_casts(bronze: DataFrame) -> DataFrame:
    """run_id, child_index, post_id and the typed numeric, boolean and time fields."""
    t = typed_fields(child_scalars(bronze, keep=["run_id"]))
    return t.select(
        "run_id", "child_index", F.col("id").alias("post_id"),
        F.col("score_n").alias("score"),
        F.col("num_comments_n").alias("num_comments"),
        F.col("is_self_b").alias("is_self"),
        "created_ts", F.to_date("created_ts").alias("created_date"),
    )


def text_normalize(bronze: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """run_id, child_index, lower-cased community, cleaned title and body, post_url."""
    s = child_scalars(bronze, keep=["run_id", "community"])
    return s.select(
        "run_id", "child_index", F.lower("community").alias("community"),
        trimmed_or_null(F.col("title")).alias("title"),
        trimmed_or_null(F.col("selftext")).alias("selftext"),
        prefix_origin(F.col("url"), origin).alias("post_url"),
    )


# Reference SQL (DuckDB) for the staged observations, used by tests. It
# restates the rules independently: JSON scalars by type, edge white space
# (`\s`, Unicode separators and NEL), whole numbers via a decimal check.
CHILDREN_CTE = r"""
env AS (
  SELECT run_id, ingested_at, source, community, CAST(raw_response AS JSON) AS r
  FROM listing_envelopes
),
lists AS (
  SELECT run_id, ingested_at, source, community,
         CASE WHEN json_type(r, '$.data.children') = 'ARRAY'
              THEN CAST(json_extract(r, '$.data.children') AS JSON[]) END AS kids
  FROM env
),
kids AS (
  SELECT run_id, ingested_at, source, community,
         unnest(kids) AS child, generate_subscripts(kids, 1) - 1 AS child_index
  FROM lists
),
fields AS (
  SELECT run_id, ingested_at, source, community, child_index,
    CASE WHEN json_type(child, '$.data.id') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.id') END AS id,
    CASE WHEN json_type(child, '$.data.title') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.title') END AS title,
    CASE WHEN json_type(child, '$.data.selftext') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.selftext') END AS selftext,
    CASE WHEN json_type(child, '$.data.score') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.score') END AS score,
    CASE WHEN json_type(child, '$.data.num_comments') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.num_comments') END AS num_comments,
    CASE WHEN json_type(child, '$.data.author') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.author') END AS author,
    CASE WHEN json_type(child, '$.data.permalink') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.permalink') END AS permalink,
    CASE WHEN json_type(child, '$.data.url') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.url') END AS url,
    CASE WHEN json_type(child, '$.data.is_self') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.is_self') END AS is_self,
    CASE WHEN json_type(child, '$.data.created_utc') IN ('OBJECT','ARRAY','NULL') THEN NULL ELSE json_extract_string(child, '$.data.created_utc') END AS created_utc
  FROM kids
),
obs AS (
  SELECT run_id, ingested_at, source, child_index,
    lower(community) AS community,
    id AS post_id,
    nullif(regexp_replace(title, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS title,
    nullif(regexp_replace(selftext, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '') AS selftext,
    CAST(CAST(score AS DOUBLE) AS BIGINT) AS score,
    CAST(CAST(num_comments AS DOUBLE) AS BIGINT) AS num_comments,
    author, permalink,
    '{ORIGIN}' || url AS post_url,
    CASE lower(is_self) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_self,
    to_timestamp(CAST(CAST(created_utc AS DOUBLE) AS BIGINT)) AS created_ts
  FROM fields
)
"""

CHILDREN_CTE = CHILDREN_CTE.replace("{ORIGIN}", SITE_ORIGIN)

STG_POSTS_SQL = "WITH " + CHILDREN_CTE + """
SELECT run_id, ingested_at, source, community, post_id, title, selftext, score,
       num_comments, author, permalink, post_url, is_self, created_ts
FROM obs
"""

POSTS_CLEAN_CTE = CHILDREN_CTE + """,
posts_clean AS (
  SELECT run_id, post_id, community, created_ts, ingested_at, title, selftext, score,
         num_comments, author, post_url
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id
                   ORDER BY ingested_at DESC, run_id DESC, child_index ASC) AS rn FROM obs)
  WHERE rn = 1
)
"""

POSTS_CLEAN_SQL = "WITH " + POSTS_CLEAN_CTE + "SELECT * FROM posts_clean"
