"""Erase what deleted authors wrote from bronze, keeping the activity counts.

A post counts as deleted when its latest observation shows the deleted author.
Every earlier observation may still hold its title, body and addresses, so all
of them are edited inside the stored replies. Bronze is kept in parts by ingest
day, and only days that hold something to erase are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.config import DELETED_AUTHOR, scratch_path
from feedmart.functions.json import child_field, children_array, json_scalar_text, listing_variant
from feedmart.operators.flatten import explode_children
from feedmart.plans import silver, staging
from feedmart.plans.parts import NO_VALUE, PartedTables
from feedmart.schemas import ENVELOPE

BRONZE = "bronze"
# The fields of a post that become null; the author becomes the deleted one.
CONTENT_FIELDS = ("title", "selftext", "permalink", "url")


def ingest_day() -> Column:
    return F.coalesce(F.to_date("ingested_at").cast("string"), F.lit(NO_VALUE))


def deleted_posts(posts: DataFrame) -> DataFrame:
    """The ids of the current posts whose author has been deleted; posts without id never are."""
    return posts.where((F.col("author") == DELETED_AUTHOR) & F.col("post_id").isNotNull()).select("post_id")


def holds_content(child: Column) -> Column:
    """Whether a child post has an author or content that erasing would change."""
    author = child_field(child, "author")
    found = author.isNotNull() & ~json_scalar_text(author).eqNullSafe(DELETED_AUTHOR)
    for name in CONTENT_FIELDS:
        field = child_field(child, name)
        found |= field.isNotNull() & ~F.is_variant_null(field)
    return found


def replies_to_edit(bronze: DataFrame, deleted: DataFrame) -> DataFrame:
    """One row per distinct reply with content of deleted posts: `reply` (its SHA-256), `post_ids` to erase, `days` that hold it."""
    keyed = bronze.select(F.sha2("raw_response", 256).alias("reply"), ingest_day().alias("day"), "raw_response")
    children = explode_children(keyed).where(holds_content(F.col("child"))).select(
        "reply", "day", json_scalar_text(child_field("child", "id")).alias("post_id"))
    return children.join(deleted, "post_id", "left_semi").groupBy("reply").agg(
        F.collect_set("post_id").alias("post_ids"), F.collect_set("day").alias("days"))


def _edited(value: Column, edit) -> Column:
    """The JSON object `value` with `edit(key, value)` in place of each value; its keys stay."""
    return F.to_variant_object(F.transform_values(F.variant_get(value, "$", "map<string,variant>"), edit))


def erased_reply(text: Column, post_ids: Column) -> Column:
    """The reply text without author and content of the given posts; all else keeps its value."""
    null, author = F.parse_json(F.lit("null")), F.parse_json(F.lit(f'"{DELETED_AUTHOR}"'))

    def erase_post(name, value):
        return F.when(name == "author", author).when(name.isin(*CONTENT_FIELDS), null).otherwise(value)

    def erase_child(child):
        post_id = json_scalar_text(child_field(child, "id"))
        return F.when(F.array_contains(post_ids, post_id), _edited(
            child, lambda name, value: F.when(name == "data", _edited(value, erase_post)).otherwise(value))).otherwise(child)

    listing = listing_variant(text)
    children = F.to_variant_object(F.transform(children_array(listing), erase_child))
    return F.to_json(_edited(listing, lambda name, value: F.when(name == "data", _edited(
        value, lambda key, inner: F.when(key == "children", children).otherwise(inner))).otherwise(value)))


def erase_deleted_posts(tables: PartedTables) -> list[str]:
    """Erase deleted posts from the bronze table in `tables`; returns the ingest days that were written again.

    All days change at once, so that a stop leaves the old table or the new one.
    Replaced folders that `tables` wrote are deleted. A second run finds nothing to erase.
    """
    spark, bronze = tables.spark, tables.read(BRONZE, ENVELOPE)
    path = scratch_path(spark, "erasures")
    replies_to_edit(bronze, deleted_posts(silver.posts_clean(staging.observations(bronze)))).write.parquet(path)
    edits = spark.read.parquet(path)
    days = [r.day for r in edits.select(F.explode("days").alias("day")).distinct().collect()]
    if days:
        touched = tables.read(BRONZE, ENVELOPE, names=days).withColumn("reply", F.sha2("raw_response", 256))
        text = F.when(F.col("post_ids").isNull(), F.col("raw_response")).otherwise(
            erased_reply(F.col("raw_response"), F.col("post_ids")))
        written = touched.join(edits.drop("days"), "reply", "left").withColumn("raw_response", text).select(*bronze.columns)
        tables.switch(tables.write(BRONZE, written, ingest_day()))
        tables.remove_replaced()
    return sorted(days)
