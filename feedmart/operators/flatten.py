"""Unnest listing replies into one row per child post.

This is a narrow, shuffle-free step: each envelope is parsed once into a
variant and its children are generated in place, so the stage pipelines
straight from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json import children_array, listing_variant


def parse_listings(bronze: DataFrame, text_col: str = "raw_response",
                   out_col: str = "listing") -> DataFrame:
    """Replace the reply text with its parsed variant."""
    return bronze.withColumn(out_col, listing_variant(F.col(text_col))).drop(text_col)


def explode_children(bronze: DataFrame, keep: list[str] | None = None,
                     text_col: str = "raw_response") -> DataFrame:
    """One row per element of `data.children`, with its 0-based `child_index`.

    Envelopes whose children are missing, empty or not an array give no rows
    (an inner `posexplode`, not the outer one). `keep` lists the envelope
    columns carried to every child; the child itself is the variant `child`.
    """
    keep = list(keep if keep is not None else [c for c in bronze.columns if c != text_col])
    listing = listing_variant(F.col(text_col))
    return bronze.select(
        *keep, F.posexplode(children_array(listing)).alias("child_index", "child"))
