"""Text cleanup for titles, bodies and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.config import SITE_ORIGIN

# Leading or trailing Unicode white space (tabs, newlines, U+00A0, U+3000 ...).
# `F.trim` removes ASCII spaces only, so a Unicode-aware pattern is used.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, keep inner text."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def trimmed_or_null(text: Column) -> Column:
    """Strip edge white space, then turn an empty result into NULL."""
    return F.nullif(strip_unicode_space(text), F.lit(""))


def prefix_origin(url: Column, origin: str = SITE_ORIGIN) -> Column:
    """Origin followed by the url, NULL when the url is NULL.

    The prefix is applied even to absolute urls, as the staged model does.
    """
    return F.concat(F.lit(origin), url)
