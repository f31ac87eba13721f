"""Column expressions: JSON access, strict casts, text cleanup, calendar parts.

All are built from `pyspark.sql.functions`, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from feedmart.functions.calendar import calendar_attributes, iso_week, iso_year
from feedmart.functions.casts import strict_boolean, whole_number
from feedmart.functions.json import (
    child_field, children_array, json_scalar_text, json_type, listing_variant,
)
from feedmart.functions.text import prefix_origin, strip_unicode_space, trimmed_or_null

__all__ = [
    "calendar_attributes", "iso_week", "iso_year", "strict_boolean",
    "whole_number", "child_field", "children_array", "json_scalar_text",
    "json_type", "listing_variant", "prefix_origin", "strip_unicode_space",
    "trimmed_or_null",
]
