"""JSON access over `VariantType`.

A listing reply is parsed once into a variant; children and post fields
are then sliced out of it without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listing_variant(text: Column | str) -> Column:
    """Parse JSON text into a variant; invalid JSON fails the job."""
    return F.parse_json(text)


def children_array(listing: Column | str) -> Column:
    """`data.children` as `array<variant>`, NULL when missing or not an array."""
    return F.try_variant_get(listing, "$.data.children", "array<variant>")


def child_field(child: Column | str, field: str) -> Column:
    """The variant at the child's `data.<field>` (NULL when missing)."""
    return F.variant_get(child, f"$.data.{field}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant: null, string, number, boolean, object or array.

    Missing values (SQL NULL) give NULL.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def json_scalar_text(value: Column) -> Column:
    """Text of a JSON scalar; NULL for missing, null, object or array.

    Strings come back verbatim; booleans as 'true' or 'false'; numbers as
    text denoting the same number.
    """
    schema = F.schema_of_variant(value)
    return F.when(
        ~(schema.startswith("OBJECT") | schema.startswith("ARRAY")),
        F.try_variant_get(value, "$", "string"),
    )
