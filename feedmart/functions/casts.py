"""Strict casts from JSON scalar text.

The listing API spells one whole number many ways (12, 12.0, "12", 1.2E1).
Spark's own casts either reject some of these or silently accept fractions,
so the rule is spelled out here: parse as a wide decimal, reject a fraction
or a non-number by failing the job, then narrow to bigint (overflow raises
under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "decimal(38,18)"


_NUMBER = r"^\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"


def _has_no_fraction(text: Column) -> Column:
    """Whether the digits and the exponent leave nothing after the decimal point.

    A decimal keeps 18 places, so a smaller fraction would go unseen in it.
    """
    part = lambda i: F.regexp_extract(text, _NUMBER, i)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "0+$", "")
    places = F.length(part(2)) - (F.length(digits) - F.length(significant))
    exponent = F.coalesce(part(3).try_cast("int"), F.lit(0))
    return (significant == "") | (places <= exponent)


def is_whole_number(text: Column) -> Column:
    """True when the text denotes a whole number that fits in a bigint.

    Plain digits, by far the most common spelling, are settled by one cast.
    """
    d = text.try_cast(_WIDE_DECIMAL)
    return text.try_cast("bigint").isNotNull() | (
        d.isNotNull() & (d == F.floor(d)) & _has_no_fraction(text)
        & (d >= F.lit(-9223372036854775808).cast(_WIDE_DECIMAL))
        & (d <= F.lit(9223372036854775807).cast(_WIDE_DECIMAL))
    )


def whole_number(text: Column, field: str) -> Column:
    """Text of a whole number, in any spelling, to bigint; NULL stays NULL.

    A fraction, a non-number or an out-of-range value raises an error.
    """
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(is_whole_number(text), text.try_cast(_WIDE_DECIMAL).cast("bigint"))
        .otherwise(F.raise_error(F.concat(
            F.lit(f"{field} is not a whole number: "), text)).cast("bigint"))
    )


def is_boolean_text(text: Column) -> Column:
    """True when the text is 'true' or 'false' in any case."""
    return F.lower(text).isin("true", "false")


def strict_boolean(text: Column, field: str) -> Column:
    """'true' or 'false' in any case to boolean; NULL stays NULL; else raise."""
    low = F.lower(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(
            F.lit(f"{field} is not a boolean: "), text)).cast("boolean"))
    )
