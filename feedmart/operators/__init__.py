"""Reusable DataFrame -> DataFrame operators, parameterised by column names."""

from feedmart.operators.flatten import explode_children, parse_listings
from feedmart.operators.latest import latest_per_key
from feedmart.operators.spine import date_bounds, date_spine, zero_fill_daily
from feedmart.operators.trends import add_previous_row_change, add_trailing_mean

__all__ = [
    "explode_children", "parse_listings", "latest_per_key", "date_bounds",
    "date_spine", "zero_fill_daily", "add_previous_row_change",
    "add_trailing_mean",
]
