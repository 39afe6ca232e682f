"""Column expressions shared by the readers and operators."""

from circlestat.functions.text import (
    drop_trailing_cr, is_ascii_digits, split_fields, strip_controls,
)
from circlestat.functions.ratings import format_double, parse_rating, valid_rating
from circlestat.functions.locality import address_matches

__all__ = [
    "drop_trailing_cr", "is_ascii_digits", "split_fields", "strip_controls",
    "format_double", "parse_rating", "valid_rating", "address_matches",
]
