"""Readers and writers: parquet tables, delimited text lines and staged text."""

from circlestat.sources.tables import load_table
from circlestat.sources.lines import (
    read_lines, parse_friend_lines, parse_review_lines, parse_business_lines,
    read_adjacency, read_reviews, read_businesses,
)
from circlestat.sources.text_io import (
    write_text, write_keyed_text, read_text_lines, read_staged_averages,
    staged_average_lines,
)

__all__ = [
    "load_table", "read_lines", "parse_friend_lines", "parse_review_lines",
    "parse_business_lines", "read_adjacency", "read_reviews", "read_businesses",
    "write_text", "write_keyed_text", "read_text_lines", "read_staged_averages",
    "staged_average_lines",
]
