"""Parsing and printing of star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circlestat.functions.text import strip_controls

# A plain decimal number: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
MIN_STARS = 1.0
MAX_STARS = 5.0


def parse_rating(col: Column) -> Column:
    """The rating as a double, or null when it cannot be used.

    Text is trimmed of spaces and control characters first.  Words (``five``),
    non-finite values (``NaN``, ``Infinity``), decimal commas (``4,5``) and values
    outside 1 to 5 all give null.
    """
    text = strip_controls(col)
    value = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(value.between(MIN_STARS, MAX_STARS), value)


def exact_sum(rating: Column) -> Column:
    """The sum of ratings as a decimal, the same in any order of rows.

    Ratings lie between 1 and 5, where a double prints with at most 16 decimals, so each
    counts with the shortest decimal that reads back as its double. Digits of the text that
    a double cannot hold are rounded away when it is parsed.
    """
    return F.sum(rating.cast("decimal(18,16)"))


def mean_rating(total: Column, count: Column) -> Column:
    """The exact sum divided by the count in double precision."""
    return total.cast("double") / count


def valid_rating(col: Column) -> Column:
    """True when :func:`parse_rating` gives a value; never null."""
    return parse_rating(col).isNotNull()


def format_double(col: Column) -> Column:
    """Print a double as the shortest decimal that reads back as the same value.

    Spark's string cast already produces the shortest round-trip form with at least
    one fractional digit (``5.0``, ``4.333333333333333``) for the 1-to-5 range used here.
    """
    return col.cast("double").cast("string")
