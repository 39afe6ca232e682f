"""Text cleaning for delimited input lines.

Patterns anchor on ``\\A`` and ``\\z`` rather than ``^`` and ``$``: in Java regular
expressions ``$`` also matches before a final line terminator, so ``"12\\r"`` would
pass a ``^[0-9]+$`` test and ``\\r$`` would remove two carriage returns from ``"a\\r\\r"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces and control characters: every code point from U+0000 up to and including U+0020.
_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))


def drop_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(col, r"\r\z", "")


def strip_controls(col: Column) -> Column:
    """Trim spaces and control characters from both ends (a character trim, no regex)."""
    return F.trim(col, F.lit(_SPACE_AND_CONTROLS))


def split_fields(col: Column, delimiter: str, trim: bool = False) -> Column:
    """Split on a literal delimiter, keeping empty fields (also trailing ones)."""
    parts = F.split(col, _regex_literal(delimiter), -1)
    if trim:
        parts = F.transform(parts, strip_controls)
    return parts


def is_ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(r"\A[0-9]+\z"), F.lit(False))


def _regex_literal(text: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)
