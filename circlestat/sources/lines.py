"""Parsers for the three delimited text formats.

Every parser takes a DataFrame of ``(line_no, line)`` and returns one row per line with
the parsed fields and a ``reason`` column that is null for usable lines.  Callers split
that into the clean table and the quarantine table, so a malformed line never stops a job
and never disappears silently.

* friendship lines: ``user<TAB>f1,f2,...``
* review lines: ``review_id::user_id::business_id::stars``
* business lines: ``business_id::full_address::categories``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.functions.ratings import parse_rating
from circlestat.functions.text import drop_trailing_cr, is_ascii_digits, split_fields


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Lines of a file as ``(line_no, line)``.

    ``fmt="parquet"`` reads a table that already holds ``line_no`` and ``line``.
    ``fmt="text"`` reads plain text; ``line_no`` is then a unique id that follows the
    order of lines within each input split, not a global position.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select("line_no", "line")
    if fmt == "text":
        return (spark.read.text(path)
                .select(F.monotonically_increasing_id().alias("line_no"),
                        F.col("value").alias("line")))
    raise ValueError(f"unknown line format: {fmt}")


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Parse friendship lines into ``(line_no, line, user_id, friends, reason)``.

    One carriage return is dropped from the end, then the line splits at tabs: field 1
    is the user, field 2 a comma-separated list, later fields are ignored.  IDs are
    kept exactly as written.  ``friends`` holds the raw list entries, empty strings
    included, and is empty when there is no second field.  ``reason`` is ``blank`` for an
    empty line and ``bad_user`` when the user field is not ASCII digits.
    """
    body = drop_trailing_cr(F.col("line"))
    # At most three parts: user, list, and the ignored rest (never split further).
    fields = F.split(body, "\t", 3)
    user = F.get(fields, 0)
    friends = F.when(F.size(fields) >= 2, split_fields(F.get(fields, 1), ",")) \
        .otherwise(F.array().cast("array<string>"))
    reason = (F.when(body == "", F.lit("blank"))
              .when(~is_ascii_digits(user), F.lit("bad_user")))
    return lines.select("line_no", "line", user.alias("user_id"),
                        friends.alias("friends"), reason.alias("reason"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse review lines into typed columns and a rejection reason.

    Fields are split at ``::`` and trimmed of spaces and control characters; a fifth or
    later field is ignored.  Reasons, first match wins: ``short`` (fewer than four
    fields), ``empty_id`` (an empty review, user or business id), ``bad_rating`` (not a
    plain decimal from 1 to 5).
    """
    fields = split_fields(drop_trailing_cr(F.col("line")), "::", trim=True)
    review_id, user_id, business_id = (F.get(fields, i) for i in range(3))
    stars = parse_rating(F.get(fields, 3))
    reason = (F.when(F.size(fields) < 4, F.lit("short"))
              .when((review_id == "") | (user_id == "") | (business_id == ""),
                    F.lit("empty_id"))
              .when(stars.isNull(), F.lit("bad_rating")))
    return lines.select("line_no", "line", review_id.alias("review_id"),
                        user_id.alias("user_id"), business_id.alias("business_id"),
                        stars.alias("stars"), reason.alias("reason"))


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Parse business lines into ``business_id, full_address, categories`` and a reason.

    Fields are split at ``::`` and trimmed.  A missing categories field reads as empty
    text and a fourth field is dropped (a ``::`` inside an address shifts the address
    as the file says).  Reasons: ``short`` (fewer than two fields) and ``empty_id``.
    Quotes and ``|`` are ordinary characters.
    """
    fields = split_fields(drop_trailing_cr(F.col("line")), "::", trim=True)
    business_id = F.get(fields, 0)
    reason = (F.when(F.size(fields) < 2, F.lit("short"))
              .when(business_id == "", F.lit("empty_id")))
    return lines.select("line_no", "line", business_id.alias("business_id"),
                        F.get(fields, 1).alias("full_address"),
                        F.coalesce(F.get(fields, 2), F.lit("")).alias("categories"),
                        reason.alias("reason"))


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    """The usable rows of a parsed-lines frame, with the given columns."""
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of a parsed-lines frame: ``line_no, line, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def _apply_policy(parsed: DataFrame, columns: tuple[str, ...], on_malformed: str) -> DataFrame:
    if on_malformed == "drop":
        return accepted(parsed, *columns)
    if on_malformed == "fail":
        # A filter keeps the check in the plan even though ``reason`` is not selected.
        message = F.concat(F.lit("malformed line "), F.col("line_no").cast("string"),
                           F.lit(": "), F.col("reason"))
        checked = parsed.filter(F.when(F.col("reason").isNull(), F.lit(True))
                                .otherwise(F.raise_error(message).cast("boolean")))
        return checked.select(*columns)
    raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def read_adjacency(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Friendship lines as raw ``(user_id, friends)`` rows; unusable lines are skipped.

    Repeated users are not merged here; :func:`circlestat.operators.friends.friend_sets`
    merges them into one clean set per user.
    """
    return accepted(parse_friend_lines(read_lines(spark, path, fmt)), "user_id", "friends")


def read_reviews(spark: SparkSession, path: str, fmt: str = "text",
                 on_malformed: str = "drop") -> DataFrame:
    """Review lines as ``line_no, review_id, user_id, business_id, stars`` (a double).

    ``on_malformed="drop"`` leaves out invalid lines (the ingest job keeps them in a
    quarantine table instead); ``"fail"`` stops the job at the first one it meets.
    """
    return _apply_policy(parse_review_lines(read_lines(spark, path, fmt)),
                         ("line_no", "review_id", "user_id", "business_id", "stars"),
                         on_malformed)


def read_businesses(spark: SparkSession, path: str, fmt: str = "text",
                    on_malformed: str = "drop") -> DataFrame:
    """Business lines as ``line_no, business_id, full_address, categories``."""
    return _apply_policy(parse_business_lines(read_lines(spark, path, fmt)),
                         ("line_no", "business_id", "full_address", "categories"),
                         on_malformed)
