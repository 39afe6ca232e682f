"""Places that are listed twice under different ids, although an address is misspelt.

Two listings are the same place if their categories agree and one address becomes the other by at
most three edits: enough for a missing letter and two that are swapped. Case does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters inserted, removed or replaced between two addresses of one place.
MOST_EDITS = 3
# Shorter addresses must agree in full, as three edits would make too many of them alike.
LEAST_LENGTH = 9


def _numbers(first: Column | int, last: Column | int) -> Column:
    """The whole numbers from ``first`` to ``last`` as an array, empty if there are none."""
    first, last = (F.lit(c) if isinstance(c, int) else c for c in (first, last))
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(F.array().cast("array<int>"))


def _key(length: str, text: Column) -> Column:
    return F.xxhash64("categories", length, "piece", text)


def _pieces(places: DataFrame) -> DataFrame:
    """Each address cut into one piece more than the edits, so that one piece stays whole."""
    start, end = (F.floor((F.col("piece") + i) * F.col("length") / (MOST_EDITS + 1)) for i in (0, 1))
    return (places.withColumn("piece", F.explode(_numbers(0, MOST_EDITS)))
            .withColumn("key", _key("length", F.substring("address", start + 1, end - start))))


def _places_of_pieces(places: DataFrame) -> DataFrame:
    """Each address with every text that may be a whole piece of one as long or shorter.

    Edits before a piece shift it, and those after it must make up for the rest of the difference
    in length, which leaves few places to look at.
    """
    before, after = F.col("piece"), MOST_EDITS - F.col("piece")
    longer = F.col("length") - F.col("other")
    start, end = (F.floor((F.col("piece") + i) * F.col("other") / (MOST_EDITS + 1)) for i in (0, 1))
    first = F.greatest(start - before, start + longer - after, F.lit(0))
    last = F.least(start + before, start + longer + after, F.col("length") - (end - start))
    return (places
            .withColumn("other", F.explode(_numbers(F.greatest(F.lit(1), F.col("length") - MOST_EDITS), F.col("length"))))
            .withColumn("piece", F.explode(_numbers(0, MOST_EDITS)))
            .withColumn("at", F.explode(_numbers(first, last)))
            .withColumn("key", _key("other", F.substring("address", F.col("at") + 1, end - start))))


def duplicate_places(listings: DataFrame) -> DataFrame:
    """``(business_a, business_b)``, a < b, for every two listings of the same place.

    ``listings (business_id, full_address, categories)`` has one row for each business. Those
    with a null or blank address are paired with none; null categories agree with each other.
    Ids play no part in the judgement.

    No pair within the edits is missed: only listings that share a piece of their addresses at a
    fitting place, and their categories, are compared. Adaptive execution splits the join where
    very many do.
    """
    places = listings.where(F.trim("full_address") != "").select(
        "business_id", "categories", F.lower(F.upper("full_address")).alias("address")
    ).withColumn("length", F.length("address"))
    short = _pieces(places).select(
        "key", *[F.col(c).alias(f"{c}_s") for c in ("business_id", "categories", "address", "length")])
    edits = F.levenshtein("address", "address_s", MOST_EDITS)
    allowed = F.when(F.col("length_s") < LEAST_LENGTH, 0).otherwise(MOST_EDITS)
    same = (F.col("categories").eqNullSafe(F.col("categories_s"))
            & ((F.col("length") > F.col("length_s")) | (F.col("business_id") > F.col("business_id_s")))
            & edits.between(0, allowed))
    return _places_of_pieces(places).join(short, "key").where(same).select(
        F.least("business_id", "business_id_s").alias("business_a"),
        F.greatest("business_id", "business_id_s").alias("business_b")).distinct()


def pair_quality(found: DataFrame, known: DataFrame) -> DataFrame:
    """One row ``(found_share, wrong_share)``: known pairs that were found, found ones not known.

    Both take distinct pairs ``(business_a, business_b)``. A share of nothing is null.
    """
    both = found.withColumn("found", F.lit(1)).join(
        known.withColumn("known", F.lit(1)), ["business_a", "business_b"], "full")
    hits = F.count(F.when(F.col("found") == F.col("known"), 1))
    return both.agg(F.try_divide(hits, F.count("known")).alias("found_share"),
                    F.try_divide(F.count("found") - hits, F.count("found")).alias("wrong_share"))
