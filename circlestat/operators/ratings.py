"""Ratings, rankings and business details.

Reviews are pre-aggregated per business (with Spark's map-side partial aggregation)
before anything is joined, and rankings cut to ``k`` rows before they meet the listing
table, so the hot business that holds a large share of all reviews never reaches a join
as more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.functions.locality import DEFAULT_LOCALITY, address_matches
from circlestat.functions.ratings import exact_sum, mean_rating, parse_rating
from circlestat.operators.joins import DEFAULT_BROADCAST_ROWS, semi_join


def with_rating(reviews: DataFrame) -> DataFrame:
    """Add ``rating``, the usable value of ``stars`` as a double, or null."""
    return reviews.withColumn("rating", parse_rating(F.col("stars")))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with a usable rating, with the parsed ``rating`` column."""
    return with_rating(reviews).filter(F.col("rating").isNotNull())


def invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose rating is null or unusable, all columns as given."""
    return with_rating(reviews).filter(F.col("rating").isNull()).drop("rating")


def average_ratings(rated: DataFrame, rating_col: str = "rating") -> DataFrame:
    """``(business_id, review_count, avg_rating)`` over rows with a usable rating.

    The mean is the exact sum divided by the count in double precision, unrounded; every
    row counts, repeats included.
    """
    return rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        mean_rating(exact_sum(F.col(rating_col)), F.count(F.lit(1))).alias("avg_rating"))


def top_by_rating(averages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best averages; ties go to the larger ``business_id``.

    Planned as a per-partition top-k plus a merge of ``k`` rows per partition.
    """
    return averages.orderBy(F.desc("avg_rating"), F.desc("business_id")).limit(k)


def first_details(listings: DataFrame) -> DataFrame:
    """One row per business: the smallest ``(full_address, categories)``, nulls first.

    Repeated and conflicting listing rows collapse deterministically; the aggregation
    has a partial step, so a business with many rows is reduced before the shuffle.
    """
    picked = listings.groupBy("business_id").agg(
        F.min(F.struct("full_address", "categories")).alias("d"))
    return picked.select("business_id", "d.full_address", "d.categories")


def with_details(ranked: DataFrame, listings: DataFrame) -> DataFrame:
    """Join at most ``k`` ranked businesses to their first listing row.

    The ranked side is bounded by ``k`` and is broadcast; listing rows of other
    businesses are dropped before the detail aggregation.  A ranked business without a
    listing row is dropped, not replaced.  The at most ``k`` result rows are put in
    rank order in one partition, which needs no range shuffle.
    """
    ids = F.broadcast(ranked.select("business_id"))
    details = first_details(listings.join(ids, "business_id", "left_semi"))
    return (F.broadcast(ranked).join(details, "business_id")
            .select("business_id", "full_address", "categories", "avg_rating")
            .coalesce(1)
            .sortWithinPartitions(F.desc("avg_rating"), F.desc("business_id")))


def top_rated_with_details(reviews: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses with their address and categories.

    The cut to ``k`` comes before the join with the listings, as in the two-step job:
    a winner without listing rows leaves fewer than ``k`` rows.
    """
    ranked = top_by_rating(average_ratings(valid_reviews(reviews)), k)
    return with_details(ranked, listings)


def locality_listings(listings: DataFrame, locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Listing rows whose address contains the locality."""
    return listings.filter(address_matches(F.col("full_address"), locality))


def locality_business_ids(listings: DataFrame, locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Distinct ids of businesses with at least one matching listing row."""
    return locality_listings(listings, locality).select("business_id").distinct()


def reviews_in_locality(reviews: DataFrame, listings: DataFrame,
                        locality: str = DEFAULT_LOCALITY,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Valid reviews of businesses in the locality, never multiplied by listing rows."""
    rated = valid_reviews(reviews)
    ids = locality_listings(listings, locality).select("business_id")
    return semi_join(rated, ids, "business_id", max_broadcast_rows).select(*rated.columns)


def ratings_in_locality(reviews: DataFrame, listings: DataFrame,
                        locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """``(user_id, stars)`` of every valid review of a business in the locality."""
    return reviews_in_locality(reviews, listings, locality).select(
        "user_id", F.col("rating").alias("stars"))


def locality_averages(reviews: DataFrame, listings: DataFrame,
                      locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """``(business_id, review_count, avg_rating)`` of every business in the locality."""
    return average_ratings(reviews_in_locality(reviews, listings, locality))


def top_rated_in_locality(reviews: DataFrame, listings: DataFrame,
                          locality: str = DEFAULT_LOCALITY, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses of a locality, with details from matching rows."""
    ranked = top_by_rating(locality_averages(reviews, listings, locality), k)
    return with_details(ranked, locality_listings(listings, locality))


def ratings_by_user(user_ratings: DataFrame) -> DataFrame:
    """Per non-null user: ``review_count`` and the ``ratings`` sorted ascending."""
    return (user_ratings.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.array_sort(F.collect_list("stars")).alias("ratings")))


def listed_reviews(reviews: DataFrame, listings: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Review rows whose business has a listing row, each kept once."""
    return semi_join(reviews, listings.select("business_id"), "business_id",
                     max_broadcast_rows).select(*reviews.columns)


def rated_with_details(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Every listed business with a valid rating: details, count and mean."""
    averages = average_ratings(valid_reviews(reviews))
    return averages.join(first_details(listings), "business_id").select(
        "business_id", "full_address", "categories", "review_count", "avg_rating")


def conflicting_listings(listings: DataFrame) -> DataFrame:
    """Businesses whose rows hold more than one distinct ``(full_address, categories)``.

    Nulls count as a value of their own.  Rows are first counted per variant, so the
    second aggregation sees one row per variant.
    """
    variants = listings.groupBy("business_id", "full_address", "categories").agg(
        F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .filter(F.col("variants") > 1))


def unlisted_reviewed(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Businesses with valid ratings but no listing row: ``business_id, review_count``."""
    counts = average_ratings(valid_reviews(reviews)).select("business_id", "review_count")
    return counts.join(listings.select("business_id").distinct(), "business_id", "left_anti")
