"""Business-review queries over ``business_reviews`` and ``business_listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.functions.locality import DEFAULT_LOCALITY
from circlestat.operators import coordination, quantiles
from circlestat.operators import ratings as rt
from circlestat.operators.overlaps import similar_owners
from circlestat.session import cut_lineage
from circlestat.sources.tables import load_table
from circlestat.streaming.reviews import utc_month_start


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "business_reviews")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "business_listings").select(
        "business_id", "full_address", "categories")


def avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and number of valid ratings of every reviewed business."""
    return rt.average_ratings(rt.valid_reviews(_reviews(spark, data_dir)))


def top_rated_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings with address and categories."""
    return rt.top_rated_with_details(_reviews(spark, data_dir), _listings(spark, data_dir), k)


def ratings_in_locality(spark: SparkSession, data_dir: str,
                        locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """User and rating of every valid review of a business in the locality."""
    return rt.ratings_in_locality(_reviews(spark, data_dir), _listings(spark, data_dir),
                                  locality)


def top_rated_in_locality(spark: SparkSession, data_dir: str,
                          locality: str = DEFAULT_LOCALITY, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses of a locality."""
    return rt.top_rated_in_locality(_reviews(spark, data_dir), _listings(spark, data_dir),
                                    locality, k)


def locality_businesses(spark: SparkSession, data_dir: str,
                        locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Distinct ids of businesses with a listing row in the locality."""
    return rt.locality_business_ids(_listings(spark, data_dir), locality)


def locality_business_ratings(spark: SparkSession, data_dir: str,
                              locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Mean rating of every business in the locality, not cut to a top k."""
    return rt.locality_averages(_reviews(spark, data_dir), _listings(spark, data_dir),
                                locality)


def locality_ratings_by_user(spark: SparkSession, data_dir: str,
                             locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Ratings in the locality grouped per user, sorted ascending."""
    return rt.ratings_by_user(ratings_in_locality(spark, data_dir, locality))


def listed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows of businesses that have a listing, each kept once."""
    return rt.listed_reviews(_reviews(spark, data_dir), _listings(spark, data_dir))


def business_ratings_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed, reviewed business with details, rating count and mean."""
    return rt.rated_with_details(_reviews(spark, data_dir), _listings(spark, data_dir))


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic listing row per business."""
    return rt.first_details(_listings(spark, data_dir))


def conflicting_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose listing rows disagree."""
    return rt.conflicting_listings(_listings(spark, data_dir))


def unlisted_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed businesses without a listing row."""
    return rt.unlisted_reviewed(_reviews(spark, data_dir), _listings(spark, data_dir))


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose rating cannot be used."""
    return rt.invalid_reviews(_reviews(spark, data_dir))


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each business, the ``k`` others whose reviewers overlap most with its own."""
    reviewers = (_reviews(spark, data_dir).where("user_id is not null")
                 .select(F.col("business_id").alias("owner"), F.col("user_id").alias("member"))
                 .distinct())
    return similar_owners(cut_lineage(reviewers), k).toDF(
        "business_id", "rank", "similar_id", "shared_reviewers", "similarity")


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviewers who keep reviewing the same businesses within a week of each other."""
    return coordination.coordinated_reviewers(_reviews(spark, data_dir))


def rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of ratings by region and UTC month, by whole region, and over everything."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return quantiles.rating_quantiles(_reviews(spark, data_dir), _listings(spark, data_dir),
                                      utc_month_start(F.col("posted_at"), zone))
