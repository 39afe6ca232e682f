"""Streaming queries run over the tables of a data folder until all rows are processed.

Each function starts its stream with an ``availableNow`` trigger, writing output and
checkpoint below ``spark.checkpoint.dir``, waits until every available file has been
processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circlestat.functions.locality import DEFAULT_LOCALITY
from circlestat.session import fresh_work_dir
from circlestat.sources.tables import load_table, stream_location
from circlestat.streaming import friends as sf
from circlestat.streaming import reviews as sr
from circlestat.streaming.tables import read_current, read_latest_batch


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def streaming_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``review_lines`` into the typed review table and its quarantine."""
    work = fresh_work_dir(spark, "streaming_review_ingest")
    lines = sr.review_line_stream(spark, *stream_location(spark, data_dir, "review_lines"))
    _await(sr.start_review_ingest(lines, f"{work}/table", f"{work}/quarantine",
                                  f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def streaming_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``business_reviews`` into the per-business rating table."""
    work = fresh_work_dir(spark, "streaming_avg_rating")
    reviews = sr.review_stream(spark, *stream_location(spark, data_dir, "business_reviews"))
    _await(sr.start_avg_rating(reviews, f"{work}/table", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/table", ["business_id"],
                        ["review_count", "avg_rating"])


def streaming_monthly_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``business_reviews`` into the per-business, per-month rating table."""
    work = fresh_work_dir(spark, "streaming_monthly_avg_rating")
    reviews = sr.review_stream(spark, *stream_location(spark, data_dir, "business_reviews"))
    _await(sr.start_monthly_avg_rating(reviews, f"{work}/table", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/table", ["business_id", "month"],
                        ["review_count", "avg_rating"])


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``business_reviews``; return since when each business has been rated as it is."""
    work = fresh_work_dir(spark, "rating_change_points")
    reviews = sr.review_stream(spark, *stream_location(spark, data_dir, "business_reviews"))
    _await(sr.start_rating_periods(reviews, f"{work}/out", f"{work}/checkpoint"))
    return sr.read_rating_periods(spark, f"{work}/out")


def streaming_top_rated_businesses(spark: SparkSession, data_dir: str,
                                   k: int = 10) -> DataFrame:
    """Stream ``business_reviews`` and return the last published top ``k``."""
    work = fresh_work_dir(spark, "streaming_top_rated_businesses")
    reviews = sr.review_stream(spark, *stream_location(spark, data_dir, "business_reviews"))
    listings = load_table(spark, data_dir, "business_listings")
    _await(sr.start_top_rated(reviews, listings, f"{work}/top", f"{work}/checkpoint", k))
    return read_latest_batch(spark, f"{work}/top")


def streaming_ratings_in_locality(spark: SparkSession, data_dir: str,
                                  locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Stream ``business_reviews`` and return every emitted ``(user_id, stars)`` row."""
    work = fresh_work_dir(spark, "streaming_ratings_in_locality")
    reviews = sr.review_stream(spark, *stream_location(spark, data_dir, "business_reviews"))
    listings = load_table(spark, data_dir, "business_listings")
    _await(sr.start_ratings_in_locality(reviews, listings, f"{work}/table",
                                        f"{work}/checkpoint", locality))
    return spark.read.parquet(f"{work}/table")


def streaming_mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``friend_lists`` and return the current mutual-friend counts."""
    work = fresh_work_dir(spark, "streaming_mutual_friend_counts")
    rows = sf.friend_list_stream(spark, *stream_location(spark, data_dir, "friend_lists"))
    _await(sf.start_mutual_friend_counts(rows, f"{work}/out", f"{work}/checkpoint"))
    return sf.read_mutual_friend_counts(spark, f"{work}/out")


def streaming_top_mutual_friend_pairs(spark: SparkSession, data_dir: str,
                                      k: int = 10) -> DataFrame:
    """Stream ``friend_lists`` and return the last published ``k`` pairs."""
    work = fresh_work_dir(spark, "streaming_top_mutual_friend_pairs")
    rows = sf.friend_list_stream(spark, *stream_location(spark, data_dir, "friend_lists"))
    _await(sf.start_top_pairs(rows, f"{work}/out", f"{work}/checkpoint", k))
    return read_latest_batch(spark, f"{work}/out/top")
