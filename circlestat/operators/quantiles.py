"""Rating quantiles by region and month that roll up to whole regions and to everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlestat.operators.ratings import valid_reviews
from circlestat.session import cut_lineage

# Size of a sketch; its quantiles are off by about 0.3% of the ranks, merged or not.
SKETCH_K = 1000
QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def region_of(address: Column) -> Column:
    """The upper-cased letters after the last comma and white space (``CA``), or empty text."""
    return F.coalesce(F.upper(F.regexp_extract(address, r",\s*(\p{L}*)[^,]*\z", 1)), F.lit(""))


def _spread(groups: DataFrame, region: Column, month: Column) -> DataFrame:
    """The quantiles of the groups that ``region`` and ``month`` name, from merged sketches."""
    merged = groups.groupBy(region.alias("region"), month.alias("month")).agg(
        F.sum("review_count").alias("review_count"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    return merged.select("region", "month", "review_count", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def rating_quantiles(reviews: DataFrame, listings: DataFrame, month: Column) -> DataFrame:
    """``(region, month, review_count, p10, median, p90)`` by region and month, region, and all.

    Every review is read once, into one sketch for each region and month; the higher levels
    merge those sketches. ``month`` computes the month of a review. Reviews without a valid
    rating or a posting time are left out. The region is that of the business's smallest
    address, or empty. ``month`` is null for whole regions, and both are null for everything.
    """
    regions = listings.groupBy("business_id").agg(F.min("full_address").alias("address")).select(
        "business_id", region_of(F.col("address")).alias("region"))
    # Sketched by business first, so that a much-reviewed one joins as one row a month.
    by_business = (valid_reviews(reviews).where("posted_at is not null")
                   .groupBy("business_id", month.alias("month"))
                   .agg(F.count("*").alias("review_count"),
                        F.kll_sketch_agg_double("rating", SKETCH_K).alias("sketch")))
    known = by_business.join(regions, "business_id", "left").withColumn(
        "region", F.coalesce("region", F.lit("")))
    groups = cut_lineage(known.groupBy("region", "month").agg(
        F.sum("review_count").alias("review_count"),
        F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")))
    no_region, no_month = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    # Without any review there is no group for everything either.
    return (_spread(groups, F.col("region"), F.col("month"))
            .unionByName(_spread(groups, F.col("region"), no_month))
            .unionByName(_spread(groups, no_region, no_month)))
