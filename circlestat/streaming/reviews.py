"""Streaming review queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlestat.functions.locality import DEFAULT_LOCALITY
from circlestat.functions.ratings import exact_sum, mean_rating
from circlestat.operators import ratings as rt
from circlestat.operators.joins import bounded_broadcast, semi_join
from circlestat.operators.periods import PERIOD_COST, rating_periods
from circlestat.plans.ingest import review_rejects, typed_reviews
from circlestat.sources.tables import BUSINESS_REVIEWS, REVIEW_LINES
from circlestat.streaming.tables import append_batch, keyed_sink, mark_batch, read_current


def file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def review_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream review rows (``business_reviews`` layout)."""
    return file_stream(spark, folder, BUSINESS_REVIEWS, file_glob, max_files_per_trigger)


def review_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream review text lines (``line_no, line``)."""
    return file_stream(spark, folder, REVIEW_LINES, file_glob, max_files_per_trigger)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_review_ingest(lines: DataFrame, table_out: str, quarantine_out: str,
                        checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two file-sink queries: valid lines to the review table, the rest to quarantine.

    Each keeps its own checkpoint and its sink's commit log, so each output holds every
    line exactly once after any number of restarts.
    """
    valid = (typed_reviews(lines).writeStream.format("parquet")
             .option("checkpointLocation", f"{checkpoint}/table").option("path", table_out))
    rejects = (review_rejects(lines).writeStream.format("parquet")
               .option("checkpointLocation", f"{checkpoint}/quarantine")
               .option("path", quarantine_out))
    return [_start(valid, available_now), _start(rejects, available_now)]


def start_avg_rating(reviews: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Keep ``(business_id, review_count, avg_rating)`` current in a keyed table.

    The state store holds one count and one sum per business; each batch publishes
    the businesses it changed.  No watermark: a row counts however late it is.
    """
    rated = rt.valid_reviews(reviews)
    sums = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), exact_sum(F.col("rating")).alias("rating_sum"))
    publish = sums.select("business_id", "review_count",
                          mean_rating(F.col("rating_sum"), F.col("review_count")).alias("avg_rating"))
    sink = keyed_sink(output, ["business_id"], ["review_count", "avg_rating"], compact_every)
    writer = (publish.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    return _start(writer, available_now)


def utc_month_start(ts: Column, session_time_zone: str) -> Column:
    """The first instant of the UTC calendar month of ``ts``, whatever the session zone."""
    wall = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.make_timestamp(F.year(wall), F.month(wall), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def start_monthly_avg_rating(reviews: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True,
                             compact_every: int = 100) -> StreamingQuery:
    """Keep ``(business_id, month, review_count, avg_rating)`` current.

    Late rows update the month they were posted in, however old; rows without a
    posting time are left out.
    """
    tz = reviews.sparkSession.conf.get("spark.sql.session.timeZone")
    rated = (rt.valid_reviews(reviews).filter(F.col("posted_at").isNotNull())
             .withColumn("month", utc_month_start(F.col("posted_at"), tz)))
    sums = rated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("review_count"), exact_sum(F.col("rating")).alias("rating_sum"))
    publish = sums.select("business_id", "month", "review_count",
                          mean_rating(F.col("rating_sum"), F.col("review_count")).alias("avg_rating"))
    sink = keyed_sink(output, ["business_id", "month"], ["review_count", "avg_rating"],
                      compact_every)
    writer = (publish.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    return _start(writer, available_now)


def start_rating_periods(reviews: DataFrame, output: str, checkpoint: str,
                         cost: float = PERIOD_COST, available_now: bool = True,
                         compact_every: int = 100) -> StreamingQuery:
    """Keep the periods in which each business was rated alike current.

    The state store holds a count and a sum for each business and UTC month. Each batch adds the
    months it changed to one keyed table and divides all months of their businesses anew, so late
    rows also correct earlier periods. A batch repeated after a stop writes the same rows again.
    """
    tz = reviews.sparkSession.conf.get("spark.sql.session.timeZone")
    rated = (rt.valid_reviews(reviews).filter(F.col("posted_at").isNotNull())
             .withColumn("month", utc_month_start(F.col("posted_at"), tz)))
    sums = rated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("review_count"), exact_sum(F.col("rating")).alias("rating_sum"))
    keys, values = ["business_id", "month"], ["review_count", "rating_sum"]
    add_months = keyed_sink(f"{output}/months", keys, values, compact_every)
    add_periods = keyed_sink(f"{output}/periods", ["business_id"], ["periods"], compact_every)

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_months(batch, batch_id)
        spark = batch.sparkSession
        changed = spark.read.parquet(f"{output}/months").where(F.col("batch_id") == batch_id)
        months = read_current(spark, f"{output}/months", keys, values, upto=batch_id)
        periods = rating_periods(semi_join(months, changed, "business_id"), cost)
        add_periods(periods.groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct(
            "period_start", "review_count", "avg_rating"))).alias("periods")), batch_id)

    writer = (sums.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start(writer, available_now)


def read_rating_periods(spark: SparkSession, output: str) -> DataFrame:
    """``(business_id, period_start, review_count, avg_rating)`` as last published."""
    current = read_current(spark, f"{output}/periods", ["business_id"], ["periods"])
    return current.select("business_id", F.inline("periods"))


def start_top_rated(reviews: DataFrame, listings: DataFrame, output: str, checkpoint: str,
                    k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Republish the ``k`` best-rated businesses with details after every batch.

    The aggregation runs in ``complete`` mode, so each batch sees the current average
    of every business (one row per business, far fewer than reviews) and can rank them;
    an average may fall, so the ranking cannot be kept from changed keys alone.
    """
    rated = rt.valid_reviews(reviews)
    sums = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), exact_sum(F.col("rating")).alias("rating_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        averages = batch.select("business_id",
                                mean_rating(F.col("rating_sum"), F.col("review_count")).alias("avg_rating"))
        top = rt.with_details(rt.top_by_rating(averages, k), listings)
        append_batch(top.coalesce(1), output, batch_id)
        mark_batch(batch.sparkSession, output, batch_id)

    writer = (sums.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start(writer, available_now)


def start_ratings_in_locality(reviews: DataFrame, listings: DataFrame, output: str,
                              checkpoint: str, locality: str = DEFAULT_LOCALITY,
                              available_now: bool = True) -> StreamingQuery:
    """Append ``(user_id, stars)`` of each new valid review of a business in the locality.

    The locality's business ids come from the fixed listing table once, at start; the
    stream joins them with a stream-static left semi join (broadcast when small).
    """
    ids = bounded_broadcast(rt.locality_business_ids(listings, locality))
    rated = rt.valid_reviews(reviews)
    local = rated.join(ids, "business_id", "left_semi").select(
        "user_id", F.col("rating").alias("stars"))
    writer = (local.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", output))
    return _start(writer, available_now)
