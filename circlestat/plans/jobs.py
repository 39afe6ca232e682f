"""Command-line jobs: delimited text in, tab-separated text folders out.

Every ``run_*`` function takes its input and output paths as arguments, refuses an
output folder that already exists and produces the same bytes when rerun.  Input
``fmt`` is ``"text"`` for plain text files or ``"parquet"`` for a table of
``(line_no, line)``.  The functions without the ``run_`` prefix run the job on the
tables of a data folder, writing below ``spark.checkpoint.dir``, and return what the job
wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlestat.functions.locality import DEFAULT_LOCALITY, address_matches
from circlestat.functions.ratings import format_double
from circlestat.operators import friends as fr
from circlestat.operators import mutual as mu
from circlestat.operators import ratings as rt
from circlestat.operators.changes import friendship_changes
from circlestat.operators.joins import semi_join
from circlestat.operators.offsets import PENALTY, fit_offsets
from circlestat.operators.recommendations import recommend_friends
from circlestat.operators.tastes import held_out_error, learn_tastes, recommend_businesses
from circlestat.plans.ingest import typed_businesses, typed_reviews
from circlestat.session import fresh_work_dir
from circlestat.sources.lines import accepted, parse_friend_lines, read_lines, rejected
from circlestat.sources.merged import merge_load, read_merged
from circlestat.sources.outputs import write_outputs
from circlestat.sources.tables import load_table, table_path
from circlestat.sources.text_io import (
    read_staged_averages, read_text_lines, staged_average_lines, tab_joined, write_text,
)


# ---------------------------------------------------------------- line formats

def pair_key(a: Column, b: Column) -> Column:
    """The ``a,b`` key of a pair."""
    return F.concat_ws(",", a, b)


def mutual_friend_lines(lists: DataFrame) -> DataFrame:
    """``a,b<TAB>m1,m2,...``; a pair without mutual friends ends in the tab."""
    return lists.select(F.concat(pair_key(F.col("user_a"), F.col("user_b")), F.lit("\t"),
                                 F.array_join("mutual_friends", ",")).alias("line"))


def ranked_count_lines(top: DataFrame) -> DataFrame:
    """``rank, a,b<TAB>count`` for at most ``k`` rows ordered by rank."""
    order = Window.orderBy(F.desc("mutual_count"), "user_a", "user_b")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.concat(pair_key(F.col("user_a"), F.col("user_b")), F.lit("\t"),
                 F.col("mutual_count").cast("string")).alias("line"))


def adjacency_lines(sets: DataFrame) -> DataFrame:
    """``user<TAB>f1,f2,...``; a user with an empty set ends in the tab."""
    return sets.select(F.concat(F.col("user_id"), F.lit("\t"),
                                F.array_join("friends", ",")).alias("line"))


def detail_lines(ranked: DataFrame) -> DataFrame:
    """``id<TAB>address<TAB>categories<TAB>avg`` with ``business_id`` kept for sorting."""
    return ranked.select("business_id", tab_joined(
        F.col("business_id"), F.col("full_address"), F.col("categories"),
        format_double(F.col("avg_rating"))).alias("line"))


# ---------------------------------------------------------------- friendship jobs

def _friend_rows(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    return accepted(parse_friend_lines(read_lines(spark, source, fmt)), "user_id", "friends")


def run_mutual_friends_job(spark: SparkSession, source: str, output: str,
                           user_a: str, user_b: str, fmt: str = "text") -> None:
    """Write the mutual friends of two users as one line, or nothing if not a pair."""
    lists = mu.mutual_friends_of_two(_friend_rows(spark, source, fmt), user_a, user_b)
    write_text(mutual_friend_lines(lists), output)


def run_mutual_friends_of_user_job(spark: SparkSession, source: str, output: str, user: str,
                                   fmt: str = "text") -> None:
    """Write one line for each reciprocal friend of a user, with the friends they share."""
    edges = fr.friend_edges(_friend_rows(spark, source, fmt))
    write_text(mutual_friend_lines(mu.mutual_friends_with_all(edges, user)), output)


def run_mutual_friends_batch_job(spark: SparkSession, source: str, requests: DataFrame,
                                 output: str, fmt: str = "text") -> None:
    """Write one line per distinct requested reciprocal pair, in a single pass."""
    edges = fr.friend_edges(_friend_rows(spark, source, fmt))
    lists = mu.mutual_friends_for_requests(requests.select("user_a", "user_b"), edges)
    write_text(mutual_friend_lines(lists), output)


def run_top_mutual_friend_pairs_job(spark: SparkSession, source: str, output: str,
                                    k: int = 10, fmt: str = "text") -> None:
    """Write the ``k`` pairs with the most mutual friends, in rank order, one file."""
    rows = _friend_rows(spark, source, fmt)
    counts = mu.all_mutual_friend_counts(fr.friend_edges(rows), hot=fr.hot_users_of_lists(rows))
    top = mu.top_pairs(counts, k)
    lines = ranked_count_lines(top).coalesce(1).sortWithinPartitions("rank").select("line")
    write_text(lines, output)


def run_friend_recommendations_job(spark: SparkSession, source: str, output: str, k: int = 10,
                                   fmt: str = "text") -> None:
    """Write ``user<TAB>c1,c2,...``: up to ``k`` users to suggest to each user, best first."""
    best = recommend_friends(fr.friend_edges(_friend_rows(spark, source, fmt)), k)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "candidate")))["candidate"]
    write_text(best.groupBy("user_id").agg(F.array_join(ranked, ",").alias("candidates"))
               .select(F.concat_ws("\t", "user_id", "candidates").alias("line")), output)


def run_adjacency_export(friend_lists: DataFrame, output: str) -> None:
    """Write merged friend sets as friendship lines that read back to the same sets."""
    write_text(adjacency_lines(fr.friend_sets(friend_lists)), output)


def run_mutual_friends_text(friend_lists: DataFrame, output: str) -> None:
    """Write the mutual friends of every reciprocal pair as ``a,b<TAB>list`` lines."""
    lists = mu.all_mutual_friend_lists(fr.friend_edges(friend_lists),
                                       hot=fr.hot_users_of_lists(friend_lists))
    write_text(mutual_friend_lines(lists), output)


# ---------------------------------------------------------------- review jobs

def _valid_review_lines(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    return typed_reviews(read_lines(spark, source, fmt)).withColumnRenamed("stars", "rating")


def _business_rows(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    return typed_businesses(read_lines(spark, source, fmt))


def run_avg_ratings_staging(spark: SparkSession, reviews_source: str, output: str,
                            fmt: str = "text") -> None:
    """Write ``business_id<TAB>avg`` for every business with a valid review line."""
    averages = rt.average_ratings(_valid_review_lines(spark, reviews_source, fmt))
    write_text(staged_average_lines(averages), output)


def run_top_rated_businesses_job(spark: SparkSession, reviews_source: str,
                                 businesses_source: str, staging: str, output: str,
                                 k: int = 10, fmt: str = "text") -> None:
    """Two steps: stage the ``k`` best averages, then add details from the business file.

    The detail step starts only after the staging write has succeeded (a failed write
    raises).  Winners without a business line are dropped, not replaced.  The output
    is sorted by business id.
    """
    averages = rt.average_ratings(_valid_review_lines(spark, reviews_source, fmt))
    write_text(staged_average_lines(rt.top_by_rating(averages, k)).coalesce(1), staging)

    staged = read_staged_averages(spark, staging)
    ranked = rt.with_details(staged, _business_rows(spark, businesses_source, fmt))
    lines = detail_lines(ranked).coalesce(1).sortWithinPartitions("business_id")
    write_text(lines.select("line"), output)


def run_top_rated_in_locality_job(spark: SparkSession, reviews_source: str,
                                  businesses_source: str, output: str,
                                  locality: str = DEFAULT_LOCALITY, k: int = 10,
                                  fmt: str = "text") -> None:
    """Write the ``k`` best-rated businesses of a locality with details, by business id."""
    reviews = _valid_review_lines(spark, reviews_source, fmt)
    listings = _business_rows(spark, businesses_source, fmt)
    local = rt.locality_listings(listings, locality)
    averages = rt.average_ratings(semi_join(reviews, local.select("business_id"),
                                            "business_id"))
    ranked = rt.with_details(rt.top_by_rating(averages, k), local)
    lines = detail_lines(ranked).coalesce(1).sortWithinPartitions("business_id")
    write_text(lines.select("line"), output)


def run_ratings_in_locality_job(spark: SparkSession, reviews_source: str,
                                businesses_source: str, output: str,
                                locality: str = DEFAULT_LOCALITY, fmt: str = "text") -> None:
    """Write ``user_id<TAB>rating`` for every valid review of a business in the locality.

    The output is globally sorted by user.  The sort also uses the rating and line
    number, so the range partitioner can split a user with very many reviews across
    several tasks.
    """
    reviews = _valid_review_lines(spark, reviews_source, fmt)
    listings = _business_rows(spark, businesses_source, fmt)
    ids = listings.filter(address_matches(F.col("full_address"), locality)).select("business_id")
    local = semi_join(reviews, ids, "business_id")
    lines = (local.orderBy("user_id", "rating", "line_no")
             .select(F.concat_ws("\t", F.col("user_id"), format_double(F.col("rating")))
                     .alias("line")))
    write_text(lines, output)


# The current row of a review is the last one posted; ties go to the greatest of these columns.
REVIEW_ORDER = ["posted_at", "business_id", "user_id", "stars"]


def run_review_merge_job(reviews: DataFrame, table: str) -> None:
    """Merge arriving reviews into a table with one current row for each review.

    Loading rows again, and loading them in another order, changes nothing.
    """
    merge_load(reviews.select("review_id", "user_id", "business_id", "stars", "posted_at"),
               table, "review_id", REVIEW_ORDER)


def read_merged_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every review in a table of :func:`run_review_merge_job`."""
    return read_merged(spark, table, "review_id", REVIEW_ORDER)


def run_friendship_changes_job(spark: SparkSession, loaded: DataFrame, source: str, output: str,
                               fmt: str = "text") -> None:
    """Compare the friendship file ``source`` with the friend lists loaded before.

    ``<output>/changes`` holds each friend pair that appeared, ended or changed its number of
    mutual friends, and ``<output>/quarantine`` the lines of the file that can't be read.
    """
    parsed = parse_friend_lines(read_lines(spark, source, fmt))
    write_outputs(spark, [
        (f"{output}/quarantine", lambda: rejected(parsed)),
        (f"{output}/changes",
         lambda: friendship_changes(loaded, accepted(parsed, "user_id", "friends")))])


def run_business_recommendations_job(reviews: DataFrame, output: str, k: int = 10) -> None:
    """Write the ``k`` businesses that each reviewer should rate highest, of those not reviewed.

    ``<output>/recommendations`` is the table. ``<output>/error`` has one row that tells how far
    predictions of the latest tenth of ratings are off, beside always predicting the mean.
    """
    by_user = reviews.where("user_id is not null")
    rated = rt.valid_reviews(by_user).select("user_id", "business_id", "rating", "posted_at")
    write_outputs(reviews.sparkSession, [
        (f"{output}/error", lambda: held_out_error(rated)),
        (f"{output}/recommendations",
         lambda: recommend_businesses(learn_tastes(rated), by_user, k))])


def run_fair_ranking_job(reviews: DataFrame, listings: DataFrame, output: str,
                         penalty: float = PENALTY) -> None:
    """Rank businesses by a rating that few ratings and harsh or generous reviewers don't distort.

    ``<output>/ranking`` holds every rated business, best first, with its details where it has a
    listing, and ``<output>/reviewers`` how far each reviewer departs from others.
    """
    fitted = fit_offsets(rt.valid_reviews(reviews), penalty)
    ranking = (fitted.businesses.join(rt.first_details(listings), "business_id", "left")
               .select("business_id", "full_address", "categories", "review_count",
                       (F.col("offset") + fitted.mean).alias("adjusted_rating")))
    write_outputs(reviews.sparkSession, [
        (f"{output}/reviewers", lambda: fitted.users),
        (f"{output}/ranking", lambda: ranking.orderBy(F.desc("adjusted_rating"), "business_id"))])


# ---------------------------------------------------------------- runs over a data folder

def mutual_friends_job(spark: SparkSession, data_dir: str,
                       user_a: str = "0", user_b: str = "4") -> DataFrame:
    """Run the two-user job on ``friend_lines``; return the line it wrote (if any)."""
    out = fresh_work_dir(spark, "mutual_friends_job")
    run_mutual_friends_job(spark, table_path(data_dir, "friend_lines"), out, user_a, user_b,
                           fmt="parquet")
    return read_text_lines(spark, out)


def mutual_friends_of_user_job(spark: SparkSession, data_dir: str,
                               user: str = "0") -> DataFrame:
    """Run the one-user job on ``friend_lines``; return its lines."""
    out = fresh_work_dir(spark, "mutual_friends_of_user_job")
    run_mutual_friends_of_user_job(spark, table_path(data_dir, "friend_lines"), out, user,
                                   fmt="parquet")
    return read_text_lines(spark, out)


def mutual_friends_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for every pair in ``pair_requests``; return its lines."""
    out = fresh_work_dir(spark, "mutual_friends_batch_job")
    requests = load_table(spark, data_dir, "pair_requests")
    run_mutual_friends_batch_job(spark, table_path(data_dir, "friend_lines"), requests, out,
                                 fmt="parquet")
    return read_text_lines(spark, out)


def top_mutual_friend_pairs_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run the top-pairs job on ``friend_lines``; return ``rank`` and each line in file order."""
    out = fresh_work_dir(spark, "top_mutual_friend_pairs_job")
    run_top_mutual_friend_pairs_job(spark, table_path(data_dir, "friend_lines"), out, k,
                                    fmt="parquet")
    lines = read_text_lines(spark, out).coalesce(1)
    order = Window.orderBy(F.monotonically_increasing_id())
    return lines.select(F.row_number().over(order).cast("int").alias("rank"), "line")


def friend_recommendations_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run the recommendation job on ``friend_lines``; return its lines."""
    out = fresh_work_dir(spark, "friend_recommendations_job")
    run_friend_recommendations_job(spark, table_path(data_dir, "friend_lines"), out, k,
                                   fmt="parquet")
    return read_text_lines(spark, out)


def friendship_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``friend_lines`` with ``friend_lists``; return the changed pairs."""
    out = fresh_work_dir(spark, "friendship_changes_job")
    run_friendship_changes_job(spark, load_table(spark, data_dir, "friend_lists"),
                               table_path(data_dir, "friend_lines"), out, fmt="parquet")
    return spark.read.parquet(f"{out}/changes")


def adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged sets of ``friend_lists`` as friendship lines; return them."""
    out = fresh_work_dir(spark, "adjacency_export")
    run_adjacency_export(load_table(spark, data_dir, "friend_lists"), out)
    return read_text_lines(spark, out)


def mutual_friends_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mutual friends of every reciprocal pair of ``friend_lists``; return the lines."""
    out = fresh_work_dir(spark, "mutual_friends_text")
    run_mutual_friends_text(load_table(spark, data_dir, "friend_lists"), out)
    return read_text_lines(spark, out)


def avg_ratings_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the averages of ``review_lines`` as ``id<TAB>avg`` text; return the lines."""
    out = fresh_work_dir(spark, "avg_ratings_staging")
    run_avg_ratings_staging(spark, table_path(data_dir, "review_lines"), out, fmt="parquet")
    return read_text_lines(spark, out)


def top_rated_businesses_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run the two-step top-rated job on ``review_lines`` and ``business_lines``."""
    work = fresh_work_dir(spark, "top_rated_businesses_job")
    run_top_rated_businesses_job(spark, table_path(data_dir, "review_lines"),
                                 table_path(data_dir, "business_lines"),
                                 f"{work}/staging", f"{work}/output", k, fmt="parquet")
    return read_text_lines(spark, f"{work}/output")


def top_rated_in_locality_job(spark: SparkSession, data_dir: str,
                              locality: str = DEFAULT_LOCALITY, k: int = 10) -> DataFrame:
    """Run the locality top-rated job on ``review_lines`` and ``business_lines``."""
    out = fresh_work_dir(spark, "top_rated_in_locality_job")
    run_top_rated_in_locality_job(spark, table_path(data_dir, "review_lines"),
                                  table_path(data_dir, "business_lines"), out, locality, k,
                                  fmt="parquet")
    return read_text_lines(spark, out)


def review_merge_job(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Merge all of ``business_reviews``, arriving in ``loads`` portions; return the table."""
    table = fresh_work_dir(spark, "review_merge_job")
    reviews = load_table(spark, data_dir, "business_reviews")
    portion = F.pmod(F.xxhash64("review_id", "posted_at"), F.lit(loads))
    for i in range(loads):
        run_review_merge_job(reviews.where(portion == i), table)
    return read_merged_reviews(spark, table)


def business_recommendations_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run the recommendation job on ``business_reviews``; return the recommendations."""
    out = fresh_work_dir(spark, "business_recommendations_job")
    run_business_recommendations_job(load_table(spark, data_dir, "business_reviews"), out, k)
    return spark.read.parquet(f"{out}/recommendations")


def fair_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job on ``business_reviews`` and ``business_listings``; return the ranking."""
    out = fresh_work_dir(spark, "fair_ranking_job")
    run_fair_ranking_job(load_table(spark, data_dir, "business_reviews"),
                         load_table(spark, data_dir, "business_listings"), out)
    return spark.read.parquet(f"{out}/ranking")


def ratings_in_locality_job(spark: SparkSession, data_dir: str,
                            locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Run the locality ratings job on ``review_lines`` and ``business_lines``."""
    out = fresh_work_dir(spark, "ratings_in_locality_job")
    run_ratings_in_locality_job(spark, table_path(data_dir, "review_lines"),
                                table_path(data_dir, "business_lines"), out, locality,
                                fmt="parquet")
    return read_text_lines(spark, out)
