"""Command-line jobs.

    python -m circlestat mutual-friends    FRIENDS OUT USER_A USER_B
    python -m circlestat mutual-friends-of  FRIENDS OUT USER
    python -m circlestat mutual-friends-batch FRIENDS REQUESTS OUT
    python -m circlestat top-pairs         FRIENDS OUT [--k 10]
    python -m circlestat recommend-friends FRIENDS OUT [--k 10]
    python -m circlestat top-rated         REVIEWS BUSINESSES STAGING OUT [--k 10]
    python -m circlestat locality-ratings  REVIEWS BUSINESSES OUT [--locality "palo alto"]
    python -m circlestat locality-top-rated REVIEWS BUSINESSES OUT [--locality ...] [--k 10]
    python -m circlestat stage-averages    REVIEWS OUT
    python -m circlestat merge-reviews     REVIEWS TABLE
    python -m circlestat recommend-businesses REVIEWS OUT [--k 10]
    python -m circlestat fair-ranking      REVIEWS LISTINGS OUT
    python -m circlestat friendship-changes FRIEND_LISTS FRIENDS OUT
    python -m circlestat ingest-reviews    REVIEWS TABLE QUARANTINE
    python -m circlestat ingest-businesses BUSINESSES TABLE QUARANTINE
    python -m circlestat ingest-friends    FRIENDS TABLE QUARANTINE

    python -m circlestat stream-review-ingest LINES TABLE QUARANTINE CHECKPOINT [--once]
    python -m circlestat stream-avg-rating REVIEWS OUT CHECKPOINT [--once]
    python -m circlestat stream-monthly-avg-rating REVIEWS OUT CHECKPOINT [--once]
    python -m circlestat stream-rating-periods REVIEWS OUT CHECKPOINT [--once]
    python -m circlestat stream-top-rated REVIEWS LISTINGS OUT CHECKPOINT [--k 10] [--once]
    python -m circlestat stream-locality-ratings REVIEWS LISTINGS OUT CHECKPOINT [--once]
    python -m circlestat stream-mutual-friend-counts FRIEND_LISTS OUT CHECKPOINT [--once]
    python -m circlestat stream-top-pairs FRIEND_LISTS OUT CHECKPOINT [--k 10] [--once]

Inputs are text files or folders (``--format parquet`` reads ``(line_no, line)`` tables);
REQUESTS is a parquet table with ``user_a`` and ``user_b``.  Output folders must not exist;
``merge-reviews`` adds a ``business_reviews`` table to the one that earlier loads left.  It and
the three jobs after it read REVIEWS, LISTINGS and FRIEND_LISTS as parquet tables.
Streams read folders of parquet files (``review_lines``, ``business_reviews`` or
``friend_lists`` layout; LISTINGS is a ``business_listings`` table).  ``--once`` processes
the files present and stops; otherwise the stream keeps running.
"""

from __future__ import annotations

import argparse

from circlestat.plans import ingest, jobs
from circlestat.session import build_session
from circlestat.streaming import friends as sf
from circlestat.streaming import reviews as sr


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="circlestat")
    p.add_argument("--master", default=None, help="Spark master; the session default if unset")
    p.add_argument("--format", default="text", choices=["text", "parquet"])
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("mutual-friends")
    s.add_argument("friends")
    s.add_argument("out")
    s.add_argument("user_a")
    s.add_argument("user_b")
    s = sub.add_parser("mutual-friends-of")
    s.add_argument("friends")
    s.add_argument("out")
    s.add_argument("user")
    s = sub.add_parser("mutual-friends-batch")
    s.add_argument("friends")
    s.add_argument("requests")
    s.add_argument("out")
    for job in ("top-pairs", "recommend-friends"):
        s = sub.add_parser(job)
        s.add_argument("friends")
        s.add_argument("out")
        s.add_argument("--k", type=int, default=10)
    s = sub.add_parser("top-rated")
    for name in ("reviews", "businesses", "staging", "out"):
        s.add_argument(name)
    s.add_argument("--k", type=int, default=10)
    s = sub.add_parser("locality-ratings")
    for name in ("reviews", "businesses", "out"):
        s.add_argument(name)
    s.add_argument("--locality", default="palo alto")
    s = sub.add_parser("locality-top-rated")
    for name in ("reviews", "businesses", "out"):
        s.add_argument(name)
    s.add_argument("--locality", default="palo alto")
    s.add_argument("--k", type=int, default=10)
    s = sub.add_parser("merge-reviews")
    s.add_argument("reviews")
    s.add_argument("table")
    s = sub.add_parser("recommend-businesses")
    s.add_argument("reviews")
    s.add_argument("out")
    s.add_argument("--k", type=int, default=10)
    s = sub.add_parser("fair-ranking")
    for name in ("reviews", "listings", "out"):
        s.add_argument(name)
    s = sub.add_parser("friendship-changes")
    for name in ("loaded", "friends", "out"):
        s.add_argument(name)
    s = sub.add_parser("stage-averages")
    s.add_argument("reviews")
    s.add_argument("out")
    streams = {
        "stream-review-ingest": ("source", "table", "quarantine", "checkpoint"),
        "stream-avg-rating": ("source", "out", "checkpoint"),
        "stream-monthly-avg-rating": ("source", "out", "checkpoint"),
        "stream-rating-periods": ("source", "out", "checkpoint"),
        "stream-top-rated": ("source", "listings", "out", "checkpoint"),
        "stream-locality-ratings": ("source", "listings", "out", "checkpoint"),
        "stream-mutual-friend-counts": ("source", "out", "checkpoint"),
        "stream-top-pairs": ("source", "out", "checkpoint"),
    }
    for job, names in streams.items():
        s = sub.add_parser(job)
        for name in names:
            s.add_argument(name)
        s.add_argument("--once", action="store_true")
        s.add_argument("--k", type=int, default=10)
        s.add_argument("--locality", default="palo alto")
    for job in ("ingest-reviews", "ingest-businesses", "ingest-friends"):
        s = sub.add_parser(job)
        s.add_argument("source")
        s.add_argument("table")
        s.add_argument("quarantine")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    fmt = args.format
    if args.job == "mutual-friends":
        jobs.run_mutual_friends_job(spark, args.friends, args.out, args.user_a, args.user_b, fmt)
    elif args.job == "mutual-friends-of":
        jobs.run_mutual_friends_of_user_job(spark, args.friends, args.out, args.user, fmt)
    elif args.job == "mutual-friends-batch":
        jobs.run_mutual_friends_batch_job(spark, args.friends, spark.read.parquet(args.requests),
                                          args.out, fmt)
    elif args.job == "top-pairs":
        jobs.run_top_mutual_friend_pairs_job(spark, args.friends, args.out, args.k, fmt)
    elif args.job == "recommend-friends":
        jobs.run_friend_recommendations_job(spark, args.friends, args.out, args.k, fmt)
    elif args.job == "top-rated":
        jobs.run_top_rated_businesses_job(spark, args.reviews, args.businesses, args.staging,
                                          args.out, args.k, fmt)
    elif args.job == "locality-ratings":
        jobs.run_ratings_in_locality_job(spark, args.reviews, args.businesses, args.out,
                                         args.locality, fmt)
    elif args.job == "locality-top-rated":
        jobs.run_top_rated_in_locality_job(spark, args.reviews, args.businesses, args.out,
                                           args.locality, args.k, fmt)
    elif args.job == "stage-averages":
        jobs.run_avg_ratings_staging(spark, args.reviews, args.out, fmt)
    elif args.job == "merge-reviews":
        jobs.run_review_merge_job(spark.read.parquet(args.reviews), args.table)
    elif args.job == "recommend-businesses":
        jobs.run_business_recommendations_job(spark.read.parquet(args.reviews), args.out, args.k)
    elif args.job == "fair-ranking":
        jobs.run_fair_ranking_job(spark.read.parquet(args.reviews), spark.read.parquet(args.listings),
                                  args.out)
    elif args.job == "friendship-changes":
        jobs.run_friendship_changes_job(spark, spark.read.parquet(args.loaded), args.friends,
                                        args.out, fmt)
    elif args.job == "ingest-reviews":
        ingest.ingest_reviews(spark, args.source, args.table, args.quarantine, fmt)
    elif args.job == "ingest-businesses":
        ingest.ingest_businesses(spark, args.source, args.table, args.quarantine, fmt)
    elif args.job == "ingest-friends":
        ingest.ingest_adjacency(spark, args.source, args.table, args.quarantine, fmt)
    elif args.job.startswith("stream-"):
        for query in start_stream(spark, args):
            query.awaitTermination()


def start_stream(spark, args) -> list:
    """Start the streaming query named by ``args.job``."""
    once = args.once
    if args.job == "stream-review-ingest":
        lines = sr.review_line_stream(spark, args.source)
        return sr.start_review_ingest(lines, args.table, args.quarantine, args.checkpoint, once)
    if args.job == "stream-mutual-friend-counts":
        rows = sf.friend_list_stream(spark, args.source)
        return [sf.start_mutual_friend_counts(rows, args.out, args.checkpoint, once)]
    if args.job == "stream-top-pairs":
        rows = sf.friend_list_stream(spark, args.source)
        return [sf.start_top_pairs(rows, args.out, args.checkpoint, args.k, once)]
    reviews = sr.review_stream(spark, args.source)
    if args.job == "stream-avg-rating":
        return [sr.start_avg_rating(reviews, args.out, args.checkpoint, once)]
    if args.job == "stream-monthly-avg-rating":
        return [sr.start_monthly_avg_rating(reviews, args.out, args.checkpoint, once)]
    if args.job == "stream-rating-periods":
        return [sr.start_rating_periods(reviews, args.out, args.checkpoint, available_now=once)]
    listings = spark.read.parquet(args.listings)
    if args.job == "stream-top-rated":
        return [sr.start_top_rated(reviews, listings, args.out, args.checkpoint, args.k, once)]
    return [sr.start_ratings_in_locality(reviews, listings, args.out, args.checkpoint,
                                         args.locality, once)]


if __name__ == "__main__":
    main()
