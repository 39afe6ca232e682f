"""Friend sets and the pair structure of the friendship graph.

A user's friend set unites all of its rows' lists, ignoring null lists and empty IDs;
IDs are kept exactly as written.  Every operator works on the exploded edge table
``(user_id, friend_id)`` rather than on whole lists, so no step needs a user's complete
list in one task except where that list is itself the output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.operators.joins import DEFAULT_BROADCAST_ROWS

# Users whose sets are larger than this are "hot": their edges are never shuffled by
# user, since one such user may hold a large share of all edges.
HOT_DEGREE = 100_000


def edges_or_marker(friend_lists: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)``, with a null ``friend_id`` row for every user.

    The null marker keeps users whose lists are null or hold only empty IDs.  The
    distinct shuffles on both columns, so a user with a huge list is spread over many
    tasks.
    """
    exploded = friend_lists.select("user_id", F.explode_outer("friends").alias("friend_id"))
    cleaned = exploded.select(
        "user_id",
        F.when(F.col("friend_id") != "", F.col("friend_id")).alias("friend_id"))
    return cleaned.distinct()


def drop_friendless(friend_lists: DataFrame) -> DataFrame:
    """Rows whose list holds at least one entry."""
    return friend_lists.filter(F.coalesce(F.size("friends"), F.lit(0)) > 0)


def filter_users(friend_lists: DataFrame, user_ids: list[str]) -> DataFrame:
    """Rows of the given users, by exact string match; reaches the parquet scan."""
    return friend_lists.filter(F.col("user_id").isin(*user_ids))


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """One row per user and member of its friend set (self-listings included)."""
    return (friend_lists
            .select("user_id", F.explode("friends").alias("friend_id"))
            .filter(F.col("friend_id").isNotNull() & (F.col("friend_id") != ""))
            .distinct())


def friend_sets(friend_lists: DataFrame) -> DataFrame:
    """One row per distinct user: ``friends`` is its set in binary string order.

    Users with only null or empty lists get an empty array.
    """
    return (edges_or_marker(friend_lists)
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))


def degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)``: the size of each non-empty friend set."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def canonical_pairs(edges: DataFrame) -> DataFrame:
    """Every listed friendship between two different users as an unordered pair.

    ``user_a < user_b`` in binary string order; ``a_lists_b`` and ``b_lists_a`` say
    which sides list it.  One aggregation (with a map-side partial step) replaces the
    self-join of the edge table.
    """
    u, f = F.col("user_id"), F.col("friend_id")
    keyed = edges.filter(u != f).select(
        F.least(u, f).alias("user_a"), F.greatest(u, f).alias("user_b"),
        (u < f).alias("forward"))
    return keyed.groupBy("user_a", "user_b").agg(
        F.bool_or("forward").alias("a_lists_b"),
        F.bool_or(~F.col("forward")).alias("b_lists_a"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` in which each user lists the other."""
    return (canonical_pairs(edges)
            .filter(F.col("a_lists_b") & F.col("b_lists_a"))
            .select("user_a", "user_b"))


def hot_users(edges: DataFrame, hot_degree: int = HOT_DEGREE,
              max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame | None, int]:
    """Users with more than ``hot_degree`` friends, ready to broadcast, and their number.

    There are at most ``edges / hot_degree`` of them.  One small job counts them (it
    stops after ``max_rows + 1``).  ``(None, 0)`` means there are none; ``(None, n)``
    with ``n > max_rows`` means too many to broadcast, and the plans fall back to
    shuffled joins whose oversized partitions adaptive execution splits.
    """
    hot = degrees(edges).filter(F.col("degree") > hot_degree)
    n = hot.limit(max_rows + 1).count()
    if n == 0 or n > max_rows:
        return None, n
    return F.broadcast(hot), n


def hot_users_of_lists(friend_lists: DataFrame, hot_degree: int = HOT_DEGREE,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame | None, int]:
    """:func:`hot_users` for raw ``(user_id, friends)`` rows, usually without exploding.

    A user's degree is at most the total length of its raw lists, which one aggregation
    with a map-side partial step gives without exploding any list.  When no user's total
    exceeds ``hot_degree`` there is provably no hot user; otherwise the exact degrees are
    counted for the users above the bound only.
    """
    bound = (friend_lists
             .groupBy("user_id")
             .agg(F.sum(F.coalesce(F.size("friends"), F.lit(0))).alias("bound"))
             .filter(F.col("bound") > hot_degree)
             .select("user_id"))
    n = bound.limit(max_rows + 1).count()
    if n == 0:
        return None, 0
    if n > max_rows:
        return hot_users(friend_edges(friend_lists), hot_degree, max_rows)
    candidates = friend_lists.join(F.broadcast(bound), "user_id", "left_semi")
    return hot_users(friend_edges(candidates), hot_degree, max_rows)


def edges_with_degrees(edges: DataFrame, hot: DataFrame | None = None,
                       hot_degree: int = HOT_DEGREE) -> DataFrame:
    """``(user_id, friend_id, degree)``: every edge with the size of its user's set.

    With ``hot`` (the broadcast from :func:`hot_users`), edges of hot users meet the
    broadcast and stay where they are; only edges of the other users are shuffled by
    user, and none of those users has more than ``hot_degree`` rows.
    """
    deg = degrees(edges)
    if hot is None:
        return edges.join(deg, "user_id").select("user_id", "friend_id", "degree")
    hot_edges = edges.join(hot, "user_id")
    cold_edges = (edges.join(hot.select("user_id"), "user_id", "left_anti")
                  .join(deg.filter(F.col("degree") <= hot_degree), "user_id"))
    return hot_edges.unionByName(cold_edges).select("user_id", "friend_id", "degree")


def reciprocal_pairs_with_degrees(edges: DataFrame, hot: DataFrame | None = None,
                                  hot_degree: int = HOT_DEGREE) -> DataFrame:
    """Reciprocal pairs with the set sizes of both users: ``degree_a``, ``degree_b``.

    The degree travels with each edge into the pair aggregation, which is keyed by the
    pair and therefore free of hot keys.  Self-listings are not filtered out first: a
    filter on the edge columns would be pushed below the edge table's distinct and stop
    Spark from reusing that shuffle across the branches of the plan.  A self-listing
    only ever sets one direction, so the null check on both degrees drops it.
    """
    u, f = F.col("user_id"), F.col("friend_id")
    keyed = edges_with_degrees(edges, hot, hot_degree).select(
        F.least(u, f).alias("user_a"), F.greatest(u, f).alias("user_b"),
        (u < f).alias("forward"), "degree")
    pairs = keyed.groupBy("user_a", "user_b").agg(
        F.max(F.when(F.col("forward"), F.col("degree"))).alias("degree_a"),
        F.max(F.when(~F.col("forward"), F.col("degree"))).alias("degree_b"))
    return pairs.filter(F.col("degree_a").isNotNull() & F.col("degree_b").isNotNull())


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Listings ``user_id -> friend_id`` (different users) that are not listed back."""
    pairs = canonical_pairs(edges).filter(F.col("a_lists_b") != F.col("b_lists_a"))
    return pairs.select(
        F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(F.col("a_lists_b"), F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id"))


def user_degrees(friend_lists: DataFrame) -> DataFrame:
    """Per distinct user: ``friend_count`` (set size, self-listing included) and
    ``reciprocal_count`` (other members whose sets hold the user)."""
    marked = edges_or_marker(friend_lists)
    edges = marked.filter(F.col("friend_id").isNotNull())
    pairs = reciprocal_pairs(edges)
    ends = pairs.select(F.col("user_a").alias("user_id")).unionByName(
        pairs.select(F.col("user_b").alias("user_id")))
    reciprocal = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("reciprocal_count"))
    counted = marked.groupBy("user_id").agg(F.count("friend_id").alias("friend_count"))
    return (counted.join(reciprocal, "user_id", "left")
            .select("user_id", "friend_count",
                    F.coalesce("reciprocal_count", F.lit(0)).cast("bigint")
                    .alias("reciprocal_count")))


def friend_list_quality(friend_lists: DataFrame) -> DataFrame:
    """Per distinct user, a report on its raw rows.

    ``row_count`` rows, ``null_lists`` rows with a null list, ``listed`` all list
    elements, ``empty_ids`` elements equal to ``""``, ``distinct_ids`` distinct non-empty
    elements and ``self_listed`` whether any element equals the user exactly.
    """
    friends = F.col("friends")
    per_row = friend_lists.select(
        "user_id",
        friends.isNull().cast("bigint").alias("is_null"),
        F.coalesce(F.size(friends), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.size(F.filter(friends, lambda x: x == "")), F.lit(0))
        .cast("bigint").alias("n_empty"),
        F.coalesce(F.array_contains(friends, F.col("user_id")), F.lit(False)).alias("self"))
    rows = per_row.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("is_null").alias("null_lists"),
        F.sum("n").alias("listed"),
        F.sum("n_empty").alias("empty_ids"),
        F.bool_or("self").alias("self_listed"))
    distinct_ids = degrees(friend_edges(friend_lists))
    return (rows.join(distinct_ids, "user_id", "left")
            .select("user_id", "row_count", "null_lists", "listed", "empty_ids",
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("distinct_ids"),
                    "self_listed"))
