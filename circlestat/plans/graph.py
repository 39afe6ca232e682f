"""Friendship-graph queries over ``friend_lists`` and ``pair_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.operators import communities as com
from circlestat.operators import friends as fr
from circlestat.operators import influence as inf
from circlestat.operators import mutual as mu
from circlestat.operators import separation as sep
from circlestat.operators import strength
from circlestat.operators.clustering import clustering_coefficients
from circlestat.sources.tables import load_table


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "friend_lists").select("user_id", "friends")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.friend_edges(_lists(spark, data_dir))


def normalized_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: its friend set merged across rows, sorted, never null."""
    return fr.friend_sets(_lists(spark, data_dir))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed ``(user_id, friend_id)`` edge of the merged friend sets."""
    return _edges(spark, data_dir)


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed friendship as an unordered pair, with which sides list it."""
    return fr.canonical_pairs(_edges(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs ``user_a < user_b`` in which each lists the other."""
    return fr.reciprocal_pairs(_edges(spark, data_dir))


def one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that are not listed back and can never form a pair."""
    return fr.one_way_edges(_edges(spark, data_dir))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: friends listed and how many of them list it back."""
    return fr.user_degrees(_lists(spark, data_dir))


def friend_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: repeats, null lists, empty entries, distinct IDs, self-listing."""
    return fr.friend_list_quality(_lists(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend count of every reciprocal pair, zero included."""
    lists = _lists(spark, data_dir)
    return mu.all_mutual_friend_counts(fr.friend_edges(lists), hot=fr.hot_users_of_lists(lists))


def all_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend list of every reciprocal pair, empty lists included."""
    lists = _lists(spark, data_dir)
    return mu.all_mutual_friend_lists(fr.friend_edges(lists), hot=fr.hot_users_of_lists(lists)) \
        .select("user_a", "user_b", "mutual_friends")


def mutual_friends(spark: SparkSession, data_dir: str,
                   user_a: str = "0", user_b: str = "4") -> DataFrame:
    """Mutual friends of two users; one row only if each lists the other.

    The filter on the two users reaches the parquet scan, so only their rows are read.
    """
    return mu.mutual_friends_of_two(_lists(spark, data_dir), user_a, user_b)


def mutual_friends_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friends of every distinct requested pair that is reciprocal."""
    requests = load_table(spark, data_dir, "pair_requests").select("user_a", "user_b")
    return mu.mutual_friends_for_requests(requests, _edges(spark, data_dir))


def mutual_friends_of_user(spark: SparkSession, data_dir: str, user: str = "0") -> DataFrame:
    """Every reciprocal friend of one user, with the friends they share."""
    lists = mu.mutual_friends_with_all(_edges(spark, data_dir), user)
    return lists.select(
        F.when(F.col("user_a") == user, F.col("user_b")).otherwise(F.col("user_a"))
        .alias("friend_id"),
        "mutual_friends", "mutual_count")


def top_mutual_friend_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reciprocal pairs with the most mutual friends."""
    return mu.top_pairs(mutual_friend_counts(spark, data_dir), k)


def friendship_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every friend pair, how tightly knit the closest circle is that holds it."""
    return strength.friendship_strength(_lists(spark, data_dir))


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a reciprocal friend, the friend sharing the most mutual friends."""
    return mu.closest_friends(mutual_friend_counts(spark, data_dir))


def mutual_friend_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reciprocal pairs share each number of mutual friends."""
    return mu.count_histogram(mutual_friend_counts(spark, data_dir))


def approx_mutual_friend_counts(spark: SparkSession, data_dir: str,
                                exact_up_to: int = 4096) -> DataFrame:
    """Estimated mutual-friend counts of all reciprocal pairs, with bounded work per pair."""
    lists = _lists(spark, data_dir)
    return mu.approx_mutual_friend_counts(fr.friend_edges(lists), exact_up_to,
                                          hot=fr.hot_users_of_lists(lists))


def approx_top_mutual_friend_pairs(spark: SparkSession, data_dir: str, k: int = 10,
                                   exact_up_to: int = 4096) -> DataFrame:
    """The ``k`` pairs with the most mutual friends, found by estimates and then counted."""
    lists = _lists(spark, data_dir)
    return mu.approx_top_pairs(fr.friend_edges(lists), k, exact_up_to,
                               hot=fr.hot_users_of_lists(lists))


def degrees_of_separation(spark: SparkSession, data_dir: str, user: str = "0") -> DataFrame:
    """How many reciprocal friendships separate one user from each user in reach."""
    return sep.degrees_of_separation(_lists(spark, data_dir), user)


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, how many of its friends are friends of each other."""
    return clustering_coefficients(_lists(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence: users count for more when influential users list them."""
    return inf.user_influence(_lists(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of densely connected friends that each user belongs to."""
    return com.friend_communities(_lists(spark, data_dir))
