"""What changed between two states of the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.operators.friends import friend_edges, hot_users_of_lists, reciprocal_pairs_with_degrees
from circlestat.operators.joins import bounded_broadcast
from circlestat.operators.mutual import mutual_friend_counts_of
from circlestat.session import cut_lineage


def _touched_counts(lists: DataFrame, edges: DataFrame, changed: DataFrame) -> DataFrame:
    """Mutual-friend counts of the reciprocal pairs in which one user or both have changed."""
    hot, n_hot = hot_users_of_lists(lists)
    pairs = reciprocal_pairs_with_degrees(edges, hot)
    for side in "ab":
        pairs = pairs.join(changed.select(F.col("user_id").alias(f"user_{side}"),
                                          F.lit(True).alias(f"changed_{side}")), f"user_{side}", "left")
    touched = pairs.where("changed_a or changed_b").select("user_a", "user_b", "degree_a", "degree_b")
    return mutual_friend_counts_of(cut_lineage(touched), edges, hot, n_hot)


def friendship_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(user_a, user_b, old_count, new_count)`` of every friend pair that is not as before.

    ``old`` and ``new`` hold ``(user_id, friends)``. A pair is reciprocal; it is returned if it is
    so in one state only, or if its number of mutual friends differs. A count is null in a state
    where the pair does not exist. Equal states give no row.

    A pair can only change with the friend set of one of its users, so mutual friends are
    counted for the pairs of changed users alone: the work follows the changes.
    """
    edges = {name: cut_lineage(friend_edges(lists)) for name, lists in (("old", old), ("new", new))}
    changed = cut_lineage(
        edges["old"].unionByName(edges["new"]).groupBy("user_id", "friend_id").count()
        .where("count = 1").select("user_id").distinct())
    marked = bounded_broadcast(changed)
    before, after = (
        _touched_counts(lists, edges[name], marked).withColumnRenamed("mutual_count", f"{name}_count")
        for name, lists in (("old", old), ("new", new)))
    return before.join(after, ["user_a", "user_b"], "full").where(
        ~F.col("old_count").eqNullSafe(F.col("new_count")))
