"""Distances in the friendship graph, by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.operators.friends import filter_users, friend_edges, reciprocal_pairs
from circlestat.operators.joins import semi_join
from circlestat.session import cut_lineage


def degrees_of_separation(friend_lists: DataFrame, user: str) -> DataFrame:
    """``(user_id, degrees)`` of every user that a chain of reciprocal friends reaches.

    The user itself has 0; without a row of its own the result is empty.  Each round
    follows the links of the users found last, and is written to the checkpoint folder.
    The driver sees one count a round.
    """
    pairs = reciprocal_pairs(friend_edges(friend_lists))
    links = cut_lineage(pairs.toDF("user_id", "friend_id").unionAll(
        pairs.select("user_b", "user_a")))
    newest = (filter_users(friend_lists, [user]).select("user_id").distinct()
              .withColumn("degrees", F.lit(0)))
    reached, steps = newest, 0
    while newest.limit(1).count():
        steps += 1
        newest = cut_lineage(
            semi_join(links, newest, "user_id").select(F.col("friend_id").alias("user_id"))
            .distinct().join(reached, "user_id", "left_anti")
            .withColumn("degrees", F.lit(steps)))
        reached = reached.unionAll(newest)
    return reached
