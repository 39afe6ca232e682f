"""Communities of users that are densely connected by reciprocal friendship.

Every user begins alone. In each round the users look at the communities of their friends and
move to the one that raises modularity most. All decide at once on the last round's state, so
they take turns, half of them in each round; friends then rarely swap places for ever. When
hardly anyone moves, each community becomes one node of a smaller graph and the rounds go on
there, which joins whole communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.operators.friends import friend_edges, reciprocal_pairs
from circlestat.session import cut_lineage

# Share of nodes that move in two rounds, all of them once asked, below which a level is settled.
STILL_MOVING = 0.05
MOST_ROUNDS = 8
# Modularity that a level must add for the next one to follow.
LEVEL_GAIN = 0.005


def _modularity(links: DataFrame, state: DataFrame, total: float) -> float:
    """Share of link weight inside communities minus what chance would put there."""
    of = state.select("node", "community")
    inside = (links.join(of, "node").join(of.toDF("other", "of_other"), "other")
              .where("community = of_other").agg(F.sum("weight")).first()[0] or 0)
    ends = state.groupBy("community").agg(F.sum("ends").alias("ends")).agg(
        F.sum(F.pow(F.col("ends") / F.lit(total), 2))).first()[0]
    return inside / total - ends


def _move(links: DataFrame, state: DataFrame, total: float, turn: int) -> DataFrame:
    """The state after the nodes whose turn it is have moved to their best community."""
    of_other = state.select(F.col("node").alias("other"), "community")
    toward = (links.where("node != other").join(of_other, "other")
              .groupBy("node", "community").agg(F.sum("weight").alias("weight")))
    sizes = state.groupBy("community").agg(F.sum("ends").alias("all_ends"))
    own = state.select("node", "ends", F.col("community").alias("home"))
    home = F.col("community") == F.col("home")
    options = (toward.unionByName(state.select("node", "community", F.lit(0).cast("long").alias("weight")))
               .groupBy("node", "community").agg(F.sum("weight").alias("weight"))
               .join(own, "node").join(sizes, "community"))
    others = F.col("all_ends") - F.when(home, F.col("ends")).otherwise(0)
    gain = F.col("weight") - F.col("ends") * others / F.lit(total)
    best = options.groupBy("node").agg(
        F.max_by("community", F.struct(gain, home, F.col("community"))).alias("best"))
    # Everybody is asked once in two rounds, in new halves each time.
    asked = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
    moved = asked & (F.col("best") != F.col("community"))
    return state.join(best, "node").select(
        "node", "ends", F.when(moved, F.col("best")).otherwise(F.col("community")).alias("community"),
        moved.alias("moved"))


def _settle(links: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """The state once hardly any node still wants to move."""
    state, n, recent = nodes.withColumn("community", F.col("node")), nodes.count(), []
    while len(recent) < MOST_ROUNDS and (len(recent) < 2 or sum(recent[-2:]) > STILL_MOVING * n):
        state = cut_lineage(_move(links, state, total, len(recent)))
        recent.append(state.where("moved").count())
    return state.drop("moved")


def friend_communities(friend_lists: DataFrame) -> DataFrame:
    """``(user_id, community_id)`` of every user with a row.

    Friends are two different users who list each other; a user without friends is alone.
    ``community_id`` is one of the community's users. Reruns give the same division.
    """
    pairs = reciprocal_pairs(friend_edges(friend_lists))
    links = cut_lineage(pairs.select(
        F.explode(F.array(F.struct(F.col("user_a").alias("node"), F.col("user_b").alias("other")),
                          F.struct(F.col("user_b").alias("node"), F.col("user_a").alias("other")))).alias("l"),
        F.lit(1).cast("long").alias("weight")).select("l.*", "weight"))
    users = friend_lists.select("user_id").distinct()
    total = links.count()
    if not total:
        return users.select("user_id", F.col("user_id").alias("community_id"))
    nodes = links.groupBy("node").agg(F.sum("weight").alias("ends"))
    names = nodes.select(F.col("node").alias("user_id"), F.col("node").alias("community"))
    reached = -1.0
    while True:
        state = _settle(links, nodes, total)
        before, reached = reached, _modularity(links, state, total)
        if reached < before + LEVEL_GAIN:
            break
        names = cut_lineage(names.withColumnRenamed("community", "node")
                            .join(state.select("node", "community"), "node")
                            .select("user_id", "community"))
        of = state.select("node", "community")
        links = cut_lineage(
            links.join(of, "node").join(of.toDF("other", "of_other"), "other")
            .groupBy(F.col("community").alias("node"), F.col("of_other").alias("other"))
            .agg(F.sum("weight").alias("weight")))
        nodes = links.groupBy("node").agg(F.sum("weight").alias("ends"))
    return (users.join(names, "user_id", "left")
            .select("user_id", F.coalesce("community", "user_id").alias("community_id")))
