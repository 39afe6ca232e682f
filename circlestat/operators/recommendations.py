"""Friends to suggest: users that share many friends with a user who does not list them yet.

Two users share a friend when both list it, so a friend that a third of all users list would
make a pair of almost any two users. The few most-listed friends, the hubs, are therefore left
out when users are matched. Each user carries one bit for each hub it lists, and pairs that share
any other friend add their common bits.

Users who share only hubs are ranked once for each combination of hubs, not for each user. That
ranking is looked up by the users for whom it could still matter, and the few of these who list
most of its head already look through all listers of their hubs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlestat.operators.matches import best_matches
from circlestat.operators.numbering import numbered, with_ids, with_numbers
from circlestat.operators.overlaps import best_of_each
from circlestat.session import cut_lineage

# At most so many hubs, so that there are at most 255 combinations of them.
MOST_HUBS = 8
# Users who must list a friend to make it a hub.
HUB_LISTERS = 5_000
# Ranked users for each combination of hubs, beyond those asked for.
SPARE = 50


def _mask(friend: Column, hubs: list[int]) -> Column:
    """One bit for each hub among the friends of a group."""
    bits = [F.max(F.when(friend == hub, 1 << i).otherwise(0)) for i, hub in enumerate(hubs)]
    return sum(bits, F.lit(0)).cast("int")


def _common(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseAND(F.col(b)))


def _shared(friends: np.ndarray, mask_a: np.ndarray, mask_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All shared friends, hubs included."""
    shared = friends + np.bitwise_count(mask_a & mask_b)
    return shared.astype(np.float64), shared


def _best(rows: DataFrame, k: int) -> DataFrame:
    return best_of_each(rows.select("user_id", "candidate", "shared"), "user_id",
                        [F.desc("shared"), F.col("candidate")], k)


def _by_hubs_alone(users: DataFrame, found: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """``(user_id, candidate, shared)`` counted over hubs only, where that may be among the best.

    ``users`` has the ``mask`` of each user that lists a hub, ``found`` the best candidates by
    other friends.
    """
    state = found.groupBy("user_id").agg(F.count("*").alias("n"), F.min("shared").alias("least"))
    open_ = users.join(state, "user_id", "left").where(
        f"n is null or n < {k} or least <= bit_count(mask)").select("user_id", "mask")

    # The first users of each mask, then of all masks that share a hub with one that is asked for.
    length = k + 1 + SPARE
    heads = best_of_each(users, "mask", [F.col("user_id")], length)
    asked = F.filter(F.sequence(F.lit(1), F.lit((1 << MOST_HUBS) - 1)),
                     lambda m: m.bitwiseAND(F.col("mask")) != 0)
    ranked = best_of_each(
        heads.select(F.col("user_id").alias("candidate"), "mask", F.explode(asked).alias("asked"))
        .withColumn("shared", _common("mask", "asked").cast("long")),
        "asked", [F.desc("shared"), F.col("candidate")], length)
    ranking = ranked.groupBy(F.col("asked").alias("mask")).agg(
        F.collect_list(F.struct("candidate", "shared")).alias("ranking"))
    listed = edges.withColumnRenamed("friend_id", "candidate")
    near = cut_lineage(
        open_.join(F.broadcast(ranking), "mask")
        .select("user_id", F.size("ranking").alias("length"), F.explode("ranking").alias("r"))
        .select("user_id", "length", "r.*").where("user_id != candidate")
        .join(listed, ["user_id", "candidate"], "left_anti"))

    # Who lists so many of a full ranking that fewer than k are left needs all listers.
    enough = near.groupBy("user_id").count().where(F.col("count") >= k)
    full = F.broadcast(ranking.where(F.size("ranking") == length).select("mask"))
    short = (open_.join(full, "mask").join(enough, "user_id", "left_anti")
             .withColumn("hub", F.explode(F.sequence(F.lit(0), F.lit(MOST_HUBS - 1))))
             .where("getbit(mask, hub) = 1"))
    listers = (users.withColumn("hub", F.explode(F.sequence(F.lit(0), F.lit(MOST_HUBS - 1))))
               .where("getbit(mask, hub) = 1")
               .select(F.col("user_id").alias("candidate"), F.col("mask").alias("other"), "hub"))
    rest = (listers.join(short, "hub").where("user_id != candidate")
            .select("user_id", "candidate", _common("mask", "other").cast("long").alias("shared"))
            .distinct().join(listed, ["user_id", "candidate"], "left_anti"))
    return near.drop("length").unionByName(rest)


def recommend_friends(edges: DataFrame, k: int = 10, hub_listers: int | None = None) -> DataFrame:
    """``(user_id, rank, candidate, shared)``: the ``k`` users to suggest to each user.

    Candidates are users with a friend in common whom the user does not list, whether or not
    they list the user. Most shared friends come first, ties by the smaller id. ``edges`` are
    the distinct ``(user_id, friend_id)`` of all friend sets, self-listings included.
    """
    edges = cut_lineage(edges.select("user_id", "friend_id"))
    names = numbered(edges.select(F.explode(F.array("user_id", "friend_id"))))
    edges = cut_lineage(with_numbers(edges, names, ["user_id", "friend_id"]))
    listers = edges.groupBy("friend_id").count().where(
        F.col("count") > (HUB_LISTERS if hub_listers is None else hub_listers))
    hubs = [r.friend_id for r in
            listers.orderBy(F.desc("count"), "friend_id").limit(MOST_HUBS).collect()]
    friend = F.col("friend_id")
    sets = cut_lineage(edges.groupBy("user_id").agg(
        F.collect_list(F.when(~friend.isin(hubs), friend) if hubs else friend).alias("members"),
        _mask(friend, hubs).alias("mask"), F.collect_list(friend).alias("barred")))
    every = best_matches(
        sets.select(F.col("user_id").alias("owner"), "members", F.col("mask").cast("long").alias("trait"), "barred"),
        k, _shared).select(F.col("owner").alias("user_id"), "rank", F.col("other").alias("candidate"),
                           F.col("second").alias("shared"))
    if hubs:
        found = cut_lineage(every.drop("rank"))
        every = found.unionByName(
            _by_hubs_alone(sets.where("mask > 0").select("user_id", "mask"), found, edges, k))
        every = _best(every.groupBy("user_id", "candidate").agg(F.max("shared").alias("shared")), k)
    return with_ids(every, names, ["user_id", "candidate"]).select("user_id", "rank", "candidate", "shared")
