"""Influence, communities and clustering on small graphs, against plain Python versions."""

import itertools
import random

import numpy as np
import pytest
from circlestat.operators.communities import friend_communities

SCHEMA = "user_id string, friends array<string>"
# Made-up lists: null and empty ones, repeated rows, empty ids, self-listings, users without a row.
ODD = [("a", ["b", "c", "", None, "a"]), ("a", ["b"]), ("b", ["a", "c"]), ("c", ["a", "b", "d"]),
       ("d", ["c", "e", "ghost"]), ("e", None), ("f", []), ("g", ["g"]), ("f", [])]


def clear_sets(rows):
    sets = {}
    for user, friends in rows:
        sets.setdefault(user, set()).update(f for f in friends or [] if f)
    return sets


def exact_influence(rows):
    sets = {u: s - {u} for u, s in clear_sets(rows).items()}
    users = sorted(set(sets).union(*sets.values()))
    n = len(users)
    move = np.zeros((n, n))
    for i, u in enumerate(users):
        links = sets.get(u) or users
        for v in links:
            move[users.index(v), i] = 1 / len(links)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def crowd(seed, groups=4, size=12):
    """Groups of users who mostly list members of their own group; everybody lists the first."""
    rng = random.Random(seed)
    names = [f"u{i}" for i in range(groups * size)]
    return [(u, [v for j, v in enumerate(names) if v != u
                 and rng.random() < (0.7 if i // size == j // size else 0.03)] + [names[0]])
            for i, u in enumerate(names)]


def test_communities_follow_the_groups(spark):
    rows = crowd(4) + [("alone", ["u1"]), ("empty", None), ("empty", None)]
    got = {r.user_id: r.community_id
           for r in friend_communities(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 50 and got["alone"] == "alone" and got["empty"] == "empty"
    groups = [{got[f"u{i}"] for i in range(g, g + 12) if i} for g in range(0, 48, 12)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 4
