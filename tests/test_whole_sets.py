import random

import pytest

from circlestat.operators import mutual as mu
from tests.conftest import rows_of


@pytest.mark.parametrize("whole, hot_degree", [(0, 100_000), (6, 100_000), (2000, 100_000), (2000, 6)])
def test_sets_compared_whole_or_expanded_give_the_same(spark, monkeypatch, whole, hot_degree):
    """A made-up graph with lists of 1 to 12 members, some of them listing themselves."""
    monkeypatch.setattr(mu, "WHOLE_SET", whole)
    rng = random.Random(4)
    sets = {f"u{i}": {f"u{rng.randrange(30)}" for _ in range(rng.randrange(1, 16))} for i in range(30)}
    edges = spark.createDataFrame([(u, f) for u in sets for f in sets[u]], "user_id string, friend_id string")
    expected = [(a, b, tuple(sorted(sets[a] & sets[b])))
                for a in sorted(sets) for b in sorted(sets[a]) if a < b and a in sets[b]]
    lists = mu.all_mutual_friend_lists(edges, hot_degree)
    assert rows_of(lists.drop("mutual_count")) == sorted(expected)
    assert rows_of(mu.all_mutual_friend_counts(edges, hot_degree)) == sorted(
        (a, b, len(common)) for a, b, common in expected)


def test_ordinary_sets_travel_as_one_row_a_pair(spark):
    """Two made-up users with 1000 common friends meet in one row, not in 1000."""
    edges = spark.sql("""select u user_id, explode(array_append(transform(sequence(1, 1000),
        x -> string(x)), if(u = 'a', 'b', 'a'))) friend_id from values 'a', 'b' t(u)""")
    pairs = mu.attach_degrees(spark.createDataFrame([("a", "b")], "user_a string, user_b string"), edges)
    assert rows_of(mu.common_members(pairs, edges).selectExpr("user_a", "user_b", "size(common)")) \
        == [("a", "b", 1000)]


def test_counted_sets_travel_as_numbers(spark, monkeypatch):
    """Two made-up users who share two friends with long IDs."""
    moved, meet = [], mu._meet_whole
    monkeypatch.setattr(mu, "_meet_whole", lambda pairs, sets: moved.append(dict(sets.dtypes)) or meet(pairs, sets))
    long = "friend-" * 50
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), *((u, f"{long}{i}") for u, n in (("a", 3), ("b", 2)) for i in range(n))],
        "user_id string, friend_id string")
    assert rows_of(mu.all_mutual_friend_counts(edges)) == [("a", "b", 2)]
    assert [types["friends"] for types in moved] == ["array<int>"]
