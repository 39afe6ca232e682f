import random

from circlestat.operators.changes import friendship_changes


def counts(lists):
    sets = {}
    for user, friends in lists:
        sets.setdefault(user, set()).update(f for f in friends or () if f)
    return {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets[a]
            if a < b and a in sets.get(b, ())}


def test_changes_equal_comparing_all_counts(spark):
    rng = random.Random(4)
    names = [str(n) for n in range(14)]
    old = [(u, rng.sample(names, 8) + [None, ""]) for u in names] + [("3", None), ("3", ["3", "5"])]
    new = [(u, [f for f in friends if f != "7"] if u in "25" else friends)
           for u, friends in old if u != "9" and friends] + [("new", ["1"]), ("1", ["new"])]

    def run(a, b):
        frames = [spark.createDataFrame(rows, "user_id string, friends array<string>") for rows in (a, b)]
        return sorted(map(tuple, friendship_changes(*frames).collect()))

    before, after = counts(old), counts(new)
    expected = sorted((*p, before.get(p), after.get(p)) for p in before.keys() | after.keys()
                      if before.get(p) != after.get(p))
    assert expected and run(old, new) == expected
    assert run(new, old) == [(a, b, n, o) for a, b, o, n in expected]
    assert run(old, old[::-1]) == []
    assert run([], new) == sorted((*p, None, n) for p, n in after.items())
