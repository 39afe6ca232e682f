import itertools
from collections import defaultdict

import pytest

from circlestat.llm import source_mixing
from circlestat.llm.source_mixing import mix_sources, route_tokens, source_targets

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def mixed(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(mix_sources(df).collect(), key=str)


def test_targets_stop_at_twice_the_size():
    got = source_targets({"a": 100, "b": 500, "c": 400})
    assert got == {"a": 200.0, "b": 1300 * 2 / 3, "c": 1300 / 3}
    assert source_targets({"a": 10, "b": 10}) == {"a": 20.0, "b": 10.0}
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0.0}


def test_flow_is_cheapest_among_all_integer_routes():
    """All splits of a tiny network, each token priced by how often its pattern was used."""
    patterns = {("a",): 3, ("a", "b"): 4, ("b",): 2}
    for want in ({"a": 4, "b": 5}, {"a": 9, "b": 1}, {"a": 2, "b": 11}):
        got = route_tokens(patterns, want)

        def cost(use):
            return sum(min(u, n) + 3 * max(0, u - n) for u, n in zip(use, patterns.values()))

        best, most = None, -1
        for a, ab_a, ab_b, b in itertools.product(range(7), range(9), range(9), range(5)):
            if ab_a + ab_b <= 8 and a + ab_a <= want["a"] and ab_b + b <= want["b"]:
                total, price = a + ab_a + ab_b + b, cost((a, ab_a + ab_b, b))
                if total > most or (total == most and price < best):
                    best, most = price, total
        assert sum(got.values()) == most and cost(got.values()) == best


def test_sources_come_near_their_targets(spark, rng):
    rows = [(i, "w " * rng.randrange(1, 50), rng.choice(["a", "a", "a", "b", "c", "é", None]),
             "x", 0) for i in range(3000)]
    got = mixed(spark, rows)
    assert got == mixed(spark, rows[::-1])
    source = {r[0]: r[2] for r in rows}
    taken, size = defaultdict(int), defaultdict(int)
    for r in got:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        assert r.taken <= 2 * r["size"]
    targets = source_targets({f"={s}" if s else "~": n for s, n in size.items()})
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == size[s]
        assert r.target == pytest.approx(targets[f"={s}" if s else "~"])
        assert abs(taken[s] - r.target) <= 50


def test_odd_rows(spark):
    got = mixed(spark, [(1, None, None, "", 0), (2, "", "a", "", 0), (None, "w " * 9, "a", "", 0),
                        (3, "w " * 9, "a", "", 0), (3, "w " * 9, "a", "", 0)])
    assert len(got) == 5 and sum(r["size"] for r in got) == 27
    assert mixed(spark, []) == []


def test_overlapping_sources(spark):
    df = spark.createDataFrame([(i, "w " * 10, ["a", "b"] if i % 2 else ["a"]) for i in range(40)],
                               "doc_id long, text string, source array<string>")
    got = mix_sources(df).collect()
    assert {r.source_size for r in got} == {400, 600}
    assert all(r.taken <= 20 for r in got)


def test_many_sources_are_mixed_like_few(spark, rng, monkeypatch):
    rows = [(i, "w " * rng.randrange(0, 50), [f"host{min(int(rng.expovariate(0.1)), 40)}"])
            for i in range(600)]
    rows += [(600 + i, "w " * 9, [["x", "y"], ["x"], [None]][i % 3]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    few = sorted(mix_sources(df).collect())
    monkeypatch.setattr(source_mixing, "MAX_PATTERNS", 5)
    many = sorted(mix_sources(df).collect())
    assert [r.target for r in many] == pytest.approx([r.target for r in few])
    assert [r[:3] + r[4:] for r in many] == [r[:3] + r[4:] for r in few]
