"""Best matches of sets against plain set operations, and what is moved to find them."""

import random

import pytest
from pyspark.sql import functions as F

from circlestat.operators import matches
from circlestat.operators.numbering import numbered, with_ids, with_numbers
from tests.conftest import rows_of


@pytest.mark.parametrize("step, few", [(4_000_000, 100_000), (300, 100), (1, 500)])
def test_best_matches_equal_set_operations(spark, monkeypatch, step, few):
    """Made-up sets; one holds every member, and some owners bar others."""
    monkeypatch.setattr(matches, "STEP", step)
    monkeypatch.setattr(matches, "FEW_MEMBERS", few)
    rng = random.Random(step)
    sets = {o: {rng.randrange(90) for _ in range(rng.randrange(12))} for o in range(150)} | {7: set(range(90))}
    barred = {o: {rng.randrange(150) for _ in range(rng.randrange(30))} for o in sets}
    rows = [(o, sorted(s), o % 3, sorted(barred[o]) if o % 4 else None) for o, s in sets.items()]
    table = spark.createDataFrame(rows, "owner int, members array<int>, trait bigint, barred array<int>")
    got = matches.best_matches(table, 6, lambda n, a, b: (n / (1.0 + (a == b)), n))
    want = []
    for o, own in sets.items():
        found = sorted((-len(own & s) / (1 + (o % 3 == p % 3)), -len(own & s), p) for p, s in sets.items()
                       if p != o and own & s and not (o % 4 and p in barred[o]))
        want += [(o, i + 1, p, -v, -n) for i, (v, n, p) in enumerate(found[:6])]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_no_row_for_each_pair_is_moved(spark):
    """2,000 made-up owners of one common member form 2 million pairs; only the best leave a task."""
    table = spark.range(2000).selectExpr("int(id) owner", "array(0) members", "1L trait", "array(int(id)) barred")
    got = matches.best_matches(table, 3, lambda n, a, b: (n.astype(float), n))
    assert got.where("owner = 5").orderBy("rank").select("other").collect() == [(0,), (1,), (2,)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and got.count() == 6000


def test_numbers_follow_the_order_of_ids(spark):
    ids = ["10", "9", "é", "Z", "a", "", "10", None]
    names = numbered(spark.createDataFrame([(i,) for i in ids], "user string"))
    assert rows_of(names) == sorted((i, n) for n, i in enumerate(sorted({i for i in ids if i is not None},
                                                                       key=str.encode)))
    rows = spark.createDataFrame([("a", 1, "Z"), ("10", 2, "10")], "x string, n int, y string")
    back = with_ids(with_numbers(rows, names, ["x", "y"]), names, ["x", "y"])
    assert back.columns == rows.columns and rows_of(back) == rows_of(rows)
    assert numbered(spark.range(0).select(F.col("id").cast("string"))).count() == 0
