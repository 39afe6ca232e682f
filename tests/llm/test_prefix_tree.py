import hashlib
import random

import pytest

from circlestat.llm import prefix_tree as tree
from tests.llm.brute import WORD

# All turns in this file are made up for the test.
SCHEMA = "conv_id long, turn int, role string, text string, node string, words int"


def brute(conversations):
    """Every node's row, from a dict of conversation id to its list of (role, text)."""
    members = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     len(children), len(leaves), saved,
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def result(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    others = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(r) for r in tree.prefix_tree(turns, others).collect()), key=str)


@pytest.mark.parametrize("popular, piece", [(10_000, 50_000), (1, 3)])
def test_tree_of_random_conversations(spark, monkeypatch, popular, piece):
    monkeypatch.setattr(tree, "POPULAR_CHILDREN", popular)
    monkeypatch.setattr(tree, "PIECE_IDS", piece)
    rng = random.Random(popular)
    texts = ["hello there", "", "a  b\tc", "ü ½", "one"]
    said = {i: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(5))]
            for i in range(150)}
    said |= {i: [("u", "hello there"), ("a", "same")] for i in range(200, 260)}
    rows = [(i, n, *turn) for i, turns in said.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert result(spark, rows, said) == brute(said)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, "x"), (1, 0, None, "x"), (2, 5, "u", "first"),
            (2, 6, "", "x"), (3, 0, "u", None), (None, 0, "u", "lost"),
            (4, 0, "u", "word " * 100_000)]
    said = {1: [("u", "first"), ("", "x"), ("", "x")], 2: [("u", "first"), ("", "x")],
            3: [("u", "")], 4: [("u", "word " * 100_000)], 9: []}
    assert result(spark, rows, [9, 9, 1, None]) == brute(said)


def test_role_and_text_are_told_apart(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "", "abc")]
    assert result(spark, rows) == brute({i: [turn] for i, _, *turn in rows for turn in [tuple(turn)]})


def test_no_conversations(spark):
    assert result(spark, []) == [] == result(spark, [], [])
    assert result(spark, [], [7]) == brute({7: []})
