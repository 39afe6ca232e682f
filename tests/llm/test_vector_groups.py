import numpy as np
import pytest

from circlestat.llm import vector_groups
from circlestat.llm.vector_groups import near_vector_groups


def result(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int, key string")
    return near_vector_groups(df).collect()


def brute(vectors):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(unit))
    while True:
        new = np.minimum(root, np.where(linked, root, len(root)).min(1))
        if (new == root).all():
            return linked.sum(1), root
        root = new


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 64)
    random = np.random.RandomState(3)
    parts = []
    for copies in (1,) * 200 + (2,) * 60 + (9,) * 10 + (300,):
        centre = random.standard_normal(64)
        parts.append(centre + 0.2 * random.standard_normal((copies, 64)))
    parts += [np.concatenate(parts)[:100], np.repeat(parts[-1][:1], 150, axis=0)]  # equal ones
    vectors = np.concatenate(parts).astype(np.float32)
    n_links, root = brute(vectors)
    got = result(spark, [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)])
    assert len(got) == len(vectors)
    assert all(r.n_links <= n_links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.99 * n_links.sum()
    assert np.mean([r.component_id == root[r.vec_id] for r in got]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("filled, length", [(32, 64), (48, 768), (3, 3), (2, 2)])
def test_padded_and_short_vectors_are_found(spark, filled, length):
    random = np.random.RandomState(5)
    centres = random.standard_normal((300, filled))
    near = centres + 0.15 * random.standard_normal(centres.shape)
    vectors = np.zeros((600, length), np.float32)
    vectors[:, :filled] = np.concatenate([centres, near])
    n_links, _ = brute(vectors)
    got = result(spark, [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)])
    assert all(r.n_links <= n_links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.99 * n_links.sum()


def test_vectors_that_differ_in_a_small_last_component(spark):
    rows = [(1, [1.0, 1.0, 0.01], 1, "x"), (2, [1.0, 1.0, -0.01], 1, "x")]
    assert [(r.n_links, r.component_id) for r in result(spark, rows)] == [(1, 1), (1, 1)]


def test_odd_rows(spark):
    good, nan, inf = [1.0, 2.0, 3.0], float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 3.0]), (5, [nan, 2.0, 3.0]),
            (6, [inf, 2.0, 3.0]), (7, good), (7, good), (9, [2.0, 4.0, 6.0]), (10, good[:2]),
            (None, good), (11, [5.0])]
    got = sorted((str(r.vec_id), r.n_links, r.component_id)
                 for r in result(spark, [(i, v, 0, "") for i, v in rows]))
    assert got == sorted([(str(i), 0, i) for i in (1, 2, 3, 4, 5, 6, 10, 11)]
                         + [("7", 2, 7), ("7", 2, 7), ("9", 2, 7), ("None", 2, 7)])
    assert result(spark, []) == []
