import numpy as np
import pytest

from circlestat.llm import vector_search
from circlestat.llm.vector_search import index_vectors, search_vectors

SCHEMA = "vec_id long, embedding array<float>, size int, shard string, ids int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 0) for i, v in rows], SCHEMA)


def result(spark, rows, asked, k=10):
    index = index_vectors(frame(spark, rows), most_ids=k + 1)
    found = search_vectors(index, frame(spark, asked), k).collect()
    assert len({(r.query_id, r.rank) for r in found}) == len(found)
    answer = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        answer.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(answer[r.query_id])
    return answer


def brute(rows, asked, k=10):
    """The exact answer, by distances computed one by one."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(np.float64)
    answer = {}
    for query, vector in asked:
        distance = np.sqrt(((vectors - np.float32(vector).astype(np.float64)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
        answer[query] = [(int(ids[i]), float(distance[i])) for i in order]
    return answer


@pytest.mark.parametrize("dimensions, shard_rows", [(64, 700), (64, 16_384), (300, 1000)])
def test_recall_and_exact_scores(spark, monkeypatch, dimensions, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    random = np.random.RandomState(dimensions)
    parts = [random.standard_normal((1500, dimensions)).astype(np.float32)]
    for copies in (2, 5, 40, 900):  # near copies, from few to many
        centre = random.standard_normal(dimensions)
        parts.append((centre + 0.1 * random.standard_normal((copies, dimensions))).astype(np.float32))
    parts.append(np.repeat(parts[0][:1], 300, 0))  # equal ones
    rows = list(enumerate(np.concatenate(parts).tolist()))
    asked = rows[::30]
    exact, got = brute(rows, asked), result(spark, rows, asked)
    assert set(got) == set(exact)
    hits = 0
    for query, near in got.items():
        every = dict(brute(rows, [(query, rows[query][1])], len(rows))[query])
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(every[i], rel=1e-12, abs=1e-12) for i, score in near)
        hits += len({i for i, _ in near} & {i for i, _ in exact[query]})
    assert hits >= 0.97 * 10 * len(asked)
    equal = [i for i in range(2447, 2747)]
    assert [i for i, _ in got[0]] == equal[:10]


def test_few_candidates_and_odd_rows(spark):
    good, nan, inf = [1.0, 2.0, 3.0], float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 3.0]), (5, [nan, 2.0, 3.0]),
            (6, [inf, 2.0, 3.0]), (7, good), (7, good), (8, [1.0, 2.0, 4.0]), (9, good),
            (10, good[:2]), (None, good), (11, [1.0, 2.0, 2.0]), (12, [3e38, 0.0, 0.0])]
    got = result(spark, rows, rows)
    assert set(got) == {7, 8, 9, 11, 12}
    assert got[7] == [(9, 0.0), (8, 1.0), (11, 1.0), (12, pytest.approx(3e38))]
    assert got[8][:3] == [(7, 1.0), (9, 1.0), (11, 2.0)]
    assert result(spark, rows, [(99, good)], k=2) == {99: [(7, 0.0), (9, 0.0)]}


def test_empty_tables(spark):
    assert result(spark, [], []) == {} == result(spark, [(1, [1.0])], []) == result(spark, [], [(1, [1.0])])
