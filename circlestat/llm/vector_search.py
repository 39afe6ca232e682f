"""Nearest vectors by small-world graphs, one for each shard.

Equal vectors are indexed once. The others are dealt into shards by hash, and each shard becomes
a hierarchical navigable small-world graph: a node has links to near but varied nodes of its
layer that were placed before it, and back from later ones; a node of the lowest layer is also in
the next with a chance of one in :data:`LINKS`. The links of all nodes and layers are stored as one
flat array of row numbers, next to one flat array of vectors.

A search walks all queries of a block through a shard's graph at once, from the top layer down.
Each shard returns its nearest nodes with their exact distances, and the best of all shards stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored
from circlestat.operators.joins import bounded_broadcast

#: A shard holds at most about so many vectors, and so many components.
SHARD_ROWS = 16_384
SHARD_VALUES = 1 << 22
LINKS = 16
#: Nearest earlier nodes that a node's links are chosen from.
CANDIDATES = 96
#: Nodes that a search keeps in view; more find more and take longer.
WIDTH = 96
#: Nodes that a search looks around at once for each query.
STRIDE = 4
QUERY_ROWS = 4096
_ROWS_AT_ONCE = 128


def _varied(near: np.ndarray, distance: np.ndarray, points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's ``near`` nodes (ascending by ``distance``, -1 for none).

    A node is taken if it is nearer to the row's own node than to all taken before, so that
    links lead in different directions. The nearest of the others fill the places left.
    """
    rows, width = near.shape
    own = points[near]
    norm = (own * own).sum(2)
    between = norm[:, :, None] + norm[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    taken, there = np.zeros((rows, width), bool), near >= 0
    for i in range(width):
        blocked = (taken & (between[:, i] < distance[:, i, None])).any(1)
        taken[:, i] = there[:, i] & ~blocked & (taken.sum(1) < most)
    order = np.argsort(np.where(taken, 0, np.where(there, 1, 2)), 1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


def _earlier(points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest ``width`` before it and their squared distances."""
    n = len(points)
    near, distance = np.full((n, width), -1, np.int32), np.full((n, width), np.inf, np.float32)
    norm = (points * points).sum(1)
    for at in range(0, n, 512):
        stop = min(at + 512, n)
        d = norm[at:stop, None] + norm[:stop] - 2 * points[at:stop] @ points[:stop].T
        d[np.arange(at, stop)[:, None] <= np.arange(stop)] = np.inf
        best = np.argpartition(d, min(width, stop) - 1, 1)[:, :width]
        value = np.take_along_axis(d, best, 1)
        order = np.argsort(value, 1)
        best, value = np.take_along_axis(best, order, 1), np.take_along_axis(value, order, 1)
        near[at:stop, :best.shape[1]] = np.where(value < np.inf, best, -1)
        distance[at:stop, :best.shape[1]] = value
    return near, distance


def _layer(points: np.ndarray, most: int) -> np.ndarray:
    """The links among ``points``, up to ``most`` for each, -1 where there are fewer."""
    near, distance = _earlier(points, min(CANDIDATES, len(points)))
    links = np.full((len(points), LINKS), -1, np.int32)
    for at in range(0, len(points), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        chosen = _varied(near[part], distance[part], points, LINKS)
        links[part, :chosen.shape[1]] = chosen
    # Each link also leads back; of all links of a node, a varied choice remains.
    row, place = np.nonzero(links >= 0)
    other = links[row, place]
    length = ((points[row] - points[other]) ** 2).sum(1)
    start, end = np.concatenate([row, other]), np.concatenate([other, row])
    length = np.concatenate([length, length])
    order = np.lexsort((length, start))
    start, end, length = start[order], end[order], length[order]
    rank = np.arange(len(start)) - np.searchsorted(start, start)
    both = np.full((len(points), CANDIDATES), -1, np.int32)
    far = np.full(both.shape, np.inf, np.float32)
    shown = rank < CANDIDATES
    both[start[shown], rank[shown]], far[start[shown], rank[shown]] = end[shown], length[shown]
    found = np.full((len(points), most), -1, np.int32)
    for at in range(0, len(points), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        found[part] = _varied(both[part], far[part], points, most)
    return found


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The flat neighbour array of a graph over ``vectors``, and the size of each layer.

    Row ``i`` belongs to every layer of more than ``i`` nodes, the lowest first. It has
    ``2 * LINKS`` places there and ``LINKS`` in the others; -1 fills places without a link.
    """
    scale = np.abs(vectors).max(initial=0) or 1.0
    points = (vectors / scale).astype(np.float32)
    sizes = [len(points)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers = [_layer(points[:n], LINKS if i else 2 * LINKS) for i, n in enumerate(sizes)]
    return np.concatenate([x.ravel() for x in layers]), np.array(sizes, np.int32)


def _distances(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Euclidean distance of each query to each of its ``nodes``."""
    return np.sqrt(((vectors[nodes] - queries[:, None, :]) ** 2).sum(2))


def _walk(vectors, links, queries, nodes, width, stride) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``width`` nodes of a layer for each query, beginning at ``nodes``."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    seen[rows, nodes] = True
    distance = _distances(vectors, nodes, queries)
    open_ = np.ones(nodes.shape, bool)
    while True:
        next_ = np.argsort(np.where(open_, distance, np.inf), 1)[:, :stride]
        some = np.take_along_axis(open_, next_, 1)
        if not some.any():
            return nodes, distance
        around = np.where(some[:, :, None], links[np.take_along_axis(nodes, next_, 1)], -1)
        around = np.sort(around.reshape(len(queries), -1), 1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        np.put_along_axis(open_, next_, False, 1)
        fresh = ~seen[rows, around]
        seen[rows, around] = True
        keep = fresh.any(0)
        around, fresh = around[:, keep], fresh[:, keep]
        reached = np.full(around.shape, np.inf)
        row, place = np.nonzero(fresh)
        for at in range(0, len(row), 16_384):
            r, p = row[at:at + 16_384], place[at:at + 16_384]
            reached[r, p] = np.sqrt(((vectors[around[r, p]] - queries[r]) ** 2).sum(1))
        nodes = np.concatenate([nodes, around], 1)
        distance = np.concatenate([distance, reached], 1)
        open_ = np.concatenate([open_, fresh], 1)
        best = np.argsort(distance, 1, kind="stable")[:, :width]
        nodes, distance, open_ = (np.take_along_axis(x, best, 1) for x in (nodes, distance, open_))


def search_graph(vectors: np.ndarray, flat: np.ndarray, sizes: np.ndarray, queries: np.ndarray,
                 width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Near nodes for each query, nearest first, with exact distances (infinite: none)."""
    nodes, end = np.zeros((len(queries), 1), np.int64), len(flat)
    for layer in range(len(sizes) - 1, -1, -1):
        most = LINKS if layer else 2 * LINKS
        links = flat[end - sizes[layer] * most:end].reshape(-1, most)
        end -= links.size
        nodes, distance = _walk(vectors, links, queries, nodes, *((1, 1) if layer else (width, STRIDE)))
    return nodes, distance


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _graph_of_shard(table: pa.Table) -> pa.Table:
    size = table["size"][0].as_py()
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    flat, sizes = build_graph(vectors.reshape(-1, size))
    ids = table["ids"].combine_chunks()
    arrays = {"ids": ids.flatten(), "n_ids": ids.value_lengths(), "vectors": pa.array(vectors),
              "links": pa.array(flat), "layers": pa.array(sizes)}
    return pa.table({"size": table["size"][:1], "shard": table["shard"][:1]} | {
        name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        for name, x in arrays.items()})


def index_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  most_ids: int = 11) -> DataFrame:
    """The graphs of all usable ``vectors``, one row for each shard.

    Columns: ``size`` (components), ``shard``, and the flat arrays ``ids``, ``n_ids``
    (number of ids of each node), ``vectors``, ``links`` and ``layers``. Of equal vectors the
    ``most_ids`` smallest ids are kept, one more than a search may ask for. Vectors that are
    null, zero or hold a null or non-finite component are left out, and so are null ids.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & _usable(vector)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
        F.xxhash64(vector).alias("hash"))
    equal = Window.partitionBy("hash", "vector").orderBy("id")
    nodes = (rows.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= most_ids)
             .groupBy("hash", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
             .withColumn("size", F.size("vector")))
    nodes = stored(nodes, "graph-nodes")
    rows_each = F.greatest(F.least(F.lit(SHARD_ROWS), F.floor(SHARD_VALUES / F.col("size"))), F.lit(1))
    shards = (nodes.groupBy("size").count()
              .select("size", F.ceil(F.col("count") / rows_each).cast("int").alias("shards")))
    return stored(
        nodes.join(bounded_broadcast(shards), "size")
        .withColumn("shard", F.pmod(F.shiftright("hash", 8), "shards").cast("int"))
        .select("size", "shard", "ids", "vector").groupBy("size", "shard").applyInArrow(
            _graph_of_shard, "size int, shard int, ids array<long>, n_ids array<int>, "
                             "vectors array<double>, links array<int>, layers array<int>"),
        "vector-graphs")


def _search(k: int):
    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest ``k`` ids of one shard for each query of one block."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(asked):
            size = shard["size"][0].as_py()
            ids, n_ids, vectors, flat, sizes = (
                shard[name].combine_chunks().flatten().to_numpy()
                for name in ("ids", "n_ids", "vectors", "links", "layers"))
            vectors, start = vectors.reshape(-1, size), np.cumsum(n_ids) - n_ids
            query_ids = asked["id"].to_numpy()
            queries = asked["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            for at in range(0, len(queries), 256):
                nodes, distance = search_graph(vectors, flat, sizes, queries[at:at + 256],
                                               max(WIDTH, 2 * k))
                row, place = np.nonzero(distance < np.inf)
                node, score = nodes[row, place], distance[row, place]
                times = n_ids[node]
                of = np.repeat(np.arange(len(row)), times)
                near = ids[np.repeat(start[node], times) + np.arange(len(of))
                           - np.repeat(np.cumsum(times) - times, times)]
                query, score = query_ids[at + row[of]], score[of]
                other = near != query
                query, near, score = query[other], near[other], score[other]
                order = np.lexsort((near, score, query))
                query, near, score = query[order], near[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((query[first], near[first], score[first]))
        query, near, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query, "vec_id": near, "score": score})

    return search


def search_vectors(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: ``(query_id, rank, vec_id, score)``.

    ``score`` is the Euclidean distance in double precision, ties go to the smaller id. A
    query's own id is never its result. Vectors are only compared with those of their length;
    unusable queries (see :func:`index_vectors`) have no rows, and one with fewer than ``k``
    candidates has a row for each. An index answers up to one id less than it kept for equal
    vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    asked = queries.where(F.col(id_col).isNotNull() & _usable(vector)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")).distinct()
    asked = stored(asked, "vector-queries")
    blocks = F.lit(max(1, -(-asked.count() // QUERY_ROWS)))
    # Renamed, since a frame that is grouped with the index may not share its columns.
    shards = bounded_broadcast(index.select(F.col("size").alias("size"), F.col("shard").alias("shard")))
    asked = (asked.withColumn("size", F.size("vector")).join(shards, "size")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = "size", "shard", "block"
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
