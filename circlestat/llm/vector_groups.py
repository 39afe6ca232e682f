"""Near-duplicate vectors by spherical-cap filters.

Vectors are first turned at random into a space of at least 64 dimensions, which keeps their
cosines and spreads each one over all dimensions, also those that are short or mostly zero.
Random directions are then combined from a code for each half of the dimensions: the score of a
combined direction is the sum of two short scores, so a few hundred short products decide
over thousands of directions. A vector is filed under every direction that it exceeds a
threshold for. Vectors at a cosine of 0.95 share a direction almost surely, unrelated ones
rarely, and all pairs under one direction are verified exactly.

Equal vectors are compared once and carry their number. Each direction's vectors are cut into
blocks, and each pair of blocks is one group of bounded size. Pairs are counted under the
first direction they share only, and leave a group as counts and spanning links, never as
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.components import components
from circlestat.llm.workspace import stored

COSINE = 0.95
CODE_SIZE = 128
#: Standard deviations a direction must be exceeded by; about 16 of 16,384 directions are.
DEVIATIONS = 3.1
LEAST_DIRECTIONS = 20
BLOCK_ROWS = 2048
LEAST_DIMENSIONS = 64
_SEED = 4


@lru_cache(maxsize=4)
def _rotation(dimensions: int) -> np.ndarray:
    """A fixed random matrix with orthonormal rows, at least :data:`LEAST_DIMENSIONS` wide."""
    shape = max(dimensions, LEAST_DIMENSIONS), dimensions
    return np.linalg.qr(np.random.RandomState(_SEED + 1).standard_normal(shape))[0].T


@lru_cache(maxsize=16)
def _codes(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit directions for the first and the second half of the dimensions."""
    random = np.random.RandomState(_SEED)
    sizes = (dimensions + 1) // 2, dimensions // 2
    codes = [random.standard_normal((CODE_SIZE, n)) for n in sizes]
    return tuple(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes)


def exceeded_directions(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and direction of every direction that the unit vectors exceed.

    A vector that exceeds few is filed under its :data:`LEAST_DIRECTIONS` best ones.
    """
    rotation = _rotation(unit.shape[1])
    first, second = _codes(rotation.shape[1])
    half = first.shape[1]
    threshold = DEVIATIONS * np.sqrt(2 / rotation.shape[1])
    rows, directions = [], []
    for at in range(0, len(unit), 256):
        part = unit[at:at + 256] @ rotation
        scores = ((part[:, :half] @ first.T)[:, :, None]
                  + (part[:, half:] @ second.T)[:, None, :]).reshape(len(part), -1)
        least = np.partition(scores, -LEAST_DIRECTIONS, axis=1)[:, -LEAST_DIRECTIONS]
        over = scores >= np.minimum(threshold, least)[:, None]
        row, direction = np.nonzero(over)
        rows.append(row + at)
        directions.append(direction)
    return np.concatenate(rows), np.concatenate(directions)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filed(vectors: DataFrame) -> DataFrame:
    """``(key, vector, copies, size, directions)`` for ``vectors (key, vector, copies)``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                unit = _unit(own.column(1).flatten().to_numpy().reshape(-1, size))
                row, direction = exceeded_directions(unit)
                cuts = np.searchsorted(row, np.arange(len(unit) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [*own.columns, pa.array(np.full(len(unit), size, np.int32)),
                     pa.ListArray.from_arrays(pa.array(cuts),
                                              pa.array(direction.astype(np.int32)))],
                    ["key", "vector", "copies", "size", "directions"])

    return vectors.select("key", "vector", "copies").mapInArrow(
        make, "key long, vector array<double>, copies long, size int, directions array<int>")


def _spanning(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row that each row is connected to."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(root)).min(1, initial=len(root))
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _verify(cosine: float):
    def links(table: pa.Table) -> pa.Table:
        """Exact links of one pair of blocks under one direction."""
        table = table.combine_chunks()
        key, side = table["key"].to_numpy(), table["side"].to_numpy()
        one, here = table["one"][0].as_py(), table["direction"][0].as_py()
        size = table["size"][0].as_py()
        unit = _unit(table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size))
        lists = table["directions"].combine_chunks()
        flat, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(key)), lengths)
        earlier = flat < here
        names, column = np.unique(flat[earlier], return_inverse=True)
        before = np.zeros((len(key), len(names)), np.float32)
        before[row[earlier], column] = 1
        linked = unit @ unit.T >= cosine
        if not one:
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        new = linked & (before @ before.T == 0)
        root = _spanning(linked)
        some = linked.any(1)
        return pa.table({"key": key[some], "links": (new @ table["copies"].to_numpy())[some],
                         "other": key[root[some]]})

    return links


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row for each row of ``vectors``.

    ``n_links`` counts the other vectors found at a cosine of at least ``cosine``, computed
    in double precision; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the rows that bear it. Vectors that are null, empty or zero, or hold a
    null, NaN or infinite component, link with nothing, nor do vectors of different lengths.
    Rows that repeat with the same id and vector are one vector and get the same result.
    """
    vector = F.col(vector_col).cast("array<double>")
    good = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    good = F.coalesce(good, F.lit(False))
    # Vectors that link with nothing are told apart by their id.
    key = F.when(good, F.xxhash64(vector)).otherwise(F.xxhash64(F.lit("alone"), id_col, vector_col))
    rows = vectors.select(F.col(id_col).alias("id"), key.alias("key"), good.alias("good"),
                          vector.alias("vector"))
    distinct = (rows.where("good").groupBy("key", "id").agg(F.first("vector").alias("vector"))
                .groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies")))
    filed = stored(_filed(distinct), "filed-vectors")
    entry = filed.select("*", F.explode("directions").alias("direction"))

    # Directions that hold many vectors are cut into blocks by the hash of the vector's key.
    blocks = (entry.groupBy("size", "direction").count().where(F.col("count") > BLOCK_ROWS)
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"))
    dealt = (entry.join(blocks, ["size", "direction"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("side", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("side", "with")).withColumn("high", F.greatest("side", "with"))
             .withColumn("one", F.expr("low = high")).drop("blocks", "with"))
    found = stored(dealt.groupBy("size", "direction", "low", "high").applyInArrow(
        _verify(cosine), "key long, links long, other long"), "vector-links")

    counts = (filed.select("key", F.expr("copies - 1").alias("links"))
              .unionAll(found.select("key", "links"))
              .groupBy("key").agg(F.sum("links").alias("n_links")))
    groups = components(found.toDF("a", "links", "b"))
    named = (rows.select("id", "key").join(counts, "key", "left")
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
