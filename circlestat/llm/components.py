"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored


def _with_smallest(directed: DataFrame) -> DataFrame:
    """Each row ``(u, v)`` with the smallest ``v`` of its ``u`` as ``low``."""
    lows = directed.groupBy("u").agg(F.min("v").alias("low"))
    return directed.join(lows, "u")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; ``component`` is the smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. The number of rows never grows beyond
    the number of links, and the driver sees one checksum a round. Nodes without a link
    to another node have no row; null nodes are ignored.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        small = _with_smallest(large)
        small = (small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionAll(small.select("u", F.col("low").alias("v"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
