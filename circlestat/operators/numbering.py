"""Whole numbers in place of long ids.

A number takes a fraction of the bytes of an id, in memory and when rows are moved. Numbers follow
the binary order of the ids, so comparing and ranking by number gives the same results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.session import cut_lineage


def numbered(ids: DataFrame) -> DataFrame:
    """``(id, number)`` of the distinct non-null values of a one-column table, from 0 on.

    There may be up to two thousand million of them. The driver sees one number a partition.
    """
    marked = cut_lineage(ids.toDF("id").where("id is not null").distinct().orderBy("id")
                         .withColumn("mark", F.monotonically_increasing_id()))
    # A mark holds the partition above its lowest 33 bits and the row's place there below.
    part, place = F.shiftright("mark", 33).cast("int"), F.col("mark").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(marked.groupBy(part).count().collect())
    before, starts = 0, []
    for i in range(max(sizes, default=0) + 1):
        starts.append(before)
        before += sizes.get(i, 0)
    return marked.select("id", (F.get(F.lit(starts), part) + place).cast("int").alias("number"))


def with_numbers(rows: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the ids in ``columns`` replaced by their numbers in ``names``."""
    return _replaced(rows, names.toDF("from", "to"), columns)


def with_ids(rows: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the numbers in ``columns`` replaced by their ids in ``names``."""
    return _replaced(rows, names.toDF("to", "from"), columns)


def _replaced(rows: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    def replace(left: DataFrame, column: str) -> DataFrame:
        return (left.join(pairs.withColumnRenamed("from", column), column)
                .drop(column).withColumnRenamed("to", column))
    return reduce(replace, columns, rows).select(*rows.columns)
