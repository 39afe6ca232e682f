"""Tables with one current row for each key, into which any number of loads are merged.

A load is a folder of its own below the table, and counts once Spark has marked it complete, so
a stopped load changes nothing and can be run again. The current row of a key is the greatest of
all its rows, null lowest. A greatest row does not depend on the order or number of loads, which
is why a load never has to read the table that it is merged into.

When loads have piled up, the current table is written as one whole folder and later reads
begin there. Nothing is deleted; folders before a whole one are left to a retention job. Only one
load or compaction may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.sources.outputs import entry_names, is_complete

COMPACT_EVERY = 20


def greatest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each ``key`` the row that is greatest in the columns of ``order``, one by one.

    ``order`` names all columns but the key. A key with very many rows is reduced in every
    task before the shuffle.
    """
    return (rows.groupBy(key).agg(F.max(F.struct(*order)).alias("row"))
            .select(key, "row.*").select(*rows.columns))


def _parts(spark: SparkSession, table: str) -> tuple[list[str], int]:
    """The complete folders that make up the current table, and the number of the last."""
    found = sorted(n for n in entry_names(spark, table) or () if n.startswith(("load-", "whole-"))
                   and is_complete(spark, f"{table}/{n}"))
    number = {n: int(n.split("-")[1]) for n in found}
    start = max((number[n] for n in found if n.startswith("whole-")), default=-1)
    return ([f"{table}/{n}" for n in found if number[n] >= start], max(number.values(), default=-1))


def read_merged(spark: SparkSession, table: str, key: str, order: list[str]) -> DataFrame:
    """The current row of every key."""
    return greatest_rows(spark.read.parquet(*_parts(spark, table)[0]), key, order)


def merge_load(rows: DataFrame, table: str, key: str, order: list[str],
               compact_every: int = COMPACT_EVERY) -> None:
    """Merge ``rows`` into ``table``, which the first load creates."""
    spark = rows.sparkSession
    _, last = _parts(spark, table)
    greatest_rows(rows, key, order).write.parquet(f"{table}/load-{last + 1:09}-{uuid.uuid4().hex}")
    parts, last = _parts(spark, table)
    if len(parts) > compact_every:
        read_merged(spark, table, key, order).write.parquet(
            f"{table}/whole-{last + 1:09}-{uuid.uuid4().hex}")
