"""Keyed result tables updated by micro-batches.

A micro-batch in ``update`` mode emits the full current value of every key it changed.
Those rows are appended below ``<root>/batch_id=<n>``; the current table is, per key,
the row of the highest batch id.  A batch that is replayed after a failure emits the
same full values again, so a second copy can never change the current table.

Every ``compact_every`` batches the current table is written whole as a snapshot below
``<root>/_snapshot/batch_id=<n>``, and a marker row is added to ``<root>/_snapshot_done``
only after that write has succeeded.  Readers start from the newest marked snapshot and
add the deltas written after it, so the rows read stay proportional to the number of keys
plus recent changes, not to the whole history.  Folders starting with ``_`` are not part
of the delta table's partitions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows below ``root``."""
    batch.write.mode("append").parquet(f"{root}/batch_id={batch_id}")


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None) -> int | None:
    try:
        marks = spark.read.parquet(f"{root}/_snapshot_done")
    except AnalysisException:
        return None
    if upto is not None:
        marks = marks.filter(F.col("batch_id") <= upto)
    return marks.agg(F.max("batch_id")).first()[0]


def read_current(spark: SparkSession, root: str, keys: Sequence[str],
                 values: Sequence[str], upto: int | None = None) -> DataFrame:
    """Per key, the values written by the latest batch (up to batch ``upto``)."""
    deltas = spark.read.parquet(root).select(*keys, *values, "batch_id")
    if upto is not None:
        deltas = deltas.filter(F.col("batch_id") <= upto)
    snapshot_id = _latest_snapshot(spark, root, upto)
    rows = deltas
    if snapshot_id is not None:
        snapshot = (spark.read.parquet(f"{root}/_snapshot/batch_id={snapshot_id}")
                    .select(*keys, *values).withColumn("batch_id", F.lit(snapshot_id)))
        rows = snapshot.unionByName(deltas.filter(F.col("batch_id") > snapshot_id))
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str],
            batch_id: int) -> None:
    """Write the current table as of ``batch_id`` as a snapshot, then mark it done."""
    current = read_current(spark, root, keys, values, upto=batch_id)
    current.write.mode("append").parquet(f"{root}/_snapshot/batch_id={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append") \
        .parquet(f"{root}/_snapshot_done")


def keyed_sink(root: str, keys: Sequence[str], values: Sequence[str],
               compact_every: int = 100):
    """A ``foreachBatch`` function that appends changed keys and compacts periodically."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys, values, batch_id)
    return sink


def mark_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that a batch has published its rows, of which there may be none."""
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append") \
        .parquet(f"{root}/_published")


def read_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the newest marked batch published (a snapshot in every batch)."""
    newest = spark.read.parquet(f"{root}/_published").agg(F.max("batch_id")).first()[0]
    return (spark.read.parquet(root).filter(F.col("batch_id") == newest)
            .drop("batch_id").distinct())
