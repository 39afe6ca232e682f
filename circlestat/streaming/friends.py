"""Streaming mutual-friend counts.

Friend-list rows arrive over time; later rows of a user add to its set and never remove.
The edge table written below ``<output>/edges`` is the state of the query: each batch
appends the edges it adds.  A pair's count can only change when one of its two sets
changes, so each batch recounts only the reciprocal pairs of users that gained an edge,
from the sets of these users and their friends, and publishes the new full counts below
``<output>/counts``.  The pairs with the most mutual friends are kept below ``<output>/top``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlestat.operators import friends as fr
from circlestat.operators import mutual as mu
from circlestat.operators.joins import semi_join
from circlestat.sources.tables import FRIEND_LISTS
from circlestat.streaming.reviews import file_stream
from circlestat.streaming.tables import (
    append_batch, compact, mark_batch, read_current, read_latest_batch,
)

_EDGE_SCHEMA = "user_id string, friend_id string, batch_id bigint"
_COUNT_SCHEMA = "user_a string, user_b string, mutual_count bigint"


def friend_list_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream friend-list rows (``friend_lists`` layout)."""
    return file_stream(spark, folder, FRIEND_LISTS, file_glob, max_files_per_trigger)


def _edges_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    try:
        rows = spark.read.schema(_EDGE_SCHEMA).parquet(root)
    except AnalysisException:
        rows = spark.createDataFrame([], _EDGE_SCHEMA)
    return rows.filter(F.col("batch_id") < batch_id).select("user_id", "friend_id")


def update_counts(batch: DataFrame, batch_id: int, output: str,
                  compact_every: int = 100) -> None:
    """Fold one batch of friend-list rows into the edge table and recount changed pairs.

    Replaying a batch finds the same new edges (only earlier batches count as known)
    and writes the same counts again, so the current table does not change.
    """
    spark = batch.sparkSession
    edges_root, counts_root = f"{output}/edges", f"{output}/counts"
    known = _edges_before(spark, edges_root, batch_id)
    if known.limit(1).count() == 0:
        # Nothing was known before this batch (the backfill): every pair is new, so
        # the all-pairs plan counts them in one pass.
        append_batch(fr.friend_edges(batch), edges_root, batch_id)
        edges = _edges_before(spark, edges_root, batch_id + 1).distinct()
        counts = mu.all_mutual_friend_counts(edges, hot=fr.hot_users_of_lists(batch))
        append_batch(counts, counts_root, batch_id)
        return
    added = fr.friend_edges(batch).join(semi_join(known, batch, "user_id"),
                                        ["user_id", "friend_id"], "left_anti")
    append_batch(added, edges_root, batch_id)

    # Only the sets of the changed users and of their friends matter.
    everything = _edges_before(spark, edges_root, batch_id + 1)
    changed = spark.read.schema(_EDGE_SCHEMA).parquet(
        f"{edges_root}/batch_id={batch_id}").select("user_id")
    own = semi_join(everything, changed, "user_id")
    around = own.select(F.col("friend_id").alias("user_id")).unionByName(changed)
    edges = semi_join(everything, around, "user_id").distinct()
    pairs = mu.reciprocal_among(
        own.filter(F.col("user_id") != F.col("friend_id"))
        .select(F.least("user_id", "friend_id").alias("user_a"),
                F.greatest("user_id", "friend_id").alias("user_b"))
        .distinct(),
        edges)
    hot, n_hot = fr.hot_users(edges)
    counts = mu.mutual_friend_counts_of(mu.attach_degrees(pairs, edges), edges, hot, n_hot)
    append_batch(counts, counts_root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, counts_root, ["user_a", "user_b"], ["mutual_count"], batch_id)


def update_top(batch: DataFrame, batch_id: int, output: str, k: int) -> None:
    """Update the counts, then publish the ``k`` pairs with the most mutual friends.

    Sets only grow, so no count ever falls and no pair goes away: the new top pairs are
    among the published ones and those that this batch recounted.
    """
    spark = batch.sparkSession
    update_counts(batch, batch_id, output)
    rows = spark.read.schema(_COUNT_SCHEMA).parquet(f"{output}/counts/batch_id={batch_id}")
    try:
        rows = rows.unionByName(read_latest_batch(spark, f"{output}/top"))
    except AnalysisException:
        pass  # nothing has been published yet
    counts = rows.groupBy("user_a", "user_b").agg(F.max("mutual_count").alias("mutual_count"))
    append_batch(mu.top_pairs(counts, k), f"{output}/top", batch_id)
    mark_batch(spark, f"{output}/top", batch_id)


def start_top_pairs(friend_rows: DataFrame, output: str, checkpoint: str, k: int = 10,
                    available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the ``k`` pairs with the most mutual friends current.

    Read them with :func:`circlestat.streaming.tables.read_latest_batch` of ``<output>/top``.
    """
    writer = (friend_rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_top(batch, batch_id, output, k)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_mutual_friend_counts(friend_rows: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps mutual-friend counts of reciprocal pairs current."""
    writer = (friend_rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_counts(batch, batch_id, output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_mutual_friend_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current ``(user_a, user_b, mutual_count)`` table."""
    try:
        return read_current(spark, f"{output}/counts", ["user_a", "user_b"], ["mutual_count"])
    except AnalysisException:
        return spark.createDataFrame([], _COUNT_SCHEMA)
