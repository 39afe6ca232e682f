"""Packing documents into training sequences of a fixed length.

Documents are dealt at random into shards of a few thousand, and each shard is packed by
best fit, largest first: a document goes to the sequence that it fills most tightly among
those without a conflict. A conflict is another copy or near-copy of the same text, or too
many documents of the same source. Sequences are kept by the room they have left; each source
and each group of copies has a bitmap of the sequences closed to it, so the search steps up
from the exact room needed until a bitmap operation leaves a sequence over.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored

CAPACITY = 2048
PER_SOURCE = 2
SHARD_ROWS = 4096


def best_fit(sizes: list[int], sources: list, copies: list, capacity: int,
             per_source: int) -> list[int]:
    """The sequence of each piece, for pieces in falling order of size."""
    bins_with_room: dict[int, int] = defaultdict(int)  # room left -> bitmap of sequences
    rooms: list[int] = []
    room_of: list[int] = []
    full_for_source: dict = defaultdict(int)
    has_copy: dict = defaultdict(int)
    held: dict = defaultdict(int)
    chosen = []
    for size, source, copy in zip(sizes, sources, copies):
        closed = full_for_source[source] | has_copy[copy]
        found = None
        for at in range(bisect_left(rooms, size), len(rooms)):
            fits = bins_with_room[rooms[at]] & ~closed
            if fits:
                found = (fits & -fits).bit_length() - 1
                break
        if found is None:
            found = len(room_of)
            room_of.append(capacity)
        else:
            room = room_of[found]
            bins_with_room[room] ^= 1 << found
            if not bins_with_room[room]:
                del bins_with_room[room]
                rooms.pop(bisect_left(rooms, room))
        room_of[found] -= size
        room = room_of[found]
        if room:
            if room not in bins_with_room:
                insort(rooms, room)
            bins_with_room[room] |= 1 << found
        held[source, found] += 1
        if held[source, found] == per_source:
            full_for_source[source] |= 1 << found
        has_copy[copy] |= 1 << found
        chosen.append(found)
    return chosen


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", capacity: int = CAPACITY,
                   per_source: int = PER_SOURCE, groups: DataFrame | None = None) -> DataFrame:
    """Where each document lies in sequences of at most ``capacity`` words.

    One row for each piece of a document: ``sequence_id``, ``start`` (its first word's place
    in the sequence), ``id_col``, ``first_word`` and ``n_words``. A document longer than a
    sequence fills whole sequences and packs the rest. No sequence holds two copies of one
    text, nor more than ``per_source`` documents of one source; null sources count as one.
    ``groups (row_key, component_id)`` names the group of near-copies of each document, with
    the hash of id and text as ``row_key``; no sequence then holds two documents of a group.

    Every row is packed, repeated ones too. A null or wordless text has one row with a null
    ``sequence_id`` and no words.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = stored(documents.select(
        F.col(id_col).cast("long").alias("id"), size.cast("long").alias("size"),
        F.xxhash64(source_col).alias("source"), F.xxhash64(text_col).alias("copy"),
        F.xxhash64(id_col, text_col).alias("row_key")), "sizes")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    # Equal rows are dealt apart by their order within a task's input, which is stored.
    dealt = rows.where("size > 0").withColumn("shard", F.pmod(
        F.xxhash64("id", "copy", F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    if groups is None:
        dealt = dealt.withColumn("group", F.col("copy"))
    else:
        named = stored(groups.groupBy("row_key").agg(F.min("component_id").alias("group")),
                       "copy-groups")
        dealt = (dealt.join(named, "row_key", "left")
                 .withColumn("group", F.coalesce("group", "copy")))
    dealt = dealt.drop("row_key")

    def pack(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ("id", "size", "source", "copy", "group")}
        rest = columns["size"] % capacity
        order = np.lexsort((table["id"].fill_null(-1).to_numpy(), columns["copy"], -rest))
        order = order[rest[order] > 0]
        chosen = best_fit(rest[order].tolist(), columns["source"][order].tolist(),
                          columns["group"][order].tolist(), capacity, per_source)
        used = max(chosen, default=-1) + 1
        whole = np.repeat(np.arange(len(rest)), columns["size"] // capacity)
        piece = np.concatenate([order, whole])
        n_words = np.concatenate([rest[order], np.full(len(whole), capacity)])
        number = np.arange(len(whole)) - np.searchsorted(whole, whole)
        first = np.concatenate([columns["size"][order] - rest[order], number * capacity])
        bins = np.concatenate([np.array(chosen, np.int64), used + np.arange(len(whole))])
        by_bin = np.argsort(bins, kind="stable")
        piece, n_words, first, bins = (x[by_bin] for x in (piece, n_words, first, bins))
        upto = np.cumsum(n_words) - n_words
        start = upto - upto[np.searchsorted(bins, bins)]
        shard = table["shard"][0].as_py()
        return pa.table({"sequence_id": (shard << 32) + bins, "start": start,
                         "id": table["id"].take(pa.array(piece)), "first_word": first,
                         "n_words": n_words})

    schema = "sequence_id long, start long, id long, first_word long, n_words long"
    packed = dealt.groupBy("shard").applyInArrow(pack, schema)
    empty = rows.where("size = 0").selectExpr(
        "cast(null as long) sequence_id", "0L start", "id", "0L first_word", "0L n_words")
    return packed.unionAll(empty).withColumnRenamed("id", id_col)
