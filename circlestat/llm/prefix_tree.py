"""The tree of conversation beginnings, for training on shared prefixes once.

Conversations that begin alike share their first turns, and a trainer that lays them out as a
tree reads each shared turn only once. Identical conversations are first collapsed into one
weighted sequence each. Sequences that only begin another one are told from the leaves by an
anti-join, and every sequence then adds its weight to all of its beginnings.

A beginning is known by a chained hash of its turns, so texts never leave the task that reads
them. Turns are chained while a sorted partition streams by, and the ids that end at a node are
hashed piece by piece: no conversation, group of copies or popular beginning is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored
from circlestat.operators.joins import bounded_broadcast

ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Nodes with more children than this meet their children in a broadcast.
POPULAR_CHILDREN = 10_000
#: Ids that are joined to one piece of text before their digest is taken.
PIECE_IDS = 50_000


def _digest(said) -> bytes:
    return hashlib.sha256(said).digest()[:16]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the root and for every turn of conversations that arrive in order."""
    current, node, depth = object(), ROOT, 0
    for batch in batches:
        ids, depths, nodes, parents, words = [], [], [], [], []
        for conv, said, n_words in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv != current:
                current, node, depth = conv, ROOT, 0
                ids.append(conv), depths.append(0), nodes.append(ROOT)
                parents.append(None), words.append(0)
            parents.append(node)
            node, depth = _digest(node + said), depth + 1
            ids.append(conv), depths.append(depth), nodes.append(node), words.append(n_words)
        yield pa.record_batch(
            [pa.array(ids, batch.column(0).type), pa.array(depths, pa.int64()),
             pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
             pa.array(words, pa.int64())], ["id", "depth", "node", "parent", "words"])


def _runs(batches: Iterator[pa.RecordBatch], most: int):
    """``(node, first id, texts)`` for runs of up to ``most`` rows of one node."""
    node, first, texts = None, None, []
    for batch in batches:
        for key, at, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if texts and (key != node or len(texts) == most):
                yield node, first, texts
                texts = []
            if not texts:
                node, first = key, at
            texts.append(text)
    if texts:
        yield node, first, texts


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` over the ids that end at a node, ascending, comma-joined.

    Ids are sorted over all tasks and joined to long pieces there, so that the one task that
    has to hash a node's pieces in order reads few rows.
    """
    id_type = ends.schema["id"].dataType.simpleString()

    def pieces(batches):
        for node, first, texts in _runs(batches, PIECE_IDS):
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([first]).cast(arrow_id),
                                   pa.array([",".join(texts)])], ["node", "first", "piece"])

    def digests(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield table(done)
        yield table([(node, state.hexdigest())] if state else [])

    def table(rows):
        return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()),
                                pa.array([r[1] for r in rows], pa.string())],
                               ["node", "ends_sha256"])

    arrow_id = pa.string() if id_type == "string" else pa.int64()
    joined = (ends.select("node", "id", F.col("id").cast("string").alias("text"))
              .repartitionByRange("node", "id").sortWithinPartitions("node", "id")
              .mapInArrow(pieces, f"node binary, first {id_type}, piece string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .select("node", "piece").mapInArrow(digests, "node binary, ends_sha256 string"))


def _parents(nodes: DataFrame) -> DataFrame:
    """``(node, parent_conv_id)`` for every node but the root.

    A node whose parent has the same smallest member needs no lookup by parent. The others
    are the first of their own branch; those below a popular node meet it in a broadcast.
    """
    above = nodes.select("id", (F.col("depth") + 1).alias("depth"), F.lit(True).alias("same"))
    below = nodes.where("depth > 0").join(above, ["id", "depth"], "left")
    same = below.where("same").select("node", F.col("id").alias("parent_conv_id"))
    first = below.where("same is null").select("node", "parent")
    named = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("id").alias("parent_conv_id"), "n_children")
    popular = bounded_broadcast(named.where(F.col("n_children") > POPULAR_CHILDREN)
                                .drop("n_children"))
    rest = named.where(F.col("n_children") <= POPULAR_CHILDREN).drop("n_children")
    of_popular = first.join(popular, "parent")
    others = first.join(popular.select("parent"), "parent", "left_anti").join(rest, "parent")
    return same.unionByName(of_popular.drop("parent")).unionByName(others.drop("parent"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                id_col: str = "conv_id") -> DataFrame:
    """Every distinct beginning of the conversations in ``turns (id_col, turn, role, text)``.

    One row for each sequence of first turns, equal in role and text, the empty one included:

    * ``id_col``: the smallest conversation that begins so; ``depth``: number of turns
    * ``parent_conv_id``: the same for the beginning one turn shorter, null for the root
    * ``n_convs``: conversations that begin so; ``n_children``: distinct next turns
    * ``n_leaves``: beginnings in the subtree that nothing continues
    * ``saved_tokens``: words that a tree layout of the subtree saves over separate texts
    * ``ends_sha256``: digest of the ids of the conversations that end here, in order

    Ids are whole numbers or strings. Turns are ordered by number, null first, those with
    the same number by a hash of what is said; repeated rows are repeated turns. Null roles
    and texts are empty; rows with a null id are left out. ``conversations`` may list further
    ids: those without turns end at the root. Without any conversation the result is empty.
    Other columns are ignored. Each conversation is read in order by one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    id_type = turns.schema[id_col].dataType.simpleString()
    id_type = id_type if id_type == "string" else "bigint"
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast(id_type).alias("id"), F.col("turn"), said.alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    walks = (rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "said")
             .select("id", "said", "words")
             .mapInArrow(_chain, f"id {id_type}, depth long, node binary, parent binary, words long"))
    walks = stored(walks, "conversation-walks")
    if conversations is not None:
        silent = (conversations.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast(id_type).alias("id")).distinct()
                  .join(walks.where("depth = 0"), "id", "left_anti"))
        walks = walks.unionByName(silent.select(
            "id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
            F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words")))

    # Identical conversations become one weighted sequence, named by the smallest of them.
    ends = stored(walks.groupBy("id").agg(F.max_by("node", "depth").alias("node")), "ends")
    sequences = ends.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    steps = walks.join(sequences.select("id", "weight"), "id")
    inner = steps.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("id", F.lit(1).alias("leaf"))
    steps = stored(steps.join(leaves, "id", "left"), "weighted-sequences")

    nodes = steps.groupBy("node").agg(
        F.min("id").alias("id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"))
    nodes = stored(nodes, "beginnings")
    children = (nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children"))
                .withColumnRenamed("parent", "node"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "tree")

    # Each node's saving is counted once, on the way of its smallest member, and reaches all
    # nodes above it as a sum over the rest of that way.
    saving = nodes.select("id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    onwards = Window.partitionBy("id").orderBy(F.desc("depth"))
    saved = (steps.select("id", "depth", "node").join(saving, ["id", "depth"], "left")
             .withColumn("saved", F.sum(F.coalesce("saving", F.lit(0))).over(onwards))
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    return (nodes.join(saved, "node").join(_parents(nodes), "node", "left")
            .join(_end_digests(ends), "node", "left")
            .select(F.col("id").alias(id_col), "depth", "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
