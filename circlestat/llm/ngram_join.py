"""Groups of near-copies: documents joined by the Jaccard similarity of word n-grams.

Documents and n-grams form a sparse 0/1 matrix; the product of the matrix with its own
transpose holds the number of n-grams that two documents share. Only the part of the
product that can reach the threshold is computed:

* Documents with equal n-gram sets are one row of the matrix.
* All rows order their n-grams alike, rarest first by a fixed-size table of counts over
  the whole corpus. Two rows of sizes ``x`` and ``y`` with similarity ``t`` share an
  n-gram among the first ``x - ceil(t x) + 1`` of either, so only these columns are
  multiplied, blocked by the hash of the n-gram.
* A pair met at places ``i`` and ``j`` shares at most ``min(x - i, y - j)`` n-grams. Pairs
  for which this, or the sizes alone, stay under ``t / (1 + t) (x + y)`` are discarded.
* The n-grams of a row are also counted in 64 blocks of columns. Two rows share at most the
  smaller count of each block; pairs whose sum of these is too small are discarded.
* What remains is counted over the full rows.

Large groups of near-copies would fill the product with links that say nothing new. So the
columns are first multiplied with their most central row only (the one with the fewest
rarer n-grams), the links found are contracted to components, and the full product is then
taken between rows of different components. The components are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.components import components
from circlestat.llm.words import (
    Words, distinct_per_text, iter_words, mix, ngrams, starts_of,
)
from circlestat.llm.workspace import hash_filter, passes, stored

COUNTER_BITS = 20
BLOCKS = 64
_PARTS = 64


def _columns_of(names: list[str], types: list[pa.DataType], *values) -> pa.RecordBatch:
    return pa.record_batch([v if isinstance(v, pa.Array) else pa.array(v, t)
                            for v, t in zip(values, types)], names=names)


def _ngram_counts(texts: DataFrame, n: int) -> np.ndarray:
    """Over all texts, how many n-gram occurrences fall into each of a fixed set of counters."""
    width = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for words in iter_words(batch.column(0)):
                _, hashes = distinct_per_text(*ngrams(words, n))
                total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                     minlength=width)
        if total.any():
            parts = [zlib.compress(x.tobytes(), 1) for x in np.split(total, _PARTS)]
            yield _columns_of(["part", "counts"], [pa.int32(), pa.binary()],
                              range(_PARTS), parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zlib.decompress(counts), np.int64)
                sums[part] = sums[part] + counts if part in sums else counts
        yield _columns_of(["part", "counts"], [pa.int32(), pa.binary()], list(sums),
                          [zlib.compress(x.tobytes(), 1) for x in sums.values()])

    schema = "part int, counts binary"
    sums = (texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
            .toArrow().to_pylist())
    total = np.zeros((_PARTS, width // _PARTS), np.int64)
    for row in sums:
        total[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return total.reshape(-1)


def _block_sizes(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """For each text, how many of its n-grams lie in each block of columns."""
    rows = len(starts) - 1
    row = np.repeat(np.arange(rows), np.diff(starts))
    block = (hashes % np.uint64(BLOCKS)).astype(np.int64)
    sizes = np.bincount(row * BLOCKS + block, minlength=rows * BLOCKS).astype(np.int32)
    cuts = np.arange(rows + 1, dtype=np.int32) * BLOCKS
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(sizes))


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    """One byte a counter: how far it lies above the median, in quarter powers of two."""
    above = np.maximum(counts - np.median(counts), 0)
    return np.minimum(np.ceil(4 * np.log2(above + 1)), 255).astype(np.uint8)


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The n-grams of each text, where each text's begin, their number and the set's id.

    The id is a 64-bit hash of the whole set, null for an empty one.
    """
    text, hashes = distinct_per_text(*ngrams(words, n))
    starts = starts_of(text, words.n_texts)
    sizes = np.diff(starts)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(n)), out=total[1:])
    set_id = mix(total[starts[1:]] - total[starts[:-1]] + sizes.astype(np.uint64))
    return hashes, starts, sizes, pa.array(set_id.view(np.int64), mask=sizes == 0)


def ngram_sets(documents: DataFrame, n: int, t_percent: int) -> DataFrame:
    """``(id, n_ngrams, set_id, blocks, firsts)`` for ``documents (id, text)``.

    ``firsts`` are the rarest n-grams, as many as the threshold asks for.
    """
    spark = documents.sparkSession
    levels = spark.sparkContext.broadcast(
        _frequency_levels(_ngram_counts(documents.select("text"), n)))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of = levels.value
        for batch in batches:
            for words in iter_words(batch.column(1)):
                hashes, starts, sizes, set_id = _sets(words, n)
                keep = np.where(sizes > 0, sizes - (t_percent * sizes + 99) // 100 + 1, 0)
                level = level_of[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                firsts = []
                for i in range(words.n_texts):
                    own = slice(starts[i], starts[i + 1])
                    order = np.argsort(level[own], kind="stable")[:keep[i]]
                    firsts.append(hashes[own][order])
                flat = np.concatenate(firsts) if firsts else np.zeros(0, np.uint64)
                cuts = np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)
                yield _columns_of(
                    ["id", "n_ngrams", "set_id", "blocks", "firsts"],
                    [pa.int64(), pa.int64(), None, None, None],
                    batch.column(0).slice(words.first, words.n_texts), sizes,
                    set_id, _block_sizes(hashes, starts),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat.view(np.int64))))

    return documents.select("id", "text").mapInArrow(
        make, "id long, n_ngrams long, set_id long, blocks array<int>, firsts array<long>")


def _entries(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Matrix entries ``(ngram, set_id, n, place)`` of the columns that may be shared."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("firsts")
            ngram = firsts.flatten().to_numpy()
            sizes = firsts.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = passes(shared.value, ngram)
            row = row[keep]
            yield _columns_of(["ngram", "set_id", "n", "place"], [pa.int64()] * 4, ngram[keep],
                              batch.column("set_id").to_numpy()[row],
                              batch.column("n_ngrams").to_numpy()[row], place[keep])

    return rows.select("set_id", "n_ngrams", "firsts").mapInArrow(
        expand, "ngram long, set_id long, n long, place long")


def _full_sets(documents: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """``(set_id, ngrams)`` of the sets in ``wanted (id, set_id)``, read from their owners."""
    bitmap = documents.sparkSession.sparkContext.broadcast(
        hash_filter(wanted, F.xxhash64("id")))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bitmap.value, batch.column(1).to_numpy())))
            for words in iter_words(batch.column(0)):
                hashes, starts, _, set_id = _sets(words, n)
                yield _columns_of(
                    ["set_id", "ngrams"], [None, None], set_id,
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)),
                                             pa.array(hashes.view(np.int64))))

    return (documents.select("text", F.xxhash64("id").alias("key"))
            .mapInArrow(make, "set_id long, ngrams array<long>")
            .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))


def _within_block_bound(pairs: DataFrame, unique: DataFrame, t_percent: int) -> DataFrame:
    """The pairs that can reach the threshold by the sizes of their blocks."""
    a = unique.select(F.col("set_id").alias("a"), F.col("n_ngrams").alias("n"),
                      F.col("blocks").alias("x"))
    b = a.toDF("b", "m", "y")
    most = F.aggregate(F.zip_with("x", "y", lambda p, q: F.least(p, q)), F.lit(0), lambda s, k: s + k)
    return (pairs.join(a, "a").join(b, "b")
            .where((100 + t_percent) * most >= t_percent * (F.col("n") + F.col("m")))
            .select("a", "b"))


def _links(documents: DataFrame, n: int, t_percent: int, pairs: DataFrame, unique: DataFrame,
           owners: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose full rows reach the threshold."""
    pairs = stored(_within_block_bound(pairs, unique, t_percent), "pairs")
    wanted = stored(
        pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        .join(owners, "set_id").select("id", "set_id"), "wanted-sets")
    sets = _full_sets(documents, n, wanted)
    common = F.size(F.array_intersect("x", "y"))
    return (pairs
            .join(sets.select(F.col("set_id").alias("a"), F.col("ngrams").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("ngrams").alias("y")), "b")
            .where(100 * common >= t_percent * (F.size("x") + F.size("y") - common))
            .select("a", "b"))


def _may_link(t_percent: int) -> str:
    """Size-derived bounds on a pair of entries with sizes n, m and left-over rows r, s."""
    return (f"100 * least(n, m) >= {t_percent} * greatest(n, m) and "
            f"{100 + t_percent} * least(r, s) >= {t_percent} * (n + m)")


def near_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     n: int = 5, t_percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)``, one row for each row of ``documents``.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two rows are linked when
    their sets of distinct ``n``-word shingles have a Jaccard similarity of at least
    ``t_percent`` percent; a text of fewer words counts as one shingle.
    ``component_id`` is the smallest id that a row reaches by links, its own included.

    A null or wordless text has no shingles, links with nothing and is its own component.
    Repeated rows stay, and rows that share an id but not their text are judged by their
    text. A null id is never a component's id unless all ids of its component are null.
    Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"),
                            F.col(text_col).cast("string").alias("text"))
    rows = stored(ngram_sets(docs, n, t_percent), "ngram-sets")
    owners = stored(rows.where("set_id is not null").groupBy("set_id")
                    .agg(F.min("id").alias("id")), "set-owners")
    unique = rows.where("set_id is not null").select(
        "set_id", "n_ngrams", "blocks", "firsts").dropDuplicates(["set_id"])
    unique = stored(unique, "unique-sets")

    shared = (unique.select(F.explode("firsts").alias("ngram")).groupBy("ngram").count()
              .where("count > 1"))
    shared = stored(shared.select("ngram"), "shared-ngrams")
    entries = (_entries(unique, hash_filter(shared, F.col("ngram")))
               .join(shared, "ngram", "left_semi"))
    entries = stored(entries.withColumn("r", F.expr("n - place")).drop("place"), "entries")

    # The most central row of each column: the one with the fewest rarer n-grams.
    central = (entries.groupBy("ngram")
               .agg(F.min(F.struct(F.expr("n - r").alias("place"), F.col("n").alias("m"),
                                   F.col("set_id").alias("b"), F.col("r").alias("s")))
                    .alias("c"))
               .select("ngram", "c.m", "c.b", "c.s"))
    pairs = (entries.join(central, "ngram").where("set_id != b").where(_may_link(t_percent))
             .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b"))
             .distinct())
    links = stored(_links(docs, n, t_percent, pairs, unique, owners), "found-links")
    first = components(links)

    # The full product between the components found so far.
    member = (entries.join(first.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    mixed = (member.groupBy("ngram").agg(F.min("component").alias("lo"),
                                         F.max("component").alias("hi"))
             .where("lo < hi").select("ngram"))
    member = stored(member.join(mixed, "ngram", "left_semi"), "open-entries")
    group = member.groupBy("ngram", "component").agg(
        F.count("*").alias("rows"), F.min("n").alias("n"), F.max("n").alias("n_max"),
        F.max("r").alias("r"))
    one = group.toDF("ngram", "p", "rows_p", "n", "n_max", "r")
    two = group.toDF("ngram", "q", "rows_q", "m", "m_max", "s")
    met = (one.join(two, "ngram")
           .where("rows_p < rows_q or (rows_p = rows_q and p < q)").where("p != q")
           .where(f"100 * n_max >= {t_percent} * m and 100 * m_max >= {t_percent} * n and "
                  f"{100 + t_percent} * least(r, s) >= {t_percent} * (n + m)")
           .select("ngram", "p", "q"))
    pairs = (met.join(member.toDF("ngram", "a", "n", "r", "p"), ["ngram", "p"])
             .join(member.toDF("ngram", "b", "m", "s", "q"), ["ngram", "q"])
             .where(_may_link(t_percent))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = _links(docs, n, t_percent, pairs, unique, owners)
    all_links = stored(more.unionAll(first.toDF("a", "b")), "found-links")
    final = components(all_links)

    grouped = (owners.join(final.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component_id")
    return (rows.select("id", "n_ngrams", "set_id").join(named, "set_id", "left")
            .select(F.col("id").alias(id_col), F.col("n_ngrams").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
